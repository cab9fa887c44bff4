"""Near-duplicates, mixing, search, pieces and language scores against brute-force versions on small made-up rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shiprisk.llm import language_model, mixing, neighbours, pieces, simhash
from shiprisk.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with exact and near copies, one source with most rows, and odd texts."""
    rng, rows = random.Random(9), []
    for i in range(300):
        text = " ".join(rng.choices(["Ba", "ko", "ri,", "te", "lum", "é", "so."], k=rng.randint(1, 200)))
        if i % 3 == 2:
            words = rows[rng.randrange(len(rows))][1].split(" ")
            words[rng.randrange(len(words))] = "other"
            text = " ".join(words)
        rows.append((i, text, "big" if i % 2 else rng.choice(["a", "b", None, "ü"]), 0))
    rows += [(300, None, "a", 0), (301, "", None, 0), (302, " \n", "only", 0), (303, rows[0][1], "b", 0), (304, "w " * 50_000, "long", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def find_groups(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_near_duplicates_match_all_pairs(docs):
    want = {}
    for r in docs.collect():
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r["text"] or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, seed=42) >> b & 1)
        want[r["doc_id"]] = sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))
    links = [(a, b) for a in want for b in want if a < b and (want[a] ^ want[b]).bit_count() <= 2]
    groups = find_groups(want, links)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in want.items()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(50)]
    want = find_groups({n for link in links for n in link if link[0] != link[1]}, [x for x in links if x[0] != x[1]])
    got = connected_components(spark.createDataFrame(links + links[:5], "a long, b long")).collect()
    assert len(got) == len(want) and {r["node"]: r["root"] for r in got} == want


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and sorted(rows) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    source = {r["doc_id"]: (r["source"], len(WORD.findall(r["text"] or ""))) for r in docs.collect()}
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        s, n = source[r["doc_id"]]
        assert r["size"] == n and 0 <= r["taken"] <= 3 * n
        size[s] += n
        taken[s] += r["taken"]
        target[s] = r["target"]
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    want, full = {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        want = {s: 3 * size[s] if s in full else left * weight[s] / sum(w for t, w in weight.items() if t not in full) for s in order}
        over = {s for s in order if s not in full and want[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    assert all(math.isclose(target[s], want[s], abs_tol=1e-6) and abs(taken[s] - want[s]) <= 3 * mixing.BLOCK_WORDS for s in order)


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    votes = [float(rng.choice([0, 1, 1, 5, 40, 333, 1000])) for _ in range(60)]
    rows = spark.createDataFrame([(t, i, v, seats) for t, seats in ((0, 17), (1, 500)) for i, v in enumerate(votes)],
                                 "team int, party int, votes double, seats long")
    got = {(r["team"], r["party"]): r["blocks"] for r in mixing.apportion(rows).collect()}
    for team, seats in ((0, 17), (1, 500)):
        best = sorted(((-v / (2 * k - 1), i, k) for i, v in enumerate(votes) if v for k in range(1, seats + 1)))[:seats]
        won = Counter(i for _, i, _ in best)
        assert all(got.get((team, i), 0) == won[i] for i in range(60))


def test_mixed_texts_have_the_words_taken(docs):
    mixed = mixing.mix_sources(docs)
    got = defaultdict(int)
    for r in mixing.take_words(docs, mixed).collect():
        got[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert got == {r["doc_id"]: r["taken"] for r in mixed.collect() if r["taken"]}


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[500:900] = x[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9000, [float("inf")] * 16)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -9
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, score[own.vec_id], atol=1e-12)
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(1500), -np.round(score, 12)))[:5].tolist()))
    assert hits >= 0.9 * 150 and set(got.query_id) == set(range(0, 1500, 50))
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_queries_and_graphs_are_not_gathered_in_the_driver(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(9)], "vec_id long, embedding array<float>")
    plan = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 3 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_pieces_equal_the_library(docs):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    with open(path, "rb") as f:
        model = f.read()
    library, rng = SentencePieceProcessor(model_file=path), random.Random(8)
    signs = [*" \n\t▁.,'é½ﬁ😀漢aZ09_", "the", "  ", "\x00", "́"]
    odd = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(2000)]
    codec = pieces.PieceCodec(model)
    ids = codec.encode(odd)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == library.encode(odd, add_bos=True, add_eos=True)
    got = {r["doc_id"]: r["ids"] for r in pieces.encode_texts(docs, model).collect()}
    assert got == {r["doc_id"]: library.encode(r["text"] or "", add_bos=True, add_eos=True) for r in docs.collect()}


def test_language_scores(docs):
    training = F.col("doc_id") % 5 != 1
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, training).collect()}
    split = lambda t: [*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")), ""]
    texts = {r["doc_id"]: split(r["text"]) for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for i, t in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), total)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9) and rows[i]["score"] < 0
