"""The corpus pipeline: single stages on odd made-up rows, and all of them in turn."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shiprisk.llm import mixing
from shiprisk.llm.learn import labelled_sample

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_text(rng: random.Random, n: int = 90) -> str:
    return " ".join("".join(rng.choices(["ba", "ko", "ri", "te", "lum", "so", "ne"], k=rng.randint(1, 4))) for _ in range(n))


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b, c, d = (made_text(rng) for _ in range(4))
    # Copies of a, a repeated row, two texts under one id, and documents without an id.
    rows = [(5, a), (2, a), (9, a), (4, b), (4, b), (7, c), (7, a), (None, d), (None, d), (None, None), (11, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"] or "") for r in kept.collect()), key=str)
    assert got == sorted([(2, a), (4, b), (7, c), (None, d), (None, "")], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_mix_tells_texts_without_an_own_id_apart(spark):
    rng, rows = random.Random(3), []
    # Made-up texts, each with a first word of its own: a third without an id, the others four to an id, and a repeated row.
    for i in range(300):
        rows.append((i // 4 if i % 3 else None, f"t{i} {made_text(rng, rng.randint(5, 200))}", "en", "ab"[i % 2], 0))
    rows += [rows[7]] * 5
    docs = spark.createDataFrame(rows, COLUMNS)
    target = {"ab"[r["doc_id"]]: r["target"] for r in mixing.mix_sources(
        docs.withColumn("doc_id", F.when(F.col("source") == "a", 0).otherwise(1))).collect()}
    whole = {t.split()[0]: (i, t, s) for i, t, _, s, _ in rows}
    taken, cut = Counter(), 0
    for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect():
        i, text, source = whole[r["text"].split()[0]]
        assert (r["doc_id"], r["source"], r["n_chars"]) == (i, source, len(r["text"])) and text.startswith(r["text"])
        taken[source] += len(r["text"].split())
        cut += r["text"] != text
    # Each source is one shard here, so only one text of each can be cut.
    assert cut <= 2 and all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in "ab")


def test_sample_stays_within_its_bound(spark):
    docs = spark.createDataFrame([(1, f"t{i}") for i in range(500)] + [(i, "x") for i in range(2, 40)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)] * 300 + [(i, i % 2) for i in range(2, 40)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "toxic", "doc_id", 15).collect()
    assert len(rows) == 30 == len({r["_key"] for r in rows})


def test_sample_is_picked_among_the_given_documents(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(20)], "doc_id long, text string")
    labels = spark.range(5000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    assert labelled_sample(docs, labels, "toxic", "doc_id", 15).count() == 20


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: plain ones, ones in capitals (bad), ones with a made-up insult (toxic), and copies."""
    rng, folder, docs, labels = random.Random(2), tmp_path_factory.mktemp("tables"), [], []
    for i in range(400):
        words = made_text(rng).split()
        bad, toxic = i % 4 == 1, i % 4 == 2
        if toxic:
            words[rng.randrange(90)] = rng.choice(["zorgface", "zorghead,"])
        text = docs[i - 3][1] if i % 40 == 3 else " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words)
        docs.append((i, text, "en", "big" if i % 3 else "small", len(text)))
        labels.append((i, int(not bad), int(toxic)))
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), docs


def test_stages_in_turn(spark, tables):
    folder, docs = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    found = {r["doc_id"] for r in rows}
    # Neither bad nor toxic documents, nor the later copy of a text, are left.
    good = {i for i in range(400) if i % 4 in (0, 3) and i % 40 != 3}
    assert found <= good and len(found) > 0.5 * len(good)
    library = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    for r in rows:
        assert docs[r["doc_id"]][1].startswith(library.decode(r["ids"])[:50])
