"""Substring deduplication against a brute-force version on small made-up texts."""

import random
import re

import pytest

from shiprisk.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for key, text in sorted(texts, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if (run := tuple(words[i:i + window])) in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        out[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with exact and near copies, passages that many share, one word over and over, and odd ones."""
    rng, rows = random.Random(5), []
    shared = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(3)]
    for i in range(150):
        words = rng.choices(["Ba", "ko", "é", "te,", "lum", "so", "漢"], k=rng.randint(1, 120))
        if i % 4 == 1:
            words = rows[rng.randrange(len(rows))][1].split()
            words[rng.randrange(len(words))] = "other"
        if i % 3 == 1:
            words.insert(rng.randrange(len(words) + 1), rng.choice(shared))
        rows.append((i, " ".join(words)))
    return rows + [(200, None), (201, ""), (202, " \n\t"), (203, rows[3][1]), (204, "x " * 3000), (205, "x\n" * 700), (206, "a b " * 60)]


@pytest.mark.parametrize("shared_by", [2000, 2])
def test_repeats_match_brute_force(spark, rows, monkeypatch, shared_by):
    monkeypatch.setattr(repeats, "SHARED_BY", shared_by)
    monkeypatch.setattr(repeats, "SHARD_WORDS", 3000)
    # The extra columns have the names of columns that the operator makes.
    docs = spark.createDataFrame([(i, t, 1, "n", 2) for i, t in rows], "doc_id long, text string, start int, name string, anchor int")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(docs.repartition(5)).collect()}
    want = without_repeats(rows, 20)
    assert got == want and sum(removed > 0 for _, removed, _ in want.values()) > 40


def test_texts_without_own_keys_and_repeated_rows(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    docs = spark.createDataFrame([(None, a), (1, a), (1, b), (2, b), (2, b)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs).collect())
    # The text without a key comes first; a repeated row is one text.
    assert got == [("1", 0, b), ("1", 40, ""), ("2", 40, ""), ("2", 40, ""), ("None", 0, a)]
    same = spark.createDataFrame([(2, b), (2, b)], "doc_id long, text string")
    assert [r["kept"] for r in repeats.remove_repeats(same).collect()] == [b, b]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_automaton_finds_the_longest_matches():
    rng, passages, automaton = random.Random(1), [], repeats.SuffixAutomaton()
    for _ in range(60):
        words = rng.choices("abc", k=rng.randint(1, 12))
        want = [max((n for n in range(i + 2) if any(words[i + 1 - n:i + 1] == p[j:j + n] for p in passages for j in range(len(p) - n + 1))), default=0)
                for i in range(len(words))]
        assert automaton.match(words) == want
        automaton.add(words)
        passages.append(words)
