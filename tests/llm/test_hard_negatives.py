"""Hard negatives against a full comparison of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiprisk.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<long>, label int, score int, shard string"


def all_negatives(ids, x, labels, step, k=5):
    want = set()
    for a in np.flatnonzero(ids % step == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:k]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:k], 1)}
    return want


@pytest.mark.parametrize("numbers, block", [(2_000_000, 1024), (3000, 7)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, numbers, block):
    monkeypatch.setattr(hard_negatives, "SHARD_NUMBERS", numbers)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 4, 900)
    x = np.rint(rng.normal(size=(900, 20)) * 9 + 6 * np.eye(20)[labels] * np.arange(20)).astype(np.int64)
    x[300:500] = x[0]  # many copies of one vector, with all labels
    x[600:610] = 0
    ids = np.arange(900)
    rows = [(int(i), v.tolist(), int(label), 1, "s") for i, v, label in zip(ids, x, labels)]
    odd = [(1000, None, 1, 1, "s"), (1020, [1] * 20, None, 1, "s"), (1040, [None] * 20, 1, 1, "s"), (None, [9] * 20, 1, 1, "s"), rows[5], rows[20]]
    got = hard_negatives.mine_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    want = all_negatives(ids, x, labels, 20)
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def test_few_rows(spark):
    rows = spark.createDataFrame([(0, [3, 4], 1, 1, "s"), (1, [3, 4], 1, 1, "s"), (2, [3, 3], 2, 1, "s")], SCHEMA)
    assert [tuple(r) for r in hard_negatives.mine_negatives(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 25, 21)]
    assert hard_negatives.mine_negatives(rows.where("label = 1"), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0
