"""A text's scores are its own: the texts beside it in a batch do not change them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiprisk.llm import neighbours, quality_classifier, quality_rules


@pytest.mark.parametrize("model", ["rules", "classifier"])
def test_scores_do_not_depend_on_the_batch(model):
    rng = np.random.default_rng(2)
    if model == "rules":
        score = quality_rules.NgramModel(rng.normal(size=quality_rules.CHAR_BUCKETS), rng.normal(size=quality_rules.WORD_BUCKETS), 0.1).score
    else:
        items, hidden = quality_classifier.WORD_ITEMS + quality_classifier.FORM_ITEMS, quality_classifier.HIDDEN
        score = quality_classifier.Network(rng.normal(size=(items, hidden)).astype(np.float32), rng.normal(size=hidden), rng.normal(size=hidden), 0.2, 1.1).score
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["so", "so", "É", "te,", "x"], k=draw.randint(0, 30))).encode() for _ in range(80)] + [b"", b" ", b"so", b"\n", b"a" * 3000]
    alone = {t: score([t])[0] for t in texts}
    for _ in range(3):
        draw.shuffle(texts)
        assert score(texts).tolist() == [alone[t] for t in texts]


def test_contexts_stay_inside_a_text():
    texts = [b"one two", b"two", b"", b"three one"]
    assert np.allclose(quality_classifier.context_sums(texts), sum(quality_classifier.context_sums([t]) for t in texts))


def test_multiples_of_a_vector_are_ties(spark):
    rows = [(i, [0.3 * (i + 1), -0.7 * (i + 1), 0.11 * (i + 1)]) for i in range(60)] + [(100 + i, [1.0, float(i), 2.0]) for i in range(50)]
    rows += [rows[0], rows[0], rows[3], (None, [1.0, 1.0, 1.0])]  # repeated rows, and one without an id
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 30)).collect()
    found = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 30)}
    assert found == {0: [1, 2, 3, 4, 5], 30: [0, 1, 2, 3, 4]} and all(abs(r["score"] - 1) < 1e-12 for r in got)
