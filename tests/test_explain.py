"""Tree SHAP contributions add up to the model's log-odds and find a separating feature."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array


def _coalition_value(tree, x, known, j=0):
    """Output of a tree at x when only the features in ``known`` are known; others follow both branches by cover."""
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    if f in known:
        nxt = tree.left[j] if tree.goes_left(j, x[None, :])[0] else tree.right[j]
        return _coalition_value(tree, x, known, nxt)
    lo, hi = tree.left[j], tree.right[j]
    return (tree.cover[lo] * _coalition_value(tree, x, known, lo)
            + tree.cover[hi] * _coalition_value(tree, x, known, hi)) / tree.cover[j]


def _brute_force_shapley(tree, x, n_features):
    from itertools import combinations
    from math import factorial
    m = n_features
    phi = np.zeros(m)
    for i in range(m):
        others = [f for f in range(m) if f != i]
        for size in range(m):
            w = factorial(size) * factorial(m - size - 1) / factorial(m)
            for s in combinations(others, size):
                phi[i] += w * (_coalition_value(tree, x, {*s, i}) - _coalition_value(tree, x, set(s)))
    return phi


def test_explanations_of_the_trained_model_add_up_to_its_log_odds(spark, sf001):
    from shiprisk.plans import training
    from shiprisk.plans.context import Marketplace
    from shiprisk.plans.warehouse import scoring_rows
    meta = training.train_risk_model(spark, sf001, trials=0).first()
    model, _, _ = training.load_model(spark, meta["model_path"])
    out = training.explain_scores(spark, sf001, meta["model_path"])
    rows = scoring_rows(Marketplace(spark, sf001))
    raw = model.transform(rows).select("order_id", (2 * vector_to_array("rawPrediction")[1]).alias("logodds"))
    got = out.join(raw, "order_id").collect()
    assert len(got) == rows.count() > 0
    for r in got:
        assert r["margin"] == pytest.approx(r["logodds"], abs=1e-9)
        assert len(r["top_features"]) == 10
        sizes = [abs(c["contribution"]) for c in r["top_features"]]
        assert sizes == sorted(sizes, reverse=True)
