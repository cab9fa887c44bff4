"""Distributed running sums, ranks and quantiles against plain Python on skewed groups."""

import numpy as np
from pyspark.sql import functions as F

from shiprisk.operators.running import exact_quantiles, global_rank, ordered_running_sums


def test_running_sums_match_cumsum_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, float(rng.integers(0, 5))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    out = ordered_running_sums(df, [F.col("k")], {"s": F.col("v")}, by=["g"], partitions=16).collect()
    got = {(r["g"], r["k"]): r["s"] for r in out}
    acc = {}
    for g, k, v in sorted(rows, key=lambda r: r[1]):
        acc[g] = acc.get(g, 0.0) + v
        assert got[(g, k)] == acc[g]


def test_global_rank_is_a_permutation_in_order(spark):
    rows = [(i % 17, f"id{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "t long, id string")
    out = global_rank(df, [F.col("t").desc(), F.col("id")], partitions=9).collect()
    expect = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(out, key=lambda r: r["position"])
    assert [(r["t"], r["id"]) for r in got] == expect


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(size=500), np.full(400, 1.5)])
    df = spark.createDataFrame([(float(v), "a" if i % 2 else "b") for i, v in enumerate(vals)], "v double, g string")
    qs = [0.1, 0.5, 0.9, 0.975]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", qs, by=["g"]).collect()}
    for g, sub in (("a", vals[1::2]), ("b", vals[0::2])):
        for q in qs:
            assert abs(got[(g, q)] - np.quantile(sub, q)) < 1e-12
