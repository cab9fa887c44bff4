"""Exact explanations of small tree scorecards, as column expressions.

With few features the worth of every set of known features can be written out, so contributions follow
straight from the definition of the Shapley value; ``explain`` handles trained models with many features.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.clocks import nan_to_null


def features_of(tree) -> set[str]:
    if not isinstance(tree, tuple):
        return set()
    name, _, (_, low), (_, high) = tree
    return {name} | features_of(low) | features_of(high)


def expected_margin(tree, known: frozenset[str]) -> Column:
    """A tree's margin where splits on ``known`` follow the row and others average their branches by rows."""
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    name, cut, (n_low, low), (n_high, high) = tree
    a, b = expected_margin(low, known), expected_margin(high, known)
    if name in known:
        return F.when(F.coalesce(nan_to_null(name), F.lit(0.0)) <= cut, a).otherwise(b)
    return (a * n_low + b * n_high) / (n_low + n_high)


def shapley_values(rows: DataFrame, trees: tuple, key: str) -> DataFrame:
    """``key``, ``feature``, ``contribution`` and ``rank`` by absolute contribution (ties by name), all within the row.

    A missing or NaN feature reads as 0. The contributions of a row add up to its margin less the expected one.
    """
    names = sorted(set().union(*map(features_of, trees)))
    sets = [frozenset(s) for k in range(len(names) + 1) for s in combinations(names, k)]
    worth = {s: f"_w{i}" for i, s in enumerate(sets)}
    known = rows.select(key, *[sum((expected_margin(t, s) for t in trees), F.lit(0.0)).alias(worth[s]) for s in sets])

    def contribution(name: str) -> Column:
        return sum(((F.col(worth[s | {name}]) - F.col(worth[s])) / (len(names) * comb(len(names) - 1, len(s)))
                    for s in sets if name not in s), F.lit(0.0))

    each = known.select(key, F.array(*[F.struct(F.lit(n).alias("feature"), contribution(n).alias("contribution"))
                                       for n in names]).alias("all"))
    ordered = F.array_sort(F.transform("all", lambda x: F.struct(
        (-F.abs(x["contribution"])).alias("size"), x["feature"].alias("feature"), x["contribution"].alias("contribution"))))
    return each.select(key, F.posexplode(ordered).alias("place", "v")).select(
        key, "v.feature", "v.contribution", (F.col("place") + 1).cast("int").alias("rank"))
