"""Hard negatives by threshold joins: for each anchor and positive, the other-label rows scored just below the positive.

A score is the inner product of two vectors of whole numbers, so it is exact and ties are real. Rows are dealt
to shards and anchors to blocks of bounded size; each task joins one shard with one block at a score threshold.
The shard's index is a list of rows for every few dimensions. It leaves out the dimensions of a row from where
on the norm of what remains cannot reach the threshold with any anchor. Partial scores are summed up list by
list, and a pair is given up once its sum and the norms of what remains stay below the threshold. The threshold
is lowered, for the anchors that still need it, until their windows are full or nothing is left to find.

Defined cases: rows with a null key, label or vector, or with a null component take no part; of rows that share a
key the smallest by label and vector counts; an anchor without positives, and a positive without a fitting negative,
give no rows. All vectors have one length. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in a shard of rows, anchors in a block, and dimensions in a list of the index.
SHARD_NUMBERS = 2_000_000
BLOCK = 1024
LIST = 16
#: Shares of the highest possible score that serve as thresholds, one after the other, before all rows are looked at.
STEPS = (0.8, 0.6, 0.45, 0.3, 0.15)


class NormIndex:
    """The rows of a shard, listed by groups of dimensions, those with the largest values first."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.cuts = [*range(0, rows.shape[1], LIST), rows.shape[1]]
        self.left = self.remaining(self.rows)

    def remaining(self, x: np.ndarray) -> np.ndarray:
        """The norm of each vector from each list on, one column for each list and a last one of zeros."""
        squares = np.stack([np.square(x[:, a:b]).sum(axis=1) for a, b in zip(self.cuts, self.cuts[1:])], axis=1)
        return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(x), 1)), axis=1))

    def search(self, asked: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (place in ``asked``, row) with a score of ``least`` or more for the vector asked, and their scores."""
        asked = asked[:, self.order]
        left = self.remaining(asked)
        # Rounding of the norms must not lose a pair that just reaches its threshold.
        bound = least - 1e-6 * np.abs(least) - 1e-3
        sums = np.zeros((len(asked), len(self.rows)))
        alive = left[:, :1] * self.left[:, 0] >= bound[:, None]
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            # A row is in no list from where on its remaining norm cannot reach the threshold with any vector asked.
            listed = np.flatnonzero((left[:, i].max(initial=0) * self.left[:, i] >= bound.min(initial=np.inf)) & alive.any(axis=0))
            sums[:, listed] += asked[:, a:b] @ self.rows[listed, a:b].T
            alive[:, listed] &= sums[:, listed] + left[:, i + 1, None] * self.left[listed, i + 1] >= bound[:, None]
        query, row = np.nonzero(alive)
        score = np.concatenate([np.einsum("ij,ij->i", asked[query[at:at + 65536]], self.rows[row[at:at + 65536]])
                                for at in range(0, len(query), 65536)] or [np.zeros(0)])
        good = score >= least[query]
        return query[good], row[good], score[good]


def fill_windows(index: NormIndex, asked: np.ndarray, floor: np.ndarray, take: Callable[[int, np.ndarray, np.ndarray], tuple[list, bool]]) -> list:
    """What ``take`` picks for each vector asked from the rows above a threshold that is lowered down to ``floor``.

    ``take`` gets the vector's place, the rows found and their scores, and tells whether lower scores could add to it.
    """
    picked: list = [[] for _ in asked]
    highest = np.linalg.norm(asked, axis=1) * index.left[:, 0].max(initial=0)
    waiting = np.arange(len(asked))
    for step in (*STEPS, -2.0):
        least = np.maximum(step * highest[waiting], floor[waiting])
        query, row, score = index.search(asked[waiting], least)
        ends = np.searchsorted(query, np.arange(len(waiting) + 1))
        open_ = np.zeros(len(waiting), bool)
        for i, place in enumerate(waiting.tolist()):
            own = slice(ends[i], ends[i + 1])
            picked[place], more = take(place, row[own], score[own])
            open_[i] = more and least[i] > floor[place] and step > -1
        waiting = waiting[open_]
        if not len(waiting):
            break
    return picked


def first_by_score(rows: np.ndarray, score: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller key."""
    return np.lexsort((keys[rows], -score))[:n]


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, from_percent: int = 80,
                   to_percent: int = 100, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For every row in ``anchors`` and each of its ``positives`` nearest rows of the same label, the ``negatives``
    highest-scored rows of other labels within the given percentages of the positive's score.

    ``vector`` holds whole numbers. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    numbers = F.col(vector).cast("array<double>")
    good = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
                         & ~F.exists(vector, lambda v: v.isNull()))
    rows = good.select(F.col(key).alias("id"), F.struct(F.col(label).alias("label"), numbers.alias("v")).alias("own"),
                       F.coalesce(anchors, F.lit(False)).alias("asks")).groupBy("id").agg(
        F.min("own").alias("own"), F.max("asks").alias("asks")).select("id", "own.*", "asks").checkpoint()
    size = rows.agg(F.coalesce(F.sum(F.size("v")), F.lit(0)).alias("numbers"), F.count_if("asks").alias("asked")).first()
    shards, blocks = max(1, -(-size["numbers"] // SHARD_NUMBERS)), max(1, -(-size["asked"] // BLOCK))
    every_shard, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shards, blocks))
    dealt = rows.select("id", "label", "v", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every_block.alias("block"))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")

    def join_shards(asked: DataFrame, search, schema: str) -> DataFrame:
        both = dealt.withColumn("asked", F.lit(False)).unionByName(
            asked.select("*", block, every_shard.alias("shard"), F.lit(True).alias("asked")), allowMissingColumns=True)
        return both.groupBy("shard", "block").applyInPandas(lambda rows: search(rows[rows["asked"]], rows[~rows["asked"]]), schema)

    def nearest_same(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            own_ids, own_labels = asked["id"].to_numpy(), asked["label"].to_numpy()

            def take(place, row, score):
                fits = (labels[row] == own_labels[place]) & (ids[row] != own_ids[place])
                row, score = row[fits], score[fits]
                best = first_by_score(row, score, ids, positives)
                return list(zip(ids[row[best]], score[best])), len(best) < positives

            found = fill_windows(NormIndex(np.stack(shard["v"])), np.stack(asked["v"]), np.full(len(asked), -np.inf), take)
            out = [(a, i, s) for a, own in zip(own_ids, found) for i, s in own]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "score"])

    asked = rows.where("asks").select("id", "label", "v")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "positive_id"))
    kind = rows.schema["id"].dataType.simpleString()
    near = join_shards(asked, nearest_same, f"anchor_id {kind}, positive_id {kind}, score double").withColumn("n", place).where(F.col("n") <= positives)
    pairs = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("score", "positive_id"))).alias("pairs"))
    # Written once, as the next join sends it to every shard.
    with_pairs = asked.join(pairs, asked["id"] == pairs["anchor_id"]).select(
        "id", "label", "v", F.col("pairs.score").alias("scores"), F.col("pairs.positive_id").alias("positive_ids")).checkpoint()

    def nearest_other(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            own_labels, scores = asked["label"].to_numpy(), asked["scores"].tolist()

            def take(place, row, score):
                fits = labels[row] != own_labels[place]
                row, score = row[fits], score[fits]
                found, more = [], False
                for i, positive in enumerate(scores[place]):
                    inside = np.flatnonzero((from_percent * positive <= 100 * score) & (100 * score <= to_percent * positive))
                    best = inside[first_by_score(row[inside], score[inside], ids, negatives)]
                    found += [(i, ids[row[b]], score[b]) for b in best]
                    more |= len(best) < negatives
                return found, more

            floor = np.array([min(from_percent * s / 100) for s in map(np.asarray, scores)])
            found = fill_windows(NormIndex(np.stack(shard["v"])), np.stack(asked["v"]), floor, take)
            out = [(a, p[i], n, s[i], x) for a, p, s, own in zip(asked["id"], asked["positive_ids"], scores, found) for i, n, x in own]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = join_shards(with_pairs, nearest_other, f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score double, negative_score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
        F.col("negative_score").cast("long").alias("negative_score"))
