"""Approximate nearest neighbours by cosine: a robust-pruned directed graph for each shard of the vectors.

Vectors of equal direction are one entry that knows its smallest ids. Entries are dealt to shards of bounded size. In a
shard, greedy searches from a few fixed entries propose neighbours for each vector; pruning with a relaxed
distance keeps edges in different directions. Queries travel in blocks to every shard, where a beam search
finds candidates; these are scored anew in double precision, and the best of all shards are kept.

Defined cases: vectors that are null, zero or hold a null or non-finite component take no part; a query with
fewer other vectors than asked gets them all; equal scores are ordered by id; of rows that share an id the smallest vector
counts. All vectors have one length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 2048
QUERY_BLOCK = 1024
#: Edges of a vector, entries kept during a search, and how much nearer a kept neighbour must be to replace another.
EDGES, BEAM, RELAX = 28, 96, 1.2
ENTRIES = 24
BATCH = 256


def beam_search(x: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The entries nearest to each query that a walk over the graph finds, and their distances; -1 where fewer.

    All queries walk in step: each expands its nearest unexpanded entries until its beam has none.
    """
    rows = np.arange(len(queries))[:, None]
    start = np.unique(np.linspace(0, len(x) - 1, ENTRIES).astype(np.int64))
    seen = np.zeros((len(queries), len(x) + 1), bool)
    seen[:, -1] = seen[rows, start] = True
    ids = np.full((len(queries), beam), -1)
    near = np.full(ids.shape, np.inf, np.float32)
    ids[:, :len(start)], near[:, :len(start)] = start, 1 - queries @ x[start].T
    open_ = ids >= 0
    while open_.any():
        pick = np.argpartition(np.where(open_, near, np.inf), 4, axis=1)[:, :4]
        asked = np.where(open_[rows, pick], ids[rows, pick], -1)
        open_[rows, pick] = False
        found = np.sort(np.where(asked[:, :, None] >= 0, edges[asked], -1).reshape(len(queries), -1), axis=1)
        fresh = ~seen[rows, found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        far = np.where(fresh, 1 - (x[found] @ queries[:, :, None])[:, :, 0], np.inf)
        all_near = np.concatenate((near, far), axis=1)
        best = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        ids = np.concatenate((ids, np.where(fresh, found, -1)), axis=1)[rows, best]
        open_ = np.concatenate((open_, fresh), axis=1)[rows, best]
        near = all_near[rows, best]
    return ids, near


def prune(x: np.ndarray, own: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` of the proposed ``ids`` for each vector: the nearest, less those much nearer to one kept before."""
    near = np.where((ids >= 0) & (ids != own[:, None]), 1 - (x[ids] @ x[own][:, :, None])[:, :, 0], np.inf)
    order = np.argsort(near, axis=1, kind="stable")
    rows = np.arange(len(own))
    ids, near = ids[rows[:, None], order], near[rows[:, None], order]
    between = 1 - x[ids] @ x[ids].transpose(0, 2, 1)
    alive, out = np.isfinite(near), np.full((len(own), EDGES), -1)
    for k in range(EDGES):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        out[:, k] = np.where(some, ids[rows, first], -1)
        alive &= ~(some[:, None] & (RELAX * between[rows, first] <= near))
        alive[rows, first] = False
    return out


def build_graph(x: np.ndarray) -> np.ndarray:
    """Edges of each unit vector, from a random graph that every vector's search and pruning improves."""
    n = len(x)
    edges = np.random.default_rng(n).integers(0, n, (n, EDGES))
    for own in np.array_split(np.random.default_rng(1).permutation(n), -(-n // BATCH)):
        found, _ = beam_search(x, edges, x[own])
        edges[own] = prune(x, own, np.concatenate((found, edges[own]), axis=1))
        # The other way round, a few new edges for each vector at a time.
        to, back = edges[own].ravel(), np.repeat(own, EDGES)
        to, back = to[to >= 0], back[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        place = np.arange(len(to)) - np.searchsorted(to, to)
        for at in range(0, int(place.max(initial=-1)) + 1, 16):
            now = (place >= at) & (place < at + 16)
            ends, row = np.unique(to[now], return_inverse=True)
            more = np.full((len(ends), 16), -1)
            more[row, place[now] - at] = back[now]
            edges[ends] = prune(x, ends, np.concatenate((edges[ends], more), axis=1))
    return edges


def usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine, of the ``k`` nearest to each row in ``queries``."""
    good = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("v"), queries.alias("asks")).groupBy(
        "id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")).checkpoint()
    largest = F.array_max(F.transform("v", lambda x: F.abs(x.cast("double"))))  # no square overflows after dividing by it
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    # Rounded, as multiples of one vector differ in the last digits.
    by_direction = Window.partitionBy("direction").orderBy("id")
    # Of equal directions only the smallest k + 1 ids can be among a query's k nearest. Spark cuts before it shuffles.
    scaled = good.select("id", "v", F.transform("v", lambda x: x.cast("double") / largest).alias("scaled"))
    firsts = scaled.select("id", "v", F.transform("scaled", lambda x: F.round(x / length, 9)).alias("direction")).withColumn(
        "n", F.row_number().over(by_direction)).where(F.col("n") <= k + 1)
    entries = firsts.groupBy("direction").agg(F.min_by("v", "id").alias("v"), F.sort_array(F.collect_list("id")).alias("ids")).select("v", "ids").checkpoint()
    shards = max(1, -(-entries.count() // SHARD))

    def index(key_, rows):
        x = unit(np.stack(rows["v"])).astype(np.float32)
        return pd.DataFrame({"shard": [key_[0]], "v": [rows["v"].tolist()], "ids": [rows["ids"].tolist()],
                             "edges": [build_graph(x).astype(np.int32).ravel()]})

    kind = entries.schema["v"].dataType.simpleString()
    graphs = entries.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
        index, f"shard int, v array<{kind}>, ids array<array<long>>, edges array<int>").checkpoint()
    asked = good.where("asks").select("id", "v")
    blocks = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asked.count() // QUERY_BLOCK)))).alias("block")).agg(
        F.collect_list(F.struct("id", "v")).alias("asked"))
    # Every block goes to every shard. Spark expects neither side to be large, so the join is told to sort: broadcasting
    # one would gather it in the driver.
    tasks = blocks.select("asked", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).join(graphs.hint("merge"), "shard")

    def search(batches):
        for batch in batches:
            for task in batch.itertuples(index=False):
                ids = [a["id"] for a in task.asked]
                found = search_shard(np.stack(task.v), task.ids, np.reshape(task.edges, (-1, EDGES)), ids,
                                     np.stack([a["v"] for a in task.asked]), k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = tasks.repartition(F.xxhash64("shard", F.col("asked")[0]["id"])).mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_shard(vectors: np.ndarray, ids: list, edges: np.ndarray, query_ids: list[int], queries: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` nearest of one shard for each query, without the query's own row."""
    x, q = unit(vectors), unit(queries)
    out = []
    for at in range(0, len(q), BATCH):
        near, _ = beam_search(x.astype(np.float32), edges, q[at:at + BATCH].astype(np.float32))
        for query, query_id, found in zip(q[at:at + BATCH], query_ids[at:at + BATCH], near):
            found = found[found >= 0]
            score = (x[found] * query).sum(axis=1)
            rows = [(-s, i) for s, f in zip(score.tolist(), found) for i in ids[f] if i != query_id]
            out += [(query_id, i, -s) for s, i in sorted(rows)[:k]]
    return out
