"""Mixing sources to target weights: blocks of equal size apportioned by highest quotients (Sainte-Laguë).

All sources together give as many words as the corpus has, shared by weight; no source gives more than
``MOST_PASSES`` times what it has, and the excess goes to the others by weight. The blocks are apportioned to
sources, then each source's blocks to its shards, which are groups of documents of about ``SHARD_WORDS`` words.
A shard puts its documents in a seeded order and takes its blocks from the front, in as many passes as needed.

Defined cases: a null or empty text has size 0 and nothing taken; documents without a source are a source of
their own, the last; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.llm.texts import WORD
from shiprisk.operators.running import global_rank, ordered_running_sums

MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_WORDS = 50_000
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``place`` in code point order, ``source_size`` and ``target``; ``weights`` repeat over the sources.

    Sources reach their limit in the order of limit by weight. Running sums in that order show which do,
    and the others share what is left by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(per_source, [F.col("source").isNull(), F.col("source")], name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    limits = ranked.withColumn("weight", weight).withColumn("limit", MOST_PASSES * F.col("source_size"))
    sums = F.coalesce(F.sum("limit"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))
    total, all_weight = limits.agg(*sums).first()
    total //= MOST_PASSES
    running = ordered_running_sums(limits, [F.col("limit") / F.col("weight"), F.col("place")],
                                   {"limits": F.col("limit"), "weights": F.col("weight")})
    left, left_weight = total - F.col("limits") + F.col("limit"), all_weight - F.col("weights") + F.col("weight")
    found = running.withColumn("full", left * F.col("weight") >= F.col("limit") * left_weight)
    full, full_weight = found.where("full").agg(*sums).first()
    level = (total - full) / (all_weight - full_weight) if all_weight > full_weight else 0.0
    return found.select("source", "place", "source_size", F.when(
        F.col("full"), F.col("limit").cast("double")).otherwise(F.col("weight") * level).alias("target"))


def apportion(parties: DataFrame) -> DataFrame:
    """``team``, ``party`` and ``blocks``: each team's ``seats`` go to the highest quotients votes / (2 k - 1).

    ``parties`` has ``team``, ``party``, ``votes`` and the team's ``seats``; ties go to the smaller party. A
    party's share of the seats, less or plus half the number of parties in proportion, bounds its seats from
    both sides, so only the quotients between the bounds are ranked, about three for each party.
    """
    teams = parties.groupBy("team").agg(F.sum("votes").alias("all_votes"), F.count("*").alias("n"))
    known = parties.where("votes > 0").join(teams, "team").withColumn("part", F.col("votes") / F.col("all_votes"))
    low = F.greatest(F.lit(0), F.floor(F.col("part") * (F.col("seats") - F.col("n") / 2) - 0.5)).cast("long")
    high = (F.floor(F.col("part") * (F.col("seats") + F.col("n") / 2) + 0.5) + 1).cast("long")
    known = known.withColumn("low", low).withColumn("high", high).checkpoint()
    sure = known.groupBy("team").agg(F.sum("low").alias("sure"))
    asked = known.select("team", "party", "seats", "votes", F.explode(F.sequence(F.col("low") + 1, "high")).alias("k"))
    ranked = global_rank(asked, [(F.col("votes") / (2 * F.col("k") - 1)).desc(), F.col("party"), F.col("k")], by=["team"], name="place")
    won = ranked.join(sure, "team").where("place < seats - sure").groupBy("team", "party").agg(F.count("*").alias("more"))
    return known.join(won, ["team", "party"], "left").select(
        "team", "party", (F.col("low") + F.coalesce("more", F.lit(0))).alias("blocks"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """For every document ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken``."""
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(
        F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights).checkpoint()
    blocks = apportion(targets.select(F.lit(0).alias("team"), F.col("place").alias("party"), F.col("target").alias("votes"), F.lit(
        round(targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0] / BLOCK_WORDS)).alias("seats")))
    known = targets.join(blocks.select(F.col("party").alias("place"), F.col("blocks").alias("seats")), "place", "left")
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    # Documents without words give nothing to a shard, whatever their number, so each stands alone.
    placed = sizes.join(known.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).withColumn(
        "shard", F.when(F.col("size") > 0, F.pmod(F.xxhash64("key", F.lit(seed)), shards)).otherwise(F.xxhash64("key")))
    per_shard = placed.where("size > 0").groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.max("seats").alias("seats"))
    quotas = apportion(per_shard.select(F.col("place").alias("team"), F.col("shard").alias("party"),
                                        F.col("shard_size").cast("double").alias("votes"), "seats"))
    in_shard = Window.partitionBy("place", "shard")
    before = F.sum("size").over(in_shard.orderBy(F.xxhash64("key", F.lit(seed + 1)), "key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    ordered = placed.withColumn("before", before).withColumn("shard_size", F.sum("size").over(in_shard))
    words = F.least(F.coalesce("blocks", F.lit(0)) * BLOCK_WORDS, MOST_PASSES * F.col("shard_size"))
    dealt = ordered.join(quotas.select(F.col("team").alias("place"), F.col("party").alias("shard"), "blocks"),
                         ["place", "shard"], "left").withColumn("words", words)
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("words") - passes * F.col("shard_size") - F.col("before"), F.col("size")))
    return dealt.select(F.col("key").alias(key), "size", "source_size", "target",
                        (passes * F.col("size") + rest).cast("long").alias("taken"))


def take_words(docs: DataFrame, mixed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as mixed: one row for each pass over a text, the last cut after the words it still gives.

    All columns stay; ``n_chars``, if there, follows the text. ``key``, which may be null, names one row or equal
    rows; what equal rows give is taken from one of them.
    """
    taken = mixed.groupBy(F.col(key).alias("_key")).agg(
        F.max("size").alias("_size"), F.sum("taken").alias("_taken"), F.count("*").alias("_rows")).where("_taken > 0")
    found = docs.join(taken, docs[key].eqNullSafe(F.col("_key")))
    rows = found.where("_rows = 1").unionByName(found.where("_rows > 1").dropDuplicates(["_key"])).withColumn(
        "_left", F.explode(F.sequence(F.col("_taken"), F.lit(1), -F.col("_size"))))
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(F.col("_left") < F.col("_size"), F.array_join(F.slice(pieces, 1, F.col("_left").cast("int")), "")).otherwise(F.col(text))
    out = rows.withColumn(text, cut)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
