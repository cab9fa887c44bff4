"""Running totals that stay distributed when one key holds a large share of the rows.

Two building blocks:

* :func:`as_of_totals` answers "sum of event deltas of the same key at or before time t" for many
  query times. Trailing-window counts, sums and observed rates are all expressed as enter / leave
  deltas, so a window of any width costs one sort, in integers, with no sliding frame. A block of time
  belongs to the key, so a hot key is spread over as many tasks as it has blocks.
* :func:`ordered_running_sums` gives a global (or per-group) inclusive running sum in a total order,
  as a rank or cumulative count. Rows are range-partitioned on the full sort key, summed inside each
  partition, and partition totals supply the offsets, so no window runs on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_totals(rows: DataFrame, keys: list[str], values: list[str], time: str, asks: str) -> DataFrame:
    """For each query row, the sums of ``values`` over delta rows of the same keys with time <= its time.

    Both kinds of rows come in one frame, where ``asks`` is true for queries, whose own values are 0. Rows that are
    partitioned by ``keys`` already are not shuffled again.
    """
    upto = Window.partitionBy(*keys).orderBy(time, asks).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(*[c for c in rows.columns if c not in values], *[
        F.sum(F.coalesce(F.col(v), F.lit(0))).over(upto).alias(v) for v in values]).where(asks)


def ordered_running_sums(df: DataFrame, order: list[Column], values: dict[str, Column],
                         by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` in the total order ``order``, per group ``by``.

    ``order`` must be a total order (end it with a unique key). Rows are range-partitioned on
    ``by + order`` and materialised once; a window inside each (partition, group) sums locally, and
    the totals of earlier partitions of the same group are added as offsets. Only a group that began in an
    earlier partition has one, so there is at most one offset for each partition, and they are broadcast.
    """
    by = list(by or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = df.select("*", *[c.alias(k) for k, c in values.items()])
    # The range boundaries are sampled when the exchange runs, so the partitioned rows are written
    # once (reliable checkpoint in the shared checkpoint folder): local sums and partition totals then
    # read the same partitions, also after an executor is lost.
    ranged = named.repartitionByRange(n, *[F.col(b) for b in by], *order).withColumn(
        "_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(k).over(local_w).alias("_loc_" + k) for k in values])
    totals = local.groupBy("_pid", *by).agg(*[F.sum(k).alias(k) for k in values])
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *by, F.count("*").over(earlier).alias("_earlier"), *[
        F.sum(k).over(earlier).alias("_off_" + k) for k in values]).where("_earlier > 0").drop("_earlier")
    out = local.join(F.broadcast(offsets), ["_pid", *by], "left")
    return out.select(
        *[c for c in df.columns],
        *[(F.col("_loc_" + k) + F.coalesce(F.col("_off_" + k), F.lit(0))).alias(k) for k in values])


def global_rank(df: DataFrame, order: list[Column], by: list[str] | None = None, name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """0-based rank of each row in a total order, per group ``by``, without a single-task window."""
    out = ordered_running_sums(df, order, {name: F.lit(1).cast("long")}, by=by, partitions=partitions)
    return out.withColumn(name, F.col(name) - 1)


def exact_quantiles(df: DataFrame, value: str, qs: list[float], by: list[str] | None = None,
                    method: str = "linear") -> DataFrame:
    """Exact quantiles of ``value`` per group, without gathering a group's values in one task.

    Rows are ranked in value order (distributed, see :func:`global_rank`), and only the rows at the
    needed positions are picked. ``linear`` interpolates between positions ``floor(q (n - 1))`` and
    the next one; ``lower`` takes the value at index ``floor(q (n - 1))``. Returns ``by``, ``q`` and
    ``value``; groups without values are absent.
    """
    by = list(by or [])
    v = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v")).withColumn(
        "_tie", F.monotonically_increasing_id())
    ranked = global_rank(v, [F.col("_v"), F.col("_tie")], by=by, name="_pos")
    sizes = v.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    targets = sizes.select(*by, "_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")).select(
        *by, "q", (F.col("q") * (F.col("_n") - 1)).alias("_h"))
    targets = targets.withColumn("_lo", F.floor("_h").cast("long")).withColumn(
        "_hi", F.when(F.lit(method == "linear"), F.ceil("_h").cast("long")).otherwise(F.col("_lo")))
    # The positions wanted are rows, so the join has a key of its own for each and never a whole group on one.
    wanted = targets.select("*", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos"))
    same = [ranked[c].eqNullSafe(wanted[c]) for c in by] + [ranked["_pos"] == wanted["_pos"]]
    at = F.col("_pos")
    picked = wanted.join(ranked.select(*[ranked[c] for c in by], "_pos", "_v"), same).select(
        *[wanted[c] for c in (*by, "q", "_h", "_lo", "_hi", "_pos")], "_v").groupBy(*by, "q", "_h", "_lo").agg(
        F.max(F.when(at == F.col("_lo"), F.col("_v"))).alias("_a"), F.max(F.when(at == F.col("_hi"), F.col("_v"))).alias("_b"))
    frac = F.col("_h") - F.col("_lo")
    val = F.when(frac == 0, F.col("_a")).otherwise(F.col("_a") + frac * (F.col("_b") - F.col("_a")))
    return picked.select(*by, "q", val.alias("value"))
