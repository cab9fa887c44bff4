"""The append-only decision ledger: prediction, decision, action and outcome records in one table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators.running import global_rank
from shiprisk.sources.schemas import LEDGER_RECORDS


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger with its declared schema; a missing ledger is an empty one."""
    try:
        return spark.read.schema(LEDGER_RECORDS).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_RECORDS)


def ledger_append(spark: SparkSession, path: str, records: DataFrame, order: list[str] | None = None,
                  after: DataFrame | None = None) -> DataFrame:
    """Append records after the current last ``seq``; returns the appended rows.

    Missing ledger columns are null. ``seq`` continues from the ledger's maximum in the order given by
    ``order`` (default: record type, order id, decision id), assigned by a distributed rank. Files are
    partitioned by ``record_type`` so that readers of one kind skip the others. ``after`` is the whole ledger so
    far, if the folder only holds its continuation.
    """
    current = read_ledger(spark, path) if after is None else after
    start = current.agg(F.max("seq")).first()[0]
    start = -1 if start is None else start
    full = records
    for f in LEDGER_RECORDS.fields:
        if f.name not in full.columns:
            full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    keys = order or ["record_type", "order_id", "decision_id", "action_id"]
    ranked = global_rank(full, [F.col(k) for k in keys] + [F.col("record_ts")], name="_pos")
    rows = ranked.withColumn("seq", F.col("_pos") + F.lit(start + 1)).select(
        *[F.col(f.name).cast(f.dataType) for f in LEDGER_RECORDS.fields])
    rows.write.mode("append").partitionBy("record_type").parquet(path)
    return rows
