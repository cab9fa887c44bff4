"""The service's prediction log as JSON lines: absent fields are told from null ones, broken lines are kept."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.sources.schemas import PREDICTION_LOG


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a log (``value``) that are not blank; a log that does not exist yet is empty."""
    try:
        return spark.read.text(path).where(F.trim("value") != "")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "value string")


def load_log_lines(spark: SparkSession, path: str, out_dir: str, schema: T.StructType = PREDICTION_LOG) -> tuple[DataFrame, DataFrame]:
    """Parse a log and write it as the tables ``prediction_log.parquet`` and ``broken_lines``, which are returned.

    A loaded row has the columns of ``schema`` and ``absent_fields``, those that its line does not name at all. A line that is no JSON
    object, or has a value that its field's type cannot take, stays as text in the second table.
    """
    damage = "_damaged"
    whole = T.StructType([*schema.fields, T.StructField(damage, T.StringType())])
    lines = read_lines(spark, path).select("value", F.json_object_keys("value").alias("keys"),
                                           F.from_json("value", whole, {"columnNameOfCorruptRecord": damage}).alias("row"))
    broken = F.col("keys").isNull() | F.col(f"row.{damage}").isNotNull()
    absent = F.array_except(F.array(*[F.lit(c) for c in sorted(schema.names)]), F.col("keys"))
    lines.where(~broken).select(*[f"row.{c}" for c in schema.names], absent.alias("absent_fields")).write.mode("overwrite").parquet(f"{out_dir}/prediction_log.parquet")
    lines.where(broken).select("value").write.mode("overwrite").text(f"{out_dir}/broken_lines")
    return spark.read.parquet(f"{out_dir}/prediction_log.parquet"), spark.read.text(f"{out_dir}/broken_lines")


def incomplete_lines(log: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """The loaded rows whose line lacks a required field, with the names of those fields in alphabetical order."""
    missing = F.array_intersect("absent_fields", F.array(*[F.lit(c) for c in required]))
    return log.select("event_id", "request_ts", "http_status", F.array_sort(missing).alias("missing_fields")).where(F.size("missing_fields") > 0)
