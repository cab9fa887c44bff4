"""The marketplace's raw tables from CSV exports, with damaged rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.sources.schemas import RAW_TABLES
from shiprisk.sources.tables import MissingTableError, table_path

#: Stands for a quoted empty field while reading, as an empty field without quotes is null.
_EMPTY = "\x01"
FIELD_COUNT, BAD_VALUE = "field_count", "bad_value"


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a CSV export: ``row``, typed by ``schema``, ``fields``, the same as text, ``record`` and ``reason``.

    ``reason`` is null for a sound row, ``FIELD_COUNT`` for one with too few or too many fields (``record`` is then its text) and ``BAD_VALUE``
    for one with a value that its column's type cannot take. Quoted fields keep line breaks and outer blanks, so a file is
    read by one task; large exports should come as several files.
    """
    texts = T.StructType([*[T.StructField(c, T.StringType()) for c in schema.names], T.StructField("_record", T.StringType())])
    rows = spark.read.schema(texts).csv(path, header=True, enforceSchema=False, multiLine=True, escape='"', nullValue="", emptyValue=_EMPTY,
                                        columnNameOfCorruptRecord="_record")
    rows = rows.select("_record", F.struct(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in schema.names]).alias("fields"))
    typed = rows.select("*", F.struct(*[F.col(f"fields.{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields]).alias("row"))
    lost = reduce(lambda a, b: a | b, [F.col(f"fields.{c}").isNotNull() & F.col(f"row.{c}").isNull() for c in schema.names])
    return typed.select("row", "fields", F.col("_record").alias("record"), F.when(F.col("_record").isNotNull(), FIELD_COUNT).when(lost, BAD_VALUE).alias("reason"))


def import_exports(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """Load ``<table>.csv`` of every raw table into ``out_dir``, where all jobs can read it, and report what was loaded and set aside.

    Earlier loads are replaced. Damaged rows go to ``out_dir/damaged/<table>`` with their reason. A missing export is an error, before
    anything is written.
    """
    try:
        exports = {name: read_export(spark, f"{exports_dir.rstrip('/')}/{name}.csv", schema) for name, schema in RAW_TABLES.items()}
    except AnalysisException as error:
        raise MissingTableError(f"an export is missing under {exports_dir}: {error.getMessage()}") from error
    reports = []
    for name, schema in RAW_TABLES.items():
        # Written once, so that the file is parsed once.
        rows = exports[name].checkpoint()
        rows.where("reason IS NULL").select("row.*").write.mode("overwrite").parquet(table_path(out_dir, name))
        rows.where("reason IS NOT NULL").select("fields.*", "record", "reason").write.mode("overwrite").parquet(f"{out_dir}/damaged/{name}")
        sound = F.col("reason").isNull()
        nulls = sum((F.col(f"row.{c}").isNull().cast("long") for c in schema.names), F.lit(0))
        length = sum((F.coalesce(F.length(f"row.{f.name}"), F.lit(0)) for f in schema.fields if f.dataType == T.StringType()), F.lit(0)).cast("long")
        reports.append(rows.groupBy().agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_read"), F.count_if(sound).alias("rows_loaded"),
            F.count_if(F.col("reason") == FIELD_COUNT).alias("short_rows"), F.count_if(F.col("reason") == BAD_VALUE).alias("bad_value_rows"),
            F.coalesce(F.sum(F.when(sound, nulls)), F.lit(0)).alias("null_values"), F.coalesce(F.sum(F.when(sound, length)), F.lit(0)).alias("characters")))
    return reduce(DataFrame.unionByName, reports)
