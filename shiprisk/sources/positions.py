"""File positions of rows, for tables whose row order carries meaning (append logs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_numbers(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add the 0-based position of each row in file order, from Parquet row indexes.

    Files are taken in path order; each file's first position is the row count of the files before
    it (one small row per file), so no sort of the rows themselves is needed.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    files = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off"))
    out = meta.join(F.broadcast(offsets), "_file")
    return out.select(*df.columns, (F.col("_off") + F.col("_idx")).cast("long").alias(name))
