"""Typed reads of the table folder: one Parquet file or folder per table, named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from shiprisk.sources.schemas import ALL_TABLES, RAW_TABLES


class MissingTableError(RuntimeError):
    pass


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a missing table is an error."""
    try:
        return spark.read.schema(ALL_TABLES[name]).parquet(table_path(tables_dir, name))
    except AnalysisException as err:
        raise MissingTableError(f"table {name} is missing under {tables_dir}") from err


def read_raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eight raw marketplace tables, typed."""
    return {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}
