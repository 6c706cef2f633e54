"""Reading the recorded and stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as `<tables_dir>/<name>.parquet`; columns and filters prune the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a stored Parquet table."""
    return spark.read.parquet(path)
