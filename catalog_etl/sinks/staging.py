"""Staged harvest output as JSON Lines, one folder per harvest, nulls written explicitly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_JSON_WRITE = {"ignoreNullFields": "false"}


def json_sink(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite `path` with every record as JSON Lines, null fields included.

    An empty frame still produces the folder, so an empty harvest leaves an empty dataset.
    """
    if partition_by:
        # Grouping rows by the partition value inside each task keeps one open file per task.
        df = df.sortWithinPartitions(partition_by)
    writer = df.write.mode("overwrite").options(**_JSON_WRITE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def add_empty_partitions(spark: SparkSession, path: str, column: str, values: DataFrame, schema: T.StructType) -> None:
    """Give every value of `column` in `values` that has no rows at `path` an empty folder of its own.

    `values` holds one row per expected partition value (for example one per harvest run), a
    small table; its missing values are collected to write one empty dataset each.
    """
    present = spark.read.schema(schema).json(path).select(column).distinct()
    missing = [r[0] for r in values.select(column).distinct().join(present, column, "left_anti").collect()]
    body = T.StructType([f for f in schema.fields if f.name != column])
    for value in missing:
        spark.createDataFrame([], body).write.mode("overwrite").options(**_JSON_WRITE).json(f"{path}/{column}={value}")


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by `json_sink`; a record that does not fit the schema fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
