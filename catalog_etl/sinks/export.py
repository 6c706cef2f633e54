"""Delimited-text exports for spreadsheet use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catalog_etl.operators.numbering import export_index

# Writing: a null is an empty field and '' is a quoted empty field; spaces, quotes, commas and
# line breaks are kept by quoting. Reading back uses a marker no exported text holds, so that
# only the unquoted empty field reads as null.
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = dict(_WRITE_OPTIONS, multiLine="true", nullValue="\u0000", mode="FAILFAST")


def tabular_export(df: DataFrame, path: str, order_by: str = "id", row_col: str = "row_no") -> DataFrame:
    """Write `df` as CSV with a header, `row_col` first, numbered 1..N by ascending `order_by`.

    Files come out in row order: part files follow the range partitioning of the sort.
    Returns the numbered frame that was written.
    """
    numbered = export_index(df, order_by, row_col)
    ordered = numbered.select(row_col, *df.columns).orderBy(row_col)
    ordered.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return ordered


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the exported table's types."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def export_schema(table_schema: T.StructType, row_col: str = "row_no") -> T.StructType:
    return T.StructType([T.StructField(row_col, T.LongType())] + list(table_schema.fields))
