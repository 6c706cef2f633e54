"""Choosing one recorded response among retries and repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row of each key under `order`.

    Planned as a row_number filter, which Spark runs as a partial per-partition top-1 before the
    shuffle and a final top-1 after it, so a hot key ships one row per map partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def response_order(ts: str = "fetched_at", status: str = "status", body: str = "body") -> list:
    """Latest fetch first; ties go to the lowest status, then the smallest body."""
    return [F.col(ts).desc(), F.col(status).asc(), F.col(body).asc_nulls_last()]


def latest_response(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The recorded response that counts for each key: latest fetch, then lowest status, then smallest body."""
    return first_row_per_key(df, keys, response_order())
