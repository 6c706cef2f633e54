"""Versions of a keyed record, found in the responses that reported it over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_before(rows: DataFrame, value: Column, name: str, key: str, at: str) -> DataFrame:
    """Adds the last non-null value before each row, in order of the time `at` within its key.

    Rows are ordered day by day, and each day gets what the days before it end with, so the rows of a
    popular key are spread over many tasks.
    """
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_value", value).withColumn("_day", F.date_trunc("day", at))
    days = rows.groupBy(key, "_day").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(at))).alias("_last"))
    before = F.last("_last", ignorenulls=True).over(earlier(Window.partitionBy(key).orderBy("_day")))
    days = days.select(key, "_day", before.alias("_before"))
    same_day = F.last("_value", ignorenulls=True).over(earlier(Window.partitionBy(key, "_day").orderBy(at)))
    found = rows.withColumn("_same_day", same_day).join(days, [key, "_day"])
    return found.withColumn(name, F.coalesce("_same_day", "_before")).drop("_value", "_day", "_before", "_same_day")


def replaced_versions(responses: DataFrame, values: Sequence[str], text: str, key: str = "id", at: str = "fetched_at") -> DataFrame:
    """One row per version that a later one replaced: key, valid_from, replaced_at, its values, and which of them changed.

    A version is a run of responses that agree in all values, null-safe. `responses` holds one row per key and time.
    `text` names the value that takes most room: versions are compared by its SHA-256 digest and get it back at the end.
    """
    short = [F.sha2(v, 256).alias(v) if v == text else F.col(v) for v in values]
    rows = responses.select(key, at, F.struct(*short).alias("_now"))
    rows = with_last_before(rows, F.col("_now"), "_old", key, at)
    changed = [F.when(~F.col(f"_now.{v}").eqNullSafe(F.col(f"_old.{v}")), F.lit(v)) for v in values]
    starts = rows.where(~F.col("_now").eqNullSafe(F.col("_old"))).select(key, at, "_old", F.array_compact(F.array(*changed)).alias("changed"))
    # Only the first responses of versions are left, so the last one before is where the replaced version began.
    starts = with_last_before(starts, F.col(at), "valid_from", key, at).where(F.col("_old").isNotNull())
    texts = responses.select(key, F.col(at).alias("valid_from"), text)
    old = [F.col(v) if v == text else F.col(f"_old.{v}") for v in values]
    return starts.join(texts, [key, "valid_from"]).select(key, "valid_from", F.col(at).alias("replaced_at"), *old, "changed")
