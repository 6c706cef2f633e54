"""A keyed snapshot table on Parquet, merged by whole versions.

Each merge writes a new version folder (hidden while being written, then renamed into place)
holding, per key, the newer of the stored row and the incoming row. Readers take the highest
committed version. Merging the same input again yields an identical version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.operators.responses import first_row_per_key
from catalog_etl.sinks.table import UNIT_COLUMN, commit_unit, committed_units

_VERSION = "v"


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(u[len(_VERSION) :]) for u in committed_units(spark, path) if u.startswith(_VERSION))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/{UNIT_COLUMN}={_VERSION}{versions[-1]:06d}")


def merge_snapshot(
    spark: SparkSession, incoming: DataFrame, path: str, key: str, newer_first: Sequence
) -> DataFrame:
    """Merge `incoming` into the snapshot at `path`; per key the first row under `newer_first` wins.

    Ties keep the stored row, so rerunning a merge changes nothing; when no incoming row wins,
    no new version is written.
    """
    current = read_snapshot(spark, path)
    incoming = incoming.withColumn("_from_snapshot", F.lit(0))
    if current is not None:
        merged = current.withColumn("_from_snapshot", F.lit(1)).unionByName(incoming)
    else:
        merged = incoming
    winners = first_row_per_key(merged, [key], list(newer_first) + [F.col("_from_snapshot").desc()])
    if current is not None and not winners.where(F.col("_from_snapshot") == 0).limit(1).count():
        return current
    versions = _versions(spark, path)
    next_version = (versions[-1] + 1) if versions else 1
    commit_unit(spark, winners.drop("_from_snapshot"), path, f"{_VERSION}{next_version:06d}")
    return read_snapshot(spark, path)
