"""Key operators behind insert-or-ignore: first row per key, new keys, and per-row outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.operators.responses import first_row_per_key

INSERTED = "inserted"
ALREADY_STORED = "already stored"
REPEAT = "repeat"
NULL_ID = "null id"


def first_per_key(df: DataFrame, key: str = "id", order_by: Sequence[str] = ("seq",)) -> DataFrame:
    """The earliest whole row of each key, nulls in other columns included."""
    return first_row_per_key(df, [key], [F.col(c).asc() for c in order_by])


def new_keys(batch: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is not in the stored table yet."""
    return batch.join(stored.select(key).distinct(), key, "left_anti")


def load_outcomes(
    staged: DataFrame, stored: DataFrame, key: str = "id", order_by: Sequence[str] = ("batch_id", "pos")
) -> DataFrame:
    """Each staged row with its insert-or-ignore outcome.

    'null id' for a null key, 'already stored' for a stored key, 'inserted' for the first row
    of each other key in `order_by` order, and 'repeat' for its later rows.
    """
    order_by = list(order_by)
    stored_keys = stored.select(F.col(key).alias("_stored_key")).distinct()
    flagged = staged.join(stored_keys, F.col(key) == F.col("_stored_key"), "left")
    first = (
        flagged.where(F.col(key).isNotNull() & F.col("_stored_key").isNull())
        .groupBy(key)
        .agg(F.min(F.struct(*order_by)).alias("_first"))
    )
    joined = flagged.join(first, key, "left")
    is_first = F.struct(*[F.col(c) for c in order_by]) == F.col("_first")
    outcome = (
        F.when(F.col(key).isNull(), F.lit(NULL_ID))
        .when(F.col("_stored_key").isNotNull(), F.lit(ALREADY_STORED))
        .when(is_first, F.lit(INSERTED))
        .otherwise(F.lit(REPEAT))
    )
    return joined.withColumn("outcome", outcome).drop("_stored_key", "_first")

