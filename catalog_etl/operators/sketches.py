"""Bounded-memory summaries computed per partition and merged with a small shuffle."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.session import work_dir


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count from all and keep positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def frequent_items(df: DataFrame, key: str, counters: int = 2000) -> DataFrame:
    """One-pass frequent-item summary of `key`.

    Returns (key, approx_rows, n_total): approx_rows under-counts the true count by at most
    n_total / (counters + 1), and every key above that many rows is present. Each partition
    keeps at most `counters` keys, so only that many rows per partition are shuffled.
    """
    key_type = df.schema[key].dataType.simpleString()

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counts = counts.add(batch[key].value_counts(), fill_value=0)
            if len(counts) > 4 * counters:
                counts = _prune(counts, counters)
        counts = _prune(counts, counters)
        yield pd.DataFrame(
            {
                "item": counts.index.astype("int64") if key_type == "bigint" else counts.index,
                "weight": counts.values.astype("int64"),
                "part_rows": 0,
            }
        )
        yield pd.DataFrame({"item": pd.Series([None], dtype="object"), "weight": [0], "part_rows": [total]})

    summaries = df.select(key).mapInPandas(summarise, f"item {key_type}, weight bigint, part_rows bigint")
    # The small summaries are kept, so the table is scanned once though they are read twice.
    path = work_dir(df.sparkSession, "frequent-items")
    summaries.write.parquet(path)
    summaries = df.sparkSession.read.parquet(path)
    merged = summaries.groupBy("item").agg(F.sum("weight").alias("approx_rows"), F.sum("part_rows").alias("rows"))
    total = merged.where(F.col("item").isNull()).select(F.col("rows").alias("n_total"))
    items = merged.where(F.col("item").isNotNull()).select(F.col("item").alias(key), "approx_rows")
    return items.crossJoin(F.broadcast(total))
