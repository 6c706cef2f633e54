"""Steps that several corpus operators share: intermediate tables, numbering, joins on hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_etl.session import work_dir

BUCKET_ROWS = 20_000
HOT_SHARE = 1000


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows from a table in the shared work folder: later reads repeat no work and survive lost executors."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Adds a gap-free number from 0 within each key.

    A key's rows are dealt over buckets by a hash, numbered inside each bucket and shifted by the
    sizes of the buckets before it, so a hot key never meets in one task. The rows must come from
    a written table, since they are read twice.
    """
    buckets = max(8, rows.count() // BUCKET_ROWS)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        rows.groupBy(key, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    place = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(order)) - 1
    return (
        rows.withColumn(name, place)
        .join(shifts, [key, "_bucket"])
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_bucket", "_shift")
    )


def joined_by_group(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of rows to their group's one row, where one group may hold much of the table.

    Groups of more than a thousandth of all rows number under a thousand, so those are broadcast;
    the rest, each small, meet by a shuffle. `size` names the groups' column with their row counts.
    """
    least = rows.count() // HOT_SHARE + 1
    hot = F.broadcast(groups.where(F.col(size) > least))
    rest = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(groups.where(F.col(size) <= least), keys))
