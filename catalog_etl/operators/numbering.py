"""Gap-free 1..N numbering without a single-partition window.

The rows are sorted once by range and written with their place in their part. A row's number is its
place plus the rows before it in earlier parts, so only the table of part sizes is ever ordered as a
whole, and a group as large as the table is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_etl.session import work_dir

#: monotonically_increasing_id() counts the rows of a part in its lower 33 bits.
PLACE_BITS = 33


def number_rows(
    df: DataFrame,
    out_col: str,
    bucket_cols: Sequence[str],
    within_order: Sequence,
    group_cols: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Number rows 1..N per `group_cols`, ordered by `bucket_cols` then `within_order`.

    The source is run for the sort and for the sample that finds the parts' bounds. Without a given
    number of `parts`, their number follows the session's shuffle partitions.
    """
    order = [*group_cols, *bucket_cols, *within_order]
    ranges = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    row_id = F.monotonically_increasing_id()
    placed = ranges.sortWithinPartitions(*order).withColumns(
        {"_part": F.shiftright(row_id, PLACE_BITS), "_place": row_id.bitwiseAND((1 << PLACE_BITS) - 1)}
    )
    path = work_dir(df.sparkSession, "numbered")
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)

    # A group's rows lie side by side within a part, from its first place on.
    groups = [f"_group_{i}" for i in range(len(group_cols))]
    sizes = placed.groupBy(F.col("_part").alias("_at"), *[F.col(c).alias(g) for c, g in zip(group_cols, groups)]).agg(
        F.count(F.lit(1)).alias("_bucket_rows"), F.min("_place").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)) - F.col("_first") + 1
    shifts = sizes.select("_at", *groups, shift.alias("_shift"))
    same = F.col("_part") == F.col("_at")
    for column, group in zip(group_cols, groups):
        same &= F.col(column).eqNullSafe(F.col(group))
    numbered = placed.join(shifts, same)
    return numbered.select(*df.columns, (F.col("_place") + F.col("_shift")).cast("bigint").alias(out_col))


def number_by_key(df: DataFrame, key: str, out_col: str, n_buckets: int | None = None) -> DataFrame:
    """Number rows 1..N in ascending order of a unique `key`."""
    return number_rows(df, out_col, [key], [], parts=n_buckets)


def arrival_index(
    df: DataFrame, out_col: str = "seq", order_by: Sequence[str] = ("page", "pos"), group_cols: Sequence[str] = ("harvest_id",)
) -> DataFrame:
    """Number records 1..N per group in arrival order: the first order column is the bucket (a page)."""
    return number_rows(df, out_col, [order_by[0]], [F.col(c).asc() for c in order_by[1:]], group_cols)


def export_index(df: DataFrame, order_by: str = "id", out_col: str = "row_no") -> DataFrame:
    """Number rows 1..N in ascending order of a unique key, as exported."""
    return number_by_key(df, order_by, out_col)
