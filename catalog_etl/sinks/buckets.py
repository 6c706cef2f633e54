"""Tables keyed by id whose rows lie in buckets, so that a merge rewrites only the buckets it touches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.session import FileSystem

BUCKET = "bucket"
READY = "ready-"


class BucketedTable:
    """A Parquet table partitioned by a hash of its key; a table that does not exist yet has no rows.

    Whole buckets are replaced by Spark's dynamic partition overwrite; the others keep their files. Only
    one writer may work on a table at a time, always with the same number of buckets. Each bucket starts
    with one row without a key, which readers never see: it lets a bucket be emptied by overwriting it.

    The new rows are complete in a folder beside the table before any of its files goes. If Spark stops
    while buckets are being replaced, opening the table again for use completes the change.
    `spread` names columns that tell a bucket's rows apart, so that several tasks write a large one.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, key: str = "id", buckets: int = 64, spread: tuple[str, ...] = ()
    ):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, key, buckets
        self.spread = spread
        self.changes, self.files = f"{path}-changes", FileSystem(spark, path)
        self.complete_changes()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of the given buckets; no other files are read."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())]))
        rows = stored.parquet(self.path)
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(buckets))
        return rows.where(F.col(self.key).isNotNull()).select(*self.schema.names)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that the rows belong to: a list no longer than the number of buckets."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def within(self, rows: DataFrame, buckets: list[int]) -> DataFrame:
        return rows.where(self.bucket().isin(buckets))

    def overwrite(self, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Replaces the given buckets, or all, by the rows, all of which must belong there."""
        buckets = list(range(self.buckets)) if buckets is None else buckets
        if not buckets:
            return
        self.complete_changes()
        marks = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
        rows = rows.select(*self.schema.names, self.bucket().alias(BUCKET)).unionByName(marks, allowMissingColumns=True)
        change = uuid.uuid4().hex
        partial = f"{self.changes}/partial-{change}"
        if self.exists():
            rows.write.parquet(partial)
        else:
            self.in_buckets(rows).parquet(partial)
        self.files.rename(partial, f"{self.changes}/{READY}{change}")
        if applied := self.apply_change(f"{READY}{change}"):
            self.files.remove(applied)

    def in_buckets(self, rows: DataFrame) -> DataFrameWriter:
        """A writer of the rows in the table's own layout, a folder per bucket."""
        rows = rows.repartition(BUCKET, *self.spread).sortWithinPartitions(BUCKET, self.key, *self.spread)
        return rows.write.partitionBy(BUCKET)

    def complete_changes(self) -> None:
        """Applies a change whose rows were complete when its writer stopped."""
        for name in self.files.list_names(self.changes):
            if name.startswith(READY):
                self.apply_change(name)

    def apply_change(self, name: str) -> str | None:
        """Replaces the buckets that the change holds, and returns the folder where its rows then lie.

        The first change has the table's layout and becomes the table, so nothing is left of it.
        """
        if not self.exists():
            self.files.rename(f"{self.changes}/{name}", self.path)
            return None
        stored = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        rows = self.spark.read.schema(stored).parquet(f"{self.changes}/{name}")
        self.in_buckets(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)
        applied = f"{self.changes}/applied-{name}"
        self.files.rename(f"{self.changes}/{name}", applied)
        return applied
