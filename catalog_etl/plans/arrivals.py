"""Loads whatever has arrived since the last run, from batches, files and harvests, in order of arrival."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.operators.flatten import flatten_records
from catalog_etl.operators.responses import first_row_per_key
from catalog_etl.plans.harvest import HarvestTables, harvest_view, harvested_records, persist
from catalog_etl.plans.load import distinct_staged
from catalog_etl.schemas import RAW_RECORD_COLUMNS, STORED_COLUMNS
from catalog_etl.session import FileSystem, ensure_checkpoint_dir, small_python_batches, work_dir
from catalog_etl.sources.staging import check_array_files, quarantined_files, staged_file_records
from catalog_etl.sources.tables import read_table

#: Each kind of source: its table, the column that names a source, and when it arrived. Ties load in this order.
SOURCES = {
    "batch": ("staged_games", "batch_id", "staged_at"),
    "file": ("staging_files", "file_name", "written_at"),
    "harvest": ("harvest_runs", "harvest_id", "started_at"),
}
ORDER = ["arrived_at", "kind", "source_number", "source_name", "pos"]


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, name, arrived_at) of every batch, file and harvest."""
    listed = [
        read_table(spark, tables_dir, table)
        .select(F.lit(source).alias("source"), F.col(name).cast("string").alias("name"), F.col(at).alias("arrived_at"))
        .distinct()
        for source, (table, name, at) in SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, listed)


class ArrivalTable:
    """The catalogue with each game's source, grown by numbered runs under one folder.

    A run writes its rejects, its bad files and its games, each into a folder of its own that a repeated
    attempt overwrites, and last the list of the sources it took in. Only runs with such a list count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, name: str, run: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/run={run}")

    def loaded(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/loaded")

    def last_run(self) -> int | None:
        if not FileSystem(self.spark, f"{self.path}/loaded").exists(f"{self.path}/loaded"):
            return None
        return self.loaded().agg(F.max("run")).first()[0]

    def games(self) -> DataFrame:
        games = self.spark.read.parquet(f"{self.path}/games")
        return games.where(F.col("run") <= self.last_run()).select(*STORED_COLUMNS, "source", "arrived_at")

    def finish(self, run: int, sources: DataFrame) -> None:
        """Records the run's sources in a single file, so it is there as a whole or not at all."""
        self.write("loaded", run, sources.coalesce(1))


def _new_records(spark: SparkSession, tables_dir: str, new: DataFrame, quarantine) -> DataFrame:
    """The records of the new sources, each with its place in the order of arrival."""

    def only_new(source: str) -> DataFrame:
        table, name, at = SOURCES[source]
        wanted = new.where(F.col("source") == source).select(F.col("name").alias("_name"))
        rows = read_table(spark, tables_dir, table)
        return rows.join(wanted, F.col(name).cast("string") == F.col("_name"), "left_semi").withColumn("arrived_at", F.col(at))

    with small_python_batches(spark):
        files = check_array_files(only_new("file")).checkpoint()
    quarantine(quarantined_files(files))
    runs = only_new("harvest")
    tables = [read_table(spark, tables_dir, name) for name in ("listing_pages", "detail_responses")]
    own = [table.join(F.broadcast(runs.select("harvest_id")), "harvest_id", "left_semi") for table in tables]
    harvested = harvested_records(harvest_view(HarvestTables(runs, *own))).join(runs.select("harvest_id", "arrived_at"), "harvest_id")
    parts = {
        "batch": (distinct_staged(only_new("batch")), F.col("batch_id"), F.lit(None), "pos"),
        "file": (staged_file_records(files, carry=("file_name", "arrived_at")), F.lit(None), F.col("file_name"), "pos"),
        "harvest": (harvested, F.col("harvest_id"), F.lit(None), "seq"),
    }
    return reduce(
        DataFrame.unionByName,
        [
            rows.select(
                F.lit(source).alias("source"),
                "arrived_at",
                F.lit(kind).alias("kind"),
                number.cast("bigint").alias("source_number"),
                name.cast("string").alias("source_name"),
                F.col(pos).cast("bigint").alias("pos"),
                *RAW_RECORD_COLUMNS,
            )
            for kind, (source, (rows, number, name, pos)) in enumerate(parts.items())
        ],
    )


def load_arrivals(spark: SparkSession, tables_dir: str, out_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """One run: adds the games of all sources that arrived up to `until` and are not loaded yet; returns the table.

    The first record of a game in order of arrival is stored, flattened and cleaned, unless the game is
    stored already. Records without an id go to `rejects`, files that can't be read to `quarantine`.
    """
    ensure_checkpoint_dir(spark)
    table = ArrivalTable(spark, out_dir)
    if table.last_run() is None:
        stored = read_table(spark, tables_dir, "stored_games").select(*STORED_COLUMNS)
        table.write("games", 0, stored.withColumns({"source": F.lit("stored"), "arrived_at": F.lit(None).cast("timestamp")}))
        table.finish(0, spark.createDataFrame([("stored", "stored_games", None)], "source string, name string, arrived_at timestamp"))
    new = arrivals(spark, tables_dir).join(table.loaded(), ["source", "name"], "left_anti")
    if until is not None:
        new = new.where(F.col("arrived_at") <= F.lit(until))
    new = new.checkpoint()
    if new.isEmpty():
        return table.games()
    run = table.last_run() + 1
    records = _new_records(spark, tables_dir, new, lambda bad: table.write("quarantine", run, bad))
    unstored = persist(records.join(table.games().select("id"), "id", "left_anti"), work_dir(spark, "arrived_records"))
    table.write("rejects", run, unstored.where("id IS NULL"))
    first = first_row_per_key(unstored.where("id IS NOT NULL"), ["id"], [F.col(c).asc() for c in ORDER])
    with small_python_batches(spark):
        table.write("games", run, flatten_records(first, carry=("source", "arrived_at")))
    table.finish(run, new.select("source", "name", "arrived_at"))
    return table.games()


def load_new_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Loads all arrivals into a copy of the stored catalogue, in several runs as if they came in over time."""
    out_dir = out_dir or work_dir(spark, "load_new_arrivals")
    shares = [i / runs for i in range(1, runs)]
    times = arrivals(spark, tables_dir).agg(F.percentile_approx("arrived_at", shares)).first()[0] if shares else []
    for until in times or []:
        load_arrivals(spark, tables_dir, out_dir, until)
    return load_arrivals(spark, tables_dir, out_dir)
