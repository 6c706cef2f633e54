"""Sources, sinks and a runner shared by the streaming jobs.

Sinks are logs: each micro-batch is reduced to one small row per key and committed as one folder
named by the batch id, so a batch replayed after a failure is skipped. Reading a log combines the
rows of all batches, so the streams themselves keep no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catalog_etl.session import FileSystem
from catalog_etl.sinks.table import UNIT_COLUMN, commit_unit, committed_units


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table `<folder>/<name>.parquet`: the files of that folder as they arrive, or the one file of that name."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if FileSystem(spark, path).is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def log_writer(log_path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function that commits each micro-batch's rows once under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        commit_unit(batch.sparkSession, rows, log_path, f"{batch_id:012d}")

    return write


def logged_rows(spark: SparkSession, log_path: str, empty: DataFrame) -> DataFrame:
    """The rows that all micro-batches have logged, or `empty` before the first."""
    if not committed_units(spark, log_path):
        return empty
    return spark.read.option("basePath", log_path).parquet(log_path).drop(UNIT_COLUMN)


def run_until_caught_up(stream: DataFrame, checkpoint: str, write) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
