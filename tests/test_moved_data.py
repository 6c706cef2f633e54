"""What jobs over recorded responses and staged files sort, read and hold at a time."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from catalog_etl.functions import text
from catalog_etl.plans import arrivals, harvest, load, pipeline
from catalog_etl.session import SMALL_BATCHES
from catalog_etl.sources import service, staging
from catalog_etl.sources.tables import read_table


def test_lookups_read_each_file_of_answers_once(spark, odd, monkeypatch):
    monkeypatch.setattr(service, "ANSWERS_PER_FILE", 5)
    tables = [read_table(spark, odd, name) for name in ("listing_pages", "detail_responses")]
    recorded = service.RecordedService.record(*tables, tempfile.mkdtemp(prefix="answers-") + "/out")
    wanted = tables[1].where("key IS NOT NULL").select("harvest_id", "key").distinct()
    answers = service.request_details(recorded, wanted, in_flight=3).withColumn("task", F.spark_partition_id())
    places = [tuple(r) for r in answers.select("task", recorded.place()).collect()]
    assert len(set(places)) > 3
    changes = sum(a != b for a, b in zip(places, places[1:]))
    assert changes + 1 == len(set(places)) == len({place for _, place in places})


@pytest.mark.parametrize(
    "job",
    [
        harvest.harvest_details_only,
        harvest.harvest_keep_failures,
        pipeline.harvest_to_stored_table,
        pipeline.resume_harvest_after_stop,
    ],
)
def test_records_are_numbered_without_their_contents(spark, odd, monkeypatch, job):
    sorted_columns = []
    number = harvest.arrival_index
    monkeypatch.setattr(harvest, "arrival_index", lambda rows: sorted_columns.extend(rows.columns) or number(rows))
    job(spark, odd)
    assert {"harvest_id", "page", "pos"} <= set(sorted_columns) <= {"harvest_id", "page", "pos", "id"}


@pytest.mark.parametrize("plans, job", [(load, load.load_staging_files), (arrivals, arrivals.load_new_arrivals)])
def test_whole_files_pass_through_python_in_small_batches(spark, odd, monkeypatch, plans, job):
    seen = []

    def watched(files):
        checked = staging.check_array_files(files)
        seen.append(checked._jdf.queryExecution().toString())
        return checked

    monkeypatch.setattr(plans, "check_array_files", watched)
    job(spark, odd)
    assert seen and all("BatchEvalPython" in plan and "ArrowEvalPython" not in plan for plan in seen)


def test_descriptions_and_whole_files_pass_through_python_a_few_at_a_time(spark, odd, tmp_path, monkeypatch):
    for table in Path(odd).glob("*.parquet"):
        if table.stem != "staged_games":
            (tmp_path / table.name).symlink_to(table)
    new_ids = spark.range(5_000).select((F.col("id") + 10**12).alias("id"), F.col("id").cast("int").alias("pos"))
    record = read_table(spark, odd, "staged_games").drop("id", "pos").limit(1)
    new_ids.crossJoin(record).write.parquet(f"{tmp_path}/staged_games.parquet")

    @F.pandas_udf("string")
    def rows_at_a_time(html: pd.Series) -> pd.Series:
        return pd.Series([str(len(html))] * len(html))

    def watched(files):
        files_at_a_time.append(spark.conf.get("spark.sql.execution.python.udf.maxRecordsPerBatch"))
        return staging.check_array_files(files)

    files_at_a_time, before = [], {name: spark.conf.get(name) for name in SMALL_BATCHES}
    monkeypatch.setattr(text, "_html_to_text_udf", rows_at_a_time)
    monkeypatch.setattr(arrivals, "check_array_files", watched)
    loaded = arrivals.load_new_arrivals(spark, str(tmp_path), runs=1).where("source = 'batch'")
    assert loaded.agg(F.count("id"), F.max(F.col("description").cast("int"))).first() == (5_000, 200)
    assert set(files_at_a_time) == {"10"}
    assert {name: spark.conf.get(name) for name in SMALL_BATCHES} == before
