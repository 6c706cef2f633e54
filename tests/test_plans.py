"""Plan shapes that matter at scale: no single-partition steps over record rows, pruned scans, partial top-1."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalog_etl.operators.numbering import number_by_key
from catalog_etl.operators.responses import latest_response
from catalog_etl.plans import catalogue, harvest, load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [harvest.lookup_plan, harvest.listing_records, harvest.harvest_counts, load.new_stored_rows,
     catalogue.top_metacritic_per_genre, load.staged_row_outcomes],
)
def test_no_single_partition_exchange(spark, sf001, job):
    assert "SinglePartition" not in plan_of(job(spark, sf001))


def test_numbering_orders_only_bucket_sizes_as_a_whole(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    lines = plan_of(number_by_key(df, "key", "row_no", n_buckets=4)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    # The only step that sees everything at once is the table of bucket sizes (one row per bucket).
    assert all("_bucket_rows" in lines[i + 1] for i in singles)


def test_latest_response_limits_before_the_shuffle(spark, sf001):
    details = spark.read.parquet(f"{sf001}/detail_responses.parquet")
    plan = plan_of(latest_response(details, ["harvest_id", "key"]))
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_python_runs_only_in_arrow_batches(spark, sf001):
    plan = plan_of(load.flattened_staged_games(spark, sf001).select(F.col("description")))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan
