"""Loads that go on as data arrives, strict reading of JSON, and requests sent once. All records are made up."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from catalog_etl.functions.jsonbody import is_json_object, parse_raw_record, raw_record_fits
from catalog_etl.plans.load import load_batches
from catalog_etl.sources.api import keyed_lookup, paged_scan
from catalog_etl.sources.staging import check_array_files
from catalog_etl.sources.tables import read_table
from tests.conftest import rows_of


def test_a_batch_that_arrives_late_still_loads(spark, odd):
    staged, stored = read_table(spark, odd, "staged_games"), read_table(spark, odd, "stored_games")
    middle = staged.approxQuantile("batch_id", [0.5], 0.0)[0]
    early, late = staged.where(F.col("batch_id") <= middle), staged.where(F.col("batch_id") > middle)
    once, twice = (tempfile.mkdtemp(prefix="load-") for _ in range(2))
    whole = load_batches(spark, staged, stored, f"{once}/stored", f"{once}/rejects")
    load_batches(spark, late, stored, f"{twice}/stored", f"{twice}/rejects")
    in_parts = load_batches(spark, staged, stored, f"{twice}/stored", f"{twice}/rejects")
    ids = lambda df: sorted(r["id"] for r in df.select("id").collect())
    assert early.count() and ids(in_parts) == ids(whole)
    again = load_batches(spark, staged, stored, f"{twice}/stored", f"{twice}/rejects")
    assert rows_of(again) == rows_of(in_parts)


BODIES = {
    '{"id": 1}': True, ' {"id": 1, "genres": [{"name": "x"}, {}]}\n': True, '{"id": 1, "rating": 4}': True,
    '{"id": 1} x': False, '{"id": 1} {"id": 2}': False, '{"id": 1}} {"a": 1}': False, "{'id': 1}": False, '{"rating": NaN}': False,
    '{"rating": "NaN"}': False, '{"genres": [{"name": 5}]}': False, '{"description": 5}': False, '{"id": 1, "id": 2}': False,
    '[{"id": 1}]': False, "": False,
}


def test_only_whole_json_objects_with_fitting_fields_pass(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string").withColumn("parsed", parse_raw_record(F.col("body")))
    found = df.select("body", raw_record_fits(F.col("parsed"), F.col("body")).alias("fits"), is_json_object(F.col("body")).alias("whole"))
    rows = {r["body"]: r for r in found.collect()}
    assert {b: r["fits"] for b, r in rows.items()} == BODIES
    assert rows['{"description": 5}']["whole"] and not rows['{"id": 1} x']["whole"]


@pytest.mark.parametrize(
    "content, fits",
    [
        ('[{"id": 1}]', True), ("[]", True), ('[{"id": 1}] x', False), ('[{"id": 1}] [{"id": 2}]', False), ("[{'id': 1}]", False),
        (json.dumps(['{"id": 1}']), False), ('[{"rating": "NaN"}]', False), ('[{"id": 1}, 5]', False), ("", False),
    ],
)
def test_only_whole_arrays_of_records_pass(spark, content, fits):
    checked = check_array_files(spark.createDataFrame([("f", content)], "file_name string, content string")).first()
    assert (checked["reason"] is None) == fits


def test_each_request_is_sent_once_however_often_results_are_read(spark):
    log = tempfile.mkdtemp(prefix="calls-") + "/calls"

    def get(url, timeout):
        # A made-up service; calls are counted in a file because they happen in worker processes.
        with open(log, "a") as calls:
            calls.write(url + "\n")
        return 200, "{}"

    pages = paged_scan(spark, "https://catalogue.invalid/api", 1, 3, 20, get=get)
    details = keyed_lookup(spark.createDataFrame([(5,), (5,), (6,)], "id long"), "https://catalogue.invalid/api", get=get)
    for result in (pages, details):
        result.count(), result.collect()
    calls = open(log).read().split()
    assert len(calls) == len(set(calls)) == 5
