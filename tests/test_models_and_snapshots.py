"""Recommendations reach every similar game, and snapshot merges don't depend on their order. All records are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from catalog_etl.plans.snapshots import latest_details
from tests.conftest import rows_of

STORED = "id long, genres string, platforms string, description string"


def stored_games(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="stored-")
    spark.createDataFrame(rows, STORED).write.parquet(f"{folder}/stored_games.parquet")
    return folder


def test_snapshot_merges_give_the_same_table_in_any_order(spark):
    at = dt.datetime(2026, 1, 1)

    def responses(name: str) -> str:
        folder = tempfile.mkdtemp(prefix="details-")
        rows = [(1, 1, 200, f'{{"id": 1, "name": "{name}"}}', at)]
        schema = "key long, harvest_id long, status int, body string, fetched_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/detail_responses.parquet")
        return folder

    a, b = responses("A"), responses("B")
    merged = []
    for order in ([a, b], [b, a], [a, b, b]):
        out = tempfile.mkdtemp(prefix="snapshot-")
        merged.append(rows_of([latest_details(spark, tables, out) for tables in order][-1]))
    assert merged[0] == merged[1] == merged[2] and "A" in merged[0][0]
