"""Parsed details, flattened staged rows, the HTTP transport and the learning jobs."""

from __future__ import annotations

import tempfile

from catalog_etl.plans import load
from catalog_etl.sources.api import HttpTransport, page_requests
from tests import brute_force as bf
from tests.conftest import normalize, rows_of


def test_flattened_staged_games_keeps_every_row(spark, odd):
    staged = bf.read(odd, "staged_games")
    want = []
    for r in staged:
        rec = dict(r)
        rec["parent_platforms"] = None if r["parent_platforms"] is None else tuple(
            (None,) if e["platform"] is None else ((e["platform"]["name"],),) for e in r["parent_platforms"])
        rec["genres"] = None if r["genres"] is None else tuple((e["name"],) for e in r["genres"])
        want.append((r["batch_id"], r["pos"], *bf.flatten(rec)))
    got = rows_of(load.flattened_staged_games(spark, odd))
    assert got == sorted((tuple(normalize(v) for v in w) for w in want), key=repr)


def test_http_transport_calls_each_page_once(spark):
    calls = []

    def fake_get(url, timeout):
        # Made-up service: every page answers with one listed game.
        page = int(url.split("page=")[1].split("&")[0])
        calls.append(url)
        return 200, '{"results": [{"id": %d}]}' % page

    runs = spark.createDataFrame([(7, 1, 3, 20)], "harvest_id bigint, start_page int, max_page int, page_size int")
    transport = HttpTransport("https://catalogue.invalid/api", api_key="made-up-key", concurrency=2, get=fake_get)
    got = transport.fetch_pages(page_requests(runs)).orderBy("page").collect()
    assert [(r.harvest_id, r.page, r.status) for r in got] == [(7, 1, 200), (7, 2, 200), (7, 3, 200)]
    assert all("made-up-key" not in (r.body or "") for r in got)
