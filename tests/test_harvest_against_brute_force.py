"""Harvest and load jobs agree with plain-Python versions of their rules on the regular and odd tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from catalog_etl.plans import harvest, load, pipeline
from tests import brute_force as bf
from tests.conftest import normalize, rows_of


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, bf.harvest(tables_dir)


RECORD_COLS = ["harvest_id", "seq", "id", "slug", "name", "released", "background_image", "rating",
               "metacritic", "playtime", "parent_platforms", "genres", "description"]


def expected_records(ref):
    return sorted((tuple(normalize(r[c]) for c in RECORD_COLS) for r in ref["records"]), key=repr)


def test_kept_listing_pages(spark, case):
    tables_dir, ref = case
    got = rows_of(harvest.kept_listing_pages(spark, tables_dir).select("harvest_id", "page", "stop_page"))
    want = sorted(((h, p, ref["stops"][h]) for h, ps in ref["kept_pages"].items() for p in ps), key=repr)
    assert got == want


def test_harvest_details_only(spark, case):
    tables_dir, ref = case
    assert rows_of(harvest.harvest_details_only(spark, tables_dir)) == expected_records(ref)


def test_resumed_harvest_equals_uninterrupted(spark, case):
    tables_dir, ref = case
    assert rows_of(pipeline.resume_harvest_after_stop(spark, tables_dir)) == expected_records(ref)


def test_harvest_keep_failures(spark, case):
    tables_dir, ref = case
    got = harvest.harvest_keep_failures(spark, tables_dir).collect()
    want = []
    seq = Counter()
    for el in ref["elements"]:
        seq[el["harvest_id"]] += 1
        resp = ref["details"].get((el["harvest_id"], el["id"])) if el["id"] is not None else None
        obj = bf.load_json(resp["body"]) if resp is not None and resp["status"] == 200 else None
        if isinstance(obj, dict):
            desc = obj["description"] if "description" in obj else bf.DEFAULT
        else:
            desc = bf.FAILED
        want.append((el["harvest_id"], seq[el["harvest_id"]], el["page"], el["pos"], el["id"], el["element"], desc))
    got_rows = sorted(((r.harvest_id, r.seq, r.page, r.pos, r.id, json.loads(r.record), r.description) for r in got), key=repr)
    assert got_rows == sorted(want, key=repr)
    # Each record is cut from its page body unchanged.
    for r in got:
        assert r.record in ref["pages"][(r.harvest_id, r.page)]["body"]


def test_harvest_counts(spark, case):
    tables_dir, ref = case
    got = {r.harvest_id: r.asDict() for r in harvest.harvest_counts(spark, tables_dir).collect()}
    for run in ref["runs"]:
        h = run["harvest_id"]
        els = [e for e in ref["elements"] if e["harvest_id"] == h]
        recs = [r for r in ref["records"] if r["harvest_id"] == h]
        assert got[h]["kept_pages"] == len(ref["kept_pages"][h])
        assert got[h]["listed_rows"] == len(els)
        assert got[h]["distinct_ids"] == len({e["id"] for e in els if e["id"] is not None})
        assert got[h]["kept_rows"] == len(recs)
        assert got[h]["failed_rows"] == len(els) - len(recs)
        assert got[h]["default_rows"] == sum(1 for r in recs if not r["_has_description"])
        failed = set()
        for i in {e["id"] for e in els if e["id"] is not None}:
            resp = ref["details"].get((h, i))
            if resp is None or resp["status"] != 200 or not bf.fits(bf.load_json(resp["body"])):
                failed.add(i)
        assert got[h]["failed_ids"] == len(failed)


def test_load_staged_batches(spark, case):
    tables_dir, _ = case
    stored = bf.read(tables_dir, "stored_games")
    staged = sorted(bf.read(tables_dir, "staged_games"), key=lambda r: (r["batch_id"], r["pos"]))
    have = {r["id"] for r in stored}
    want = [tuple(r[c] for c in ("id", "slug", "name", "datereleased", "yearreleased", "background_image", "rating",
                                 "metacritic", "playtime", "platforms", "genres", "description")) for r in stored]
    for r in staged:
        if r["id"] is None or r["id"] in have:
            continue
        have.add(r["id"])
        rec = dict(r)
        rec["parent_platforms"] = None if r["parent_platforms"] is None else tuple(
            (None,) if e["platform"] is None else ((e["platform"]["name"],),) for e in r["parent_platforms"])
        rec["genres"] = None if r["genres"] is None else tuple((e["name"],) for e in r["genres"])
        want.append(bf.flatten(rec))
    want = sorted((tuple(normalize(v) for v in w) for w in want), key=repr)
    assert rows_of(load.load_staged_batches(spark, tables_dir)) == want
    assert rows_of(load.reload_after_stop(spark, tables_dir)) == want
