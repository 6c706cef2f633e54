"""Listing, response and staging reports agree with plain-Python versions of their rules."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from catalog_etl.plans import harvest, load, pipeline, snapshots
from tests import brute_force as bf
from tests.conftest import normalize, rows_of


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, bf.harvest(tables_dir)


def _ids(ref):
    per = defaultdict(list)
    for e in ref["elements"]:
        if e["id"] is not None:
            per[(e["harvest_id"], e["id"])].append(e)
    return per


def test_lookup_plan(spark, case):
    tables_dir, ref = case
    want = sorted(((h, i, len(es), es[0]["page"], es[0]["pos"]) for (h, i), es in _ids(ref).items()), key=repr)
    assert rows_of(harvest.lookup_plan(spark, tables_dir)) == want


def test_duplicate_listings(spark, case):
    tables_dir, ref = case
    want = []
    for (h, i), es in _ids(ref).items():
        if len(es) >= 2:
            names = [e["element"].get("name") for e in es]
            want.append((h, i, len(es), len(set(names)), names[0], names[-1]))
    assert rows_of(harvest.duplicate_listings(spark, tables_dir)) == sorted(want, key=repr)


def test_listing_records(spark, case):
    tables_dir, ref = case
    want = []
    for e in ref["elements"]:
        el = e["element"]

        def num(v, kind):
            if kind is int:
                return v if bf.is_int(v) else None
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

        plats = [p["platform"]["name"] for p in el.get("parent_platforms") or []
                 if isinstance(p.get("platform"), dict) and p["platform"].get("name") is not None]
        gens = [g["name"] for g in el.get("genres") or [] if g.get("name") is not None]
        want.append((e["harvest_id"], e["page"], e["pos"], e["id"] is not None, e["id"], el.get("slug"), el.get("name"),
                     el.get("released"), num(el.get("rating"), float), num(el.get("metacritic"), int),
                     num(el.get("playtime"), int), tuple(plats), tuple(gens)))
    assert rows_of(harvest.listing_records(spark, tables_dir)) == sorted((tuple(normalize(v) for v in w) for w in want), key=repr)


def test_rank_history_and_growth(spark, case):
    tables_dir, ref = case
    runs = sorted(ref["runs"], key=lambda r: (r["started_at"], r["harvest_id"]))
    size = {r["harvest_id"]: r["page_size"] for r in runs}
    best = {}
    for (h, i), es in _ids(ref).items():
        best[(h, i)] = min((e["page"] - 1) * size[h] + e["pos"] for e in es)
    want_rank, seen, want_growth = [], {}, []
    cumulative = set()
    for run in runs:
        h = run["harvest_id"]
        ids = {i for (hh, i) in best if hh == h}
        for i in ids:
            want_rank.append((h, i, run["started_at"], best[(h, i)], seen.get(i)))
        for i in ids:
            seen[i] = best[(h, i)]
        new = ids - cumulative
        cumulative |= ids
        want_growth.append((h, run["started_at"], len(ids), len(new), len(cumulative)))
    assert rows_of(harvest.listing_rank_history(spark, tables_dir)) == sorted(want_rank, key=repr)
    assert rows_of(harvest.new_ids_per_harvest(spark, tables_dir)) == sorted(want_growth, key=repr)


def test_store_coverage(spark, case):
    tables_dir, ref = case
    stored = {r["id"] for r in bf.read(tables_dir, "stored_games")}
    want = []
    for run in ref["runs"]:
        ids = {i for (h, i) in _ids(ref) if h == run["harvest_id"]}
        want.append((run["harvest_id"], len(ids), len(ids & stored), len(ids - stored)))
    assert rows_of(harvest.harvest_store_coverage(spark, tables_dir)) == sorted(want, key=repr)


def _lookup_ok(ref, h, i):
    resp = ref["details"].get((h, i))
    ok = resp is not None and resp["status"] == 200 and bf.fits(bf.load_json(resp["body"]))
    return resp, ok


def test_failed_requests(spark, case):
    tables_dir, ref = case
    want = []
    for run in ref["runs"]:
        h, stop = run["harvest_id"], ref["stops"][run["harvest_id"]]
        if stop is not None:
            resp = ref["pages"].get((h, stop))
            status = -1 if resp is None or resp["status"] == 200 else resp["status"]
            want.append(("page", h, stop, None, None, status))
    for e in ref["elements"]:
        if e["id"] is None:
            want.append(("record", e["harvest_id"], e["page"], e["pos"], None, -1))
    for (h, i) in _ids(ref):
        resp, ok = _lookup_ok(ref, h, i)
        if not ok:
            want.append(("lookup", h, None, None, i, -1 if resp is None or resp["status"] == 200 else resp["status"]))
    assert rows_of(harvest.failed_requests(spark, tables_dir)) == sorted(want, key=repr)


def test_mismatch_and_missing_descriptions(spark, case):
    tables_dir, ref = case
    want_mismatch, states = [], defaultdict(int)
    for e in ref["elements"]:
        if e["id"] is None:
            continue
        resp, ok = _lookup_ok(ref, e["harvest_id"], e["id"])
        if not ok:
            continue
        obj = json.loads(resp["body"])
        if obj.get("id") != e["id"] or obj.get("name") != e["element"].get("name"):
            want_mismatch.append((e["harvest_id"], e["page"], e["pos"], e["id"], obj.get("id"), e["element"].get("name"), obj.get("name")))
        if "description" not in obj:
            states[(e["harvest_id"], "absent")] += 1
        elif obj["description"] is None:
            states[(e["harvest_id"], "null")] += 1
        elif obj["description"] == "":
            states[(e["harvest_id"], "empty")] += 1
        elif bf.clean(obj["description"]) == "":
            states[(e["harvest_id"], "blank")] += 1
    assert rows_of(harvest.listing_detail_mismatch(spark, tables_dir)) == sorted(want_mismatch, key=repr)
    assert rows_of(harvest.missing_descriptions(spark, tables_dir)) == sorted(((h, s, n) for (h, s), n in states.items()), key=repr)


def test_latest_and_stale(spark, case):
    tables_dir, _ = case
    latest = {}
    for d in bf.read(tables_dir, "detail_responses"):
        obj = bf.load_json(d["body"]) if d["status"] == 200 else None
        if not bf.fits(obj) or obj.get("id") is None:
            continue
        key = (-d["fetched_at"].timestamp(), d["body"])
        if obj["id"] not in latest or key < latest[obj["id"]][0]:
            latest[obj["id"]] = (key, obj, d["fetched_at"])
    got = {r.id: r for r in snapshots.latest_details(spark, tables_dir).collect()}
    assert set(got) == set(latest)
    for i, (_, obj, fetched) in latest.items():
        assert got[i].fetched_at == fetched
        assert got[i].name == obj.get("name")
        desc = obj["description"] if "description" in obj else bf.DEFAULT
        assert got[i].description == bf.clean(desc)
    want = []
    for s in bf.read(tables_dir, "stored_games"):
        if s["id"] not in latest:
            continue
        _, obj, fetched = latest[s["id"]]
        rating = None if obj.get("rating") is None else float(obj["rating"])
        pairs = [(s["name"], obj.get("name")), (s["rating"], rating), (s["metacritic"], obj.get("metacritic")), (s["playtime"], obj.get("playtime"))]
        if any(a != b for a, b in pairs):
            want.append((s["id"], s["name"], obj.get("name"), s["rating"], rating, s["metacritic"], obj.get("metacritic"),
                         s["playtime"], obj.get("playtime"), fetched))
    assert rows_of(snapshots.stale_stored_games(spark, tables_dir)) == sorted((tuple(normalize(v) for v in w) for w in want), key=repr)


def test_staging_files(spark, case):
    tables_dir, _ = case
    files = sorted(bf.read(tables_dir, "staging_files"), key=lambda f: (f["written_at"], f["file_name"]))
    want = []
    for f in files:
        arr = bf.load_json(f["content"])
        if not isinstance(arr, list) or not all(bf.fits(e) for e in arr):
            continue
        for pos, e in enumerate(arr, start=1):
            rating = e.get("rating")
            want.append((f["file_name"], pos, e.get("id"), e.get("slug"), e.get("name"), e.get("released"), e.get("background_image"),
                         None if rating is None else float(rating), e.get("metacritic"), e.get("playtime"),
                         bf.platforms_of(e.get("parent_platforms")), bf.genres_of(e.get("genres")), e.get("description")))
    assert rows_of(load.staging_file_records(spark, tables_dir)) == sorted((tuple(normalize(v) for v in w) for w in want), key=repr)
    stored = bf.read(tables_dir, "stored_games")
    have = {s["id"] for s in stored}
    added = []
    for w in want:
        if w[2] is None or w[2] in have:
            continue
        have.add(w[2])
        rec = dict(zip(["id", "slug", "name", "released", "background_image", "rating", "metacritic", "playtime",
                        "parent_platforms", "genres", "description"], w[2:]))
        added.append(bf.flatten(rec))
    base = [tuple(s[c] for c in ("id", "slug", "name", "datereleased", "yearreleased", "background_image", "rating",
                                 "metacritic", "playtime", "platforms", "genres", "description")) for s in stored]
    assert rows_of(load.load_staging_files(spark, tables_dir)) == sorted((tuple(normalize(v) for v in r) for r in base + added), key=repr)


def test_harvest_to_stored_table(spark, case):
    tables_dir, ref = case
    runs = {r["harvest_id"]: r["started_at"] for r in ref["runs"]}
    stored = bf.read(tables_dir, "stored_games")
    have = {s["id"] for s in stored}
    rows = [tuple(s[c] for c in ("id", "slug", "name", "datereleased", "yearreleased", "background_image", "rating",
                                 "metacritic", "playtime", "platforms", "genres", "description")) for s in stored]
    for r in sorted(ref["records"], key=lambda r: (runs[r["harvest_id"]], r["harvest_id"], r["seq"])):
        if r["id"] is None or r["id"] in have:
            continue
        have.add(r["id"])
        rows.append(bf.flatten(r))
    assert rows_of(pipeline.harvest_to_stored_table(spark, tables_dir)) == sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
