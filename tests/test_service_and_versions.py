"""Asking a service, version history, catalogue sync and loads of new arrivals against plain versions of their rules."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catalog_etl.plans import arrivals, history
from catalog_etl.plans.service import harvest_from_service
from catalog_etl.schemas import DEFAULT_DESCRIPTION, STORED_COLUMNS, STORED_SCHEMA
from catalog_etl.sinks.buckets import BucketedTable
from catalog_etl.sources.service import RecordedService
from catalog_etl.sources.tables import read_table
from tests import brute_force as bf
from tests.conftest import normalize, rows_of


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="jobs-") + "/out"


def files_under(path: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


# ---------------------------------------------------------------- service


def counting_service(recorded: RecordedService, log: str):
    """The recorded service, noting each call and how many were open with it."""

    class Counting:
        def get(self, path, params):
            call = Path(log, "open", uuid.uuid4().hex)
            call.touch()
            n_open = len(os.listdir(call.parent))
            time.sleep(0.002)
            answer = recorded.get(path, params)
            request = f"{path}-{params}".replace("/", "_")
            Path(log, "calls", f"{request}#{n_open}#{call.name}").touch()
            call.unlink()
            return answer

    return Counting()


def test_each_request_is_sent_once_and_few_at_a_time(spark, odd):
    log = tempfile.mkdtemp(prefix="calls-")
    for name in ("open", "calls"):
        os.mkdir(f"{log}/{name}")
    tables = [read_table(spark, odd, name) for name in ("listing_pages", "detail_responses")]
    service = counting_service(RecordedService.record(*tables, fresh_dir()), log)
    out = fresh_dir()
    result = harvest_from_service(spark, odd, out, service, in_flight=3)
    got = {(r.harvest_id, r.kind, r.target): (r.status, r.body) for r in result.collect()}

    ref, want = bf.harvest(odd), {}
    for run in ref["runs"]:
        h = run["harvest_id"]
        asked = ref["kept_pages"][h] + ([ref["stops"][h]] if ref["stops"][h] is not None else [])
        want |= {(h, "page", p): ref["pages"].get((h, p)) for p in asked}
    want |= {(e["harvest_id"], "lookup", e["id"]): ref["details"].get((e["harvest_id"], e["id"])) for e in ref["elements"] if e["id"] is not None}
    assert got == {k: (v["status"], v["body"]) if v else (-1, None) for k, v in want.items()}

    calls = [name.split("#") for name in os.listdir(f"{log}/calls")]
    assert len({request for request, _, _ in calls}) == len(calls) == len(want)
    assert 1 < max(int(n_open) for _, n_open, _ in calls) <= 3
    listed = {r.harvest_id: r.n_listed for r in spark.read.parquet(f"{out}/report_listed").collect()}
    assert listed == {run["harvest_id"]: sum(e["harvest_id"] == run["harvest_id"] for e in ref["elements"]) for run in ref["runs"]}


# ---------------------------------------------------------------- versions


def plain_counted(tables_dir) -> dict[int, list[tuple]]:
    """Per game id: (fetched_at, body, flattened values) of its counted responses, one per time, in order."""
    found = {}
    for row in bf.read(tables_dir, "detail_responses"):
        body = bf.load_json(row["body"]) if row["status"] == 200 else None
        if bf.fits(body) and body.get("id") is not None:
            at = (body["id"], row["fetched_at"])
            found[at] = min(found.get(at, row["body"]), row["body"])
    per_id = defaultdict(list)
    for (game, at), text in sorted(found.items()):
        body = bf.load_json(text)
        fields = {name: body.get(name) for name in ("id", "slug", "name", "released", "background_image", "rating", "metacritic", "playtime")}
        fields["rating"] = None if fields["rating"] is None else float(fields["rating"])
        fields |= {"parent_platforms": bf.platforms_of(body.get("parent_platforms")), "genres": bf.genres_of(body.get("genres"))}
        fields["description"] = body.get("description", bf.DEFAULT)
        per_id[game].append((at, text, bf.flatten(fields)[1:]))
    return per_id


def plain_history(tables_dir) -> list[tuple]:
    rows = []
    for game, responses in plain_counted(tables_dir).items():
        since, current = responses[0][0], responses[0][2]
        for at, _, values in responses[1:]:
            if values != current:
                changed = tuple(name for name, a, b in zip(STORED_COLUMNS[1:], current, values) if a != b)
                rows.append((game, since, at, *current, changed))
                since, current = at, values
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def test_history_is_the_same_however_it_is_merged(spark, odd):
    want = plain_history(odd)
    assert want
    whole = fresh_dir()
    assert rows_of(history.stored_games_history(spark, odd, whole)) == want
    before = files_under(whole)
    assert rows_of(history.stored_games_history(spark, odd, whole)) == want
    assert files_under(whole) == before

    details, parts = read_table(spark, odd, "detail_responses"), fresh_dir()
    part = F.pmod(F.xxhash64("fetched_at", "status"), F.lit(3))  # each merge brings rows older than those before it
    for i in range(3):
        merged = history.merge_into_history(spark, details.where(part == i), parts)
    assert rows_of(merged) == want
    newest = {r.id: tuple(normalize(v) for v in r[1:]) for r in spark.read.parquet(f"{parts}/snapshot").where("id IS NOT NULL").drop("bucket").collect()}
    assert newest == {game: tuple(normalize(v) for v in (r[-1][0], *r[-1][2])) for game, r in plain_counted(odd).items()}


def test_sync_rewrites_only_what_changed(spark, odd):
    answers = defaultdict(list)
    for game, responses in plain_counted(odd).items():
        answers[game] += [(-at.timestamp(), 0, text, values) for at, text, values in responses]
    for row in bf.read(odd, "detail_responses"):
        if row["status"] == 404:
            answers[row["key"]].append((-row["fetched_at"].timestamp(), 1, "", None))
    want = []
    for row in bf.read(odd, "stored_games"):
        stored = tuple(row[name] for name in STORED_COLUMNS[1:])
        _, gone, _, values = min(answers[row["id"]], default=(0, 0, "", stored))
        if values and values[-1] in (None, "", DEFAULT_DESCRIPTION):
            values = (*values[:-1], stored[-1])
        action = "removed" if gone else "unchanged" if values == stored else "updated"
        want.append((row["id"], action, *(values if action == "updated" else stored)))
    want = sorted((tuple(normalize(v) for v in r) for r in want), key=repr)
    assert {r[1] for r in want} >= {"updated", "unchanged"}

    out = fresh_dir()
    assert rows_of(history.sync_stored_catalogue(spark, odd, out)) == want
    kept = sorted(((r[0], *r[2:]) for r in want if r[1] != "removed"), key=repr)
    catalogue, archive = (BucketedTable(spark, f"{out}/{name}", STORED_SCHEMA) for name in ("catalogue", "archive"))
    assert rows_of(catalogue.rows()) == kept
    assert rows_of(archive.rows()) == sorted(((r[0], *r[2:]) for r in want if r[1] == "removed"), key=repr)
    before = files_under(out)
    assert {r.action for r in history.sync_stored_catalogue(spark, odd, out).collect()} == {"unchanged"}
    assert files_under(out) == before

    # The service drops one game: its bucket alone gets new files, and it moves to the archive.
    game = kept[0][0]
    gone = spark.createDataFrame([(game, 1, 404, None, kept[0][0])], "key long, harvest_id long, status int, body string, at long")
    history.sync_catalogue(spark, gone.select("key", "harvest_id", "status", "body", F.timestamp_seconds("at").alias("fetched_at")), catalogue, archive)
    assert rows_of(catalogue.rows()) == kept[1:]
    assert archive.rows().where(F.col("id") == game).count() == 1
    rewritten = {Path(name).parent.name for name in files_under(f"{out}/catalogue").keys() - before.keys()}
    assert len(rewritten) == 1


def test_answers_are_dealt_out_and_sorted_without_their_parsed_fields(spark, odd):
    answers = history.deciding_answers(read_table(spark, odd, "detail_responses"), read_table(spark, odd, "stored_games"))
    plan = answers._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [key" in plan
    sorted_rows = plan[plan.index("Window [") :]
    assert " AS parent_platforms" not in sorted_rows and " AS genres" not in sorted_rows


# ---------------------------------------------------------------- arrivals


def plain_arrivals(spark, tables_dir) -> list[tuple]:
    records = []
    for r in bf.read(tables_dir, "staged_games"):
        platforms = None if r["parent_platforms"] is None else tuple((None,) if e is None or e["platform"] is None else ((e["platform"]["name"],),) for e in r["parent_platforms"])
        genres = None if r["genres"] is None else tuple((None if e is None else e["name"],) for e in r["genres"])
        records.append(((r["staged_at"], 0, r["batch_id"], r["pos"]), "batch", bf.flatten(r | {"parent_platforms": platforms, "genres": genres})))
    for r in bf.read(tables_dir, "staging_files"):
        content = bf.load_json(r["content"])
        if isinstance(content, list) and all(map(bf.fits, content)) and not any(isinstance(e.get("rating"), str) for e in content):
            for pos, e in enumerate(content):
                fields = {name: e.get(name) for name in ("id", "slug", "name", "released", "background_image", "metacritic", "playtime", "description")}
                fields |= {"rating": None if e.get("rating") is None else float(e["rating"]), "parent_platforms": bf.platforms_of(e.get("parent_platforms")), "genres": bf.genres_of(e.get("genres"))}
                records.append(((r["written_at"], 1, r["file_name"], pos), "file", bf.flatten(fields)))
    ref = bf.harvest(tables_dir)
    started = {run["harvest_id"]: run["started_at"] for run in ref["runs"]}
    records += [((started[r["harvest_id"]], 2, r["harvest_id"], r["seq"]), "harvest", bf.flatten(r)) for r in ref["records"]]
    games = {r["id"]: (*(r[name] for name in STORED_COLUMNS), "stored", None) for r in bf.read(tables_dir, "stored_games")}
    for (at, *_), source, values in sorted(records, key=lambda r: r[0]):
        if values[0] is not None:
            games.setdefault(values[0], (*values, source, at))
    return sorted((tuple(normalize(v) for v in r) for r in games.values()), key=repr)


@pytest.mark.parametrize("runs", [1, 4])
def test_arrivals_give_the_same_table_in_any_number_of_runs(spark, odd, runs):
    out = fresh_dir()
    want = plain_arrivals(spark, odd)
    assert {r[-2] for r in want} >= {"stored", "batch"}
    assert rows_of(arrivals.load_new_arrivals(spark, odd, out, runs=runs)) == want
    before = files_under(out)
    assert len({Path(name).parent.name for name in before if "/loaded/" in name}) == runs + 1
    assert rows_of(arrivals.load_arrivals(spark, odd, out)) == want
    assert files_under(out) == before
    assert spark.read.parquet(f"{out}/rejects").where("id IS NOT NULL").count() == 0
    bad = {r["file_name"] for r in bf.read(odd, "staging_files") if not isinstance(bf.load_json(r["content"]), list)}
    assert {r.file_name for r in spark.read.parquet(f"{out}/quarantine").collect()} >= bad
