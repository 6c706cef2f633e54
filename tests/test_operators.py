"""Named operators on small made-up tables, odd rows included."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from catalog_etl.functions.jsonbody import array_texts
from catalog_etl.operators.enrich import count_records, enrich_drop, enrich_keep, project_details
from catalog_etl.operators.keys import first_per_key, new_keys
from catalog_etl.operators.listing import concat_pages, page_cutoff
from catalog_etl.operators.numbering import arrival_index
from catalog_etl.operators.lookups import chosen_lookups
from catalog_etl.sources.api import keyed_lookup, paged_scan
from catalog_etl.sources.staging import StagingFileError, check_array_files, json_scan, staged_file_records


def _pages(spark, rows):
    return spark.createDataFrame(rows, "harvest_id bigint, page int, status int, body string, fetched_at timestamp")


def _runs(spark, max_page=4):
    return spark.createDataFrame([(1, 1, max_page, 20)], "harvest_id bigint, start_page int, max_page int, page_size int")


def test_page_cutoff_stops_before_first_bad_page(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    body = '{"results": [{"id": 1}]}'
    pages = _pages(spark, [(1, 1, 200, body, t), (1, 2, 200, body, t), (1, 3, 500, None, t), (1, 4, 200, body, t)])
    assert sorted(r.page for r in page_cutoff(pages, _runs(spark)).collect()) == [1, 2]
    empty = _pages(spark, [(1, 1, 200, body, t), (1, 2, 200, '{"results": []}', t), (1, 3, 200, body, t)])
    assert sorted(r.page for r in page_cutoff(empty, _runs(spark)).collect()) == [1]
    short = _pages(spark, [(1, 1, 200, body, t), (1, 2, 200, body, t)])
    assert [r.stop_page for r in page_cutoff(short, _runs(spark)).collect()] == [3, 3]


def test_concat_pages_and_arrival_index_keep_repeats_in_order(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    pages = _pages(
        spark,
        [(1, 1, 200, '{"results": [{"id": 9}, {"id": 4}]}', t), (1, 2, 200, '{"results": [{"id": 9}, {"name": "x"}]}', t)],
    )
    numbered = arrival_index(concat_pages(page_cutoff(pages, _runs(spark, 2)))).orderBy("seq").collect()
    assert [(r.seq, r.page, r.pos, r.id) for r in numbered] == [(1, 1, 1, 9), (2, 1, 2, 4), (3, 2, 1, 9), (4, 2, 2, None)]


def test_enrich_keep_and_drop(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    listing = spark.createDataFrame([(1, 1, 1, 5, "{}"), (1, 1, 2, 6, "{}"), (1, 1, 3, None, "{}"), (1, 2, 1, 5, "{}")],
                                    "harvest_id bigint, page int, pos int, id bigint, record string")
    details = spark.createDataFrame(
        [(5, 1, 200, '{"id": 50, "name": "Detail"}', t), (6, 1, 404, '{"detail": "Not found."}', t)],
        "key bigint, harvest_id bigint, status int, body string, fetched_at timestamp",
    )
    lookups = chosen_lookups(details)
    kept = {(r.page, r.pos): r.description for r in enrich_keep(listing, lookups).collect()}
    assert kept == {(1, 1): "No description available", (1, 2): "Failed to retrieve description",
                    (1, 3): "Failed to retrieve description", (2, 1): "No description available"}
    dropped = sorted((r.page, r.pos, r.id, r.name) for r in enrich_drop(listing, lookups).collect())
    assert dropped == [(1, 1, 50, "Detail"), (2, 1, 50, "Detail")]
    assert count_records(enrich_drop(listing, lookups)).first().n_records == 2
    assert count_records(listing.where("false")).first().n_records == 0


def test_project_details_keeps_only_fitting_bodies(spark):
    rows = [(1, 200, '{"id": 1, "description": null}'), (2, 200, '{"id": 2.5}'), (3, 200, '{"id": 3'), (4, 404, "{}"),
            (5, 200, '{"id": 5, "rating": 4}')]
    got = {r.key: (r.id, r.description, r.rating) for r in
           project_details(spark.createDataFrame(rows, "key bigint, status int, body string")).collect()}
    assert got == {1: (1, None, None), 5: (5, "No description available", 4.0)}


def test_first_per_key_and_new_keys(spark):
    batch = spark.createDataFrame([(9, None, 1), (9, "b", 2), (4, "x", 3)], "id bigint, name string, seq bigint")
    first = sorted((r.id, r.name) for r in first_per_key(batch).collect())
    assert first == [(4, "x"), (9, None)]
    stored = spark.createDataFrame([(4,)], "id bigint")
    assert [r.id for r in new_keys(first_per_key(batch), stored).collect()] == [9]


def test_json_scan_reads_whole_files_and_fails_on_a_bad_one(spark):
    folder = tempfile.mkdtemp(prefix="array-files-")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"id": 1, "name": "x"}, {"id": 2}]')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write("[]")
    assert sorted((r.pos, r.id) for r in json_scan(spark, folder).collect()) == [(1, 1), (2, 2)]
    with open(os.path.join(folder, "c.json"), "w") as f:
        f.write('[{"id": 1, "rating": "4.5"}]')
    with pytest.raises(StagingFileError):
        json_scan(spark, folder)


def test_paged_scan_and_keyed_lookup_with_a_made_up_service(spark):
    def fake_get(url, timeout):
        # Made-up service for the test: pages list their number, details echo the key.
        if "/games?" in url:
            return 200, '{"results": [{"id": %s}]}' % url.split("page=")[1].split("&")[0]
        return (404, '{"detail": "Not found."}') if url.endswith("/games/3?") else (200, '{"id": %s}' % url.rsplit("/", 1)[1][:-1])

    pages = paged_scan(spark, "https://catalogue.invalid/api", 1, 3, 20, get=fake_get).orderBy("page").collect()
    assert [(r.page, r.status) for r in pages] == [(1, 200), (2, 200), (3, 200)]
    keys = spark.createDataFrame([(1,), (3,), (1,)], "id bigint")
    looked = sorted((r.key, r.status) for r in keyed_lookup(keys, "https://catalogue.invalid/api", get=fake_get).collect())
    assert looked == [(1, 200), (3, 404)]


def test_load_picks_up_batches_staged_after_a_completed_load(spark, odd):
    from catalog_etl.plans.load import load_batches

    staged = spark.read.parquet(f"{odd}/staged_games.parquet")
    stored = spark.read.parquet(f"{odd}/stored_games.parquet")
    top = staged.agg({"batch_id": "max"}).first()[0]
    out = tempfile.mkdtemp(prefix="later-batches-")
    first = load_batches(spark, staged.where(f"batch_id < {top}"), stored, f"{out}/t", f"{out}/r").count()
    again = load_batches(spark, staged.where(f"batch_id < {top}"), stored, f"{out}/t", f"{out}/r").count()
    final = load_batches(spark, staged, stored, f"{out}/t", f"{out}/r").count()
    fresh = load_batches(spark, staged, stored, f"{out}/u", f"{out}/s").count()
    assert first == again
    assert final == fresh


def test_numbers_in_text_fields_do_not_fit(spark):
    # Made-up bodies: a numeric slug, a string rating, and one clean record.
    rows = [(1, 200, '{"id": 1, "slug": 5}'), (2, 200, '{"id": 2, "rating": "4.5"}'), (3, 200, '{"id": 3, "slug": "ok", "name": null}')]
    got = [r.key for r in project_details(spark.createDataFrame(rows, "key bigint, status int, body string")).collect()]
    assert got == [3]
    folder = tempfile.mkdtemp(prefix="array-files-")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"id": 1, "name": 7}]')
    with pytest.raises(StagingFileError):
        json_scan(spark, folder)


def test_large_files_and_repeated_keys_are_valid(spark):
    record = '{"id": 1, "name": "a", "id": 2, "description": "' + "long text " * 10_000 + '"}'
    files = spark.createDataFrame([("large", record), ("bad", record)], "file_name string, record string")
    content = F.when(F.col("file_name") == "large", F.concat(F.lit("["), F.repeat(F.concat("record", F.lit(",")), 20), "record", F.lit("]")))
    checked = check_array_files(files.select("file_name", F.coalesce(content, F.lit("[{}, NaN]")).alias("content")))
    assert {r.file_name: r.reason for r in checked.select("file_name", "reason").collect()} == {"large": None, "bad": "malformed JSON"}
    assert staged_file_records(checked).agg(F.count("pos"), F.min("id")).first()[:] == (21, 2)
    assert len(array_texts(f"[{record}{1_400 * (', ' + record)} ]")) == 1_401  # 140 MB
