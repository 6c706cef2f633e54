"""Catalogue jobs checked against brute-force versions and round trips."""

from __future__ import annotations

import itertools
import os
import tempfile

from pyspark.sql import functions as F

from catalog_etl.operators.minhash import near_duplicate_pairs, with_word_shingles
from catalog_etl.operators.numbering import number_by_key, number_rows
from catalog_etl.operators.sketches import frequent_items
from catalog_etl.plans import exports
from catalog_etl.schemas import STORED_SCHEMA
from catalog_etl.sinks.export import export_schema, read_export, tabular_export


def _tags(row):
    def split(text):
        return [t.lower() for t in text.split(", ") if t]

    return {"g:" + t for t in split(row["genres"])} | {"p:" + t for t in split(row["platforms"])}


def test_frequent_items_summary_is_close_on_skewed_keys(spark):
    keys = [1] * 3000 + [2] * 500 + list(range(100, 2100))
    df = spark.createDataFrame([(k,) for k in keys], "key bigint").repartition(4)
    summary = {r.key: (r.approx_rows, r.n_total) for r in frequent_items(df, "key", counters=50).collect()}
    assert summary[1][1] == len(keys)
    assert len(keys) / 51 >= 3000 - summary[1][0] >= 0
    assert len(keys) / 51 >= 500 - summary[2][0] >= 0


def test_near_duplicates_on_made_up_texts(spark):
    base = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, base), (2, base), (3, base + " extra tail words here"), (4, "short unrelated text with several words"),
         (5, base.replace("word30", "changed")), (6, "too short")],
        "id long, d string",
    )
    shingled = with_word_shingles(docs, "d", "sh").select("id", "sh")
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(shingled, "id", "sh", 0.7).collect()}
    texts = {r.id: r.d for r in docs.collect()}

    def shingles(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}

    want = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        x, y = shingles(texts[a]), shingles(texts[b])
        if x and y and len(x & y) / len(x | y) >= 0.7:
            want[(a, b)] = len(x & y) / len(x | y)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_numbering_is_gap_free_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 101, i) for i in range(101)], "id long, v long").repartition(5)
    rows = number_by_key(df, "id", "row_no", n_buckets=4).collect()
    assert sorted((r.row_no, r.id) for r in rows) == [(i + 1, i) for i in range(101)]
    pages = spark.createDataFrame([(h, p, pos) for h in (1, 2) for p in (3, 1, 2) for pos in range(1, 4)], "h long, page int, pos int")
    numbered = number_rows(pages, "seq", ["page"], [F.col("pos")], ["h"]).collect()
    for r in numbered:
        assert r.seq == (r.page - 1) * 3 + r.pos


def test_export_round_trip_keeps_spaces_quotes_breaks_and_nulls(spark):
    # Made-up rows with awkward text for the export round trip.
    rows = [
        (2, " lead", 'say "hi", ok', "", None, None, 1.5, None, 3, "PC", "", "line\nbreak"),
        (1, None, "x", "2020-01-01", "2020", "u", None, 7, None, "", "A, B", "trail "),
    ]
    df = spark.createDataFrame(rows, STORED_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "csv")
    tabular_export(df, out, order_by="id")
    back = read_export(spark, out, export_schema(STORED_SCHEMA)).collect()
    assert [tuple(r) for r in back] == [(1, *rows[1]), (2, *rows[0])]


def test_playstation_export_filters_any_case(spark, odd):
    got = exports.export_playstation_games(spark, odd).collect()
    assert all("playstation" in r.platforms.lower() for r in got)
    assert [r.row_no for r in got] == list(range(1, len(got) + 1))
    assert [r.id for r in got] == sorted(r.id for r in got)
