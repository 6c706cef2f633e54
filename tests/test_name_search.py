"""Searches for parts of names against a plain search through every name."""

from __future__ import annotations

import re
import tempfile

from catalog_etl.plans.name_search import NameIndex, search_game_names
from tests import brute_force as bf


def plain_search(names: dict[int, str], searches: set[str]) -> set[tuple]:
    return {(s, i, n.lower().find(s) + 1) for s in searches if s for i, n in names.items() if s in n.lower()}


def test_stored_names_find_each_other(spark, odd):
    names = {r["id"]: r["name"] for r in bf.read(odd, "stored_games") if r["name"] is not None}
    want = plain_search(names, {n.lower().strip() for n in names.values()})
    got = [tuple(r) for r in search_game_names(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_any_text_is_found_from_few_files(spark, capsys):
    names = {1: "Star Wars", 2: "100% Orange_Juice", 3: "  A\\B ", 4: "é😀x😀y", 5: "aaaa", 6: "a", 7: "", 8: "star\nwars", 9: "x" * 5_000 + "end"}
    path = tempfile.mkdtemp(prefix="names-") + "/index"
    index = NameIndex(spark, path)
    index.write(spark.createDataFrame([*names.items(), (10, None)], "id long, name string"))
    searches = {"", "%", "_", "\\", "a", "aa", "aaa", "aaaa", "ar wa", "r\nw", "😀", "😀y", "é😀x😀", "xend", "nothing", "tar", " ", "0% o"}
    rows = spark.createDataFrame([(s,) for s in [*searches, None, "a"]], "search string")
    assert {tuple(r) for r in index.find(rows).collect()} == plain_search(names, searches)
    capsys.readouterr()
    index.runs.rows(index.runs.buckets_of(spark.createDataFrame([("ar ",)], "run string"))).explain()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = \d+", capsys.readouterr().out)
