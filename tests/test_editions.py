"""Editions of a title are grouped and sequels are not, on a labelled sample of made-up names."""

from __future__ import annotations

from itertools import combinations

from catalog_etl.plans.editions import edition_groups, group_game_editions

#: Made-up names; those in one line are editions of one title.
TITLES = [
    ["Crystal Harbour", "Crystal Harbour: Game of the Year Edition", "CRYSTAL HARBOUR™ Remastered", "Crystal Harbor (2013)", "Crystal  Harbour HD"],
    ["Crystal Harbour 2", "Crystal Harbour II - Deluxe Edition"],
    ["Crystal Harbour III", "Crystal Harbour 3: Director's Cut"],
    ["Moonlit Racers 19"],
    ["Moonlit Racers 20", "Moonlit Racers 20 Ultimate Edition"],
    ["Gold", "GOLD Edition"],
    ["Bold"],
    ["Rune", "Rune [Enhanced]"],
    ["Ruin"],
    ["Die Brücke von Tal", "Die Brücke von Tal – Definitive Edition", "Die Brükce von Tal"],
    ["星の庭", "星の庭 HD"],
    ["Harbour of Crystal"],
    [None],
    ["!!!"],
    [""],
]


def test_editions_share_a_group_and_sequels_do_not(spark):
    label = {}
    rows = []
    for group, names in enumerate(TITLES):
        for name in names:
            rows.append((len(rows) * 7 % 101, name, 1))
            label[rows[-1][0]] = group
    got = edition_groups(spark.createDataFrame(rows, "id long, name string, title int").repartition(4)).collect()
    assert {r.id for r in got} == set(label)
    pairs = lambda key: {pair for pair in combinations(sorted(label), 2) if key[pair[0]] == key[pair[1]]}
    found, want = pairs({r.id: r.group_id for r in got}), pairs(label)
    recall, precision = len(found & want) / len(want), len(found & want) / len(found)
    names = {row[0]: row[1] for row in rows}
    assert recall >= 0.95 and precision >= 0.95, [[names[i] for i in pair] for pair in found ^ want]
    assert all(r.group_id == min(o.id for o in got if o.group_id == r.group_id) for r in got)


def test_every_stored_game_has_one_group(spark, odd):
    got = group_game_editions(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/stored_games.parquet").count() == got.select("id").distinct().count()
