"""Address filter, conversation tree and hard negatives against plain versions of their rules, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catalog_etl.llm import conversation_trie as trie
from catalog_etl.llm import hard_negatives as negatives
from catalog_etl.llm.url_filter import UrlRule, filter_urls

RULES = [UrlRule.parse("block", "net/"), UrlRule.parse("allow", "good.net/en/"), UrlRule.parse("allow", "org/fr/")]

# ---------------------------------------------------------------- addresses


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    address = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = address.partition("/")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.address), default=None)


def test_rules_decide_where_they_fit(spark):
    urls = [
        None, "", "no address", "http://", "HTTP://WWW.Good.NET/en/1?x#y", "http://good.net/EN/", "http://bad.net", "x://net/",
        "http://notnet/", "http://a.org/fr/2", "http://a.org/fr", "http://a.org?fr/", "http://É.net/ü", "a://b://c.net/", "http://a.net/x\ny",
        "http://a.net/" + "long" * 20_000,
    ]
    rows = [(i, url, 1, 2, 3) for i, url in enumerate([*urls, urls[4], None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host int, `a.b` int, rule int").repartition(3)
    got = filter_urls(pages, RULES).collect()
    assert Counter(r.page_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        host, path = plain_parts(rows[r.page_id][1])
        rule = plain_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.address)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
        if not host + path:
            assert r.verdict == "allow"


def test_unruled_addresses_follow_the_examples(spark):
    draw = random.Random(3)
    words = {"allow": ["history", "science", "garden", "library"], "block": ["casino", "jackpot", "betting", "poker"]}
    urls, kinds = [], []
    for i in range(600):
        kind = draw.choice(["allow", "block"])
        top = "zone" if i % 3 == 0 else {"allow": "org", "block": "net"}[kind]
        site = "-".join(draw.choices(words[kind], k=2)) + str(draw.randrange(60))
        urls.append((i, f"http://{site}.{top}/fr/{draw.choice(words[kind])}"))
        kinds.append(kind)
    got = filter_urls(spark.createDataFrame(urls, "page_id long, url string"), RULES).where("rule IS NULL").collect()
    assert len(got) == 200
    assert sum(r.verdict == kinds[r.page_id] for r in got) >= 180


def test_no_addresses_or_no_examples(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://b.com/")], "page_id long, url string")
    assert filter_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in filter_urls(pages, RULES).collect()} == {"allow"}


# ---------------------------------------------------------------- conversations


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * words
    ends = {n: ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(n)) for n, held in members.items()}
    return {
        (
            min(held), len(n), min(members[n[:-1]]) if n else None, len(held), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(ends[n].encode()).hexdigest(),
        )
        for n, held in members.items()
    }


@pytest.mark.parametrize("block", [1, 2, 4])
def test_tree_equals_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "ID_BITS", 2)  # several pieces of ids for each node
    draw = random.Random(block)
    conversations = {}
    for conv_id in range(120):
        # Made-up turns: a third of the conversations are copies, the others part ways at some turn.
        n = 6 if conv_id % 3 == 0 else draw.randrange(0, 11)
        conversations[conv_id] = [("user" if i % 2 else "", f"turn {i}" if conv_id % 3 == 0 else draw.choice(["", "a b", f"turn {i}"])) for i in range(n)]
    conversations[500] = [("user", "word " * 50_000)]
    rows = [(c, i or None, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5, None]], "conv_id long")
    assert {tuple(r) for r in trie.conversation_trie(turns, ids).collect()} == plain_tree(conversations)


def test_tree_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(turns).count() == 0


# ---------------------------------------------------------------- vectors


def plain_negatives(rows):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, v in rows:
        if anchor % 10 == 0:
            ranked = sorted((-score(v, w), i, other) for i, other, w in rows if i != anchor)
            for s, positive, _ in [r for r in ranked if r[2] == label][:5]:
                near = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
                found += [(anchor, positive, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [4096, 3])
def test_negatives_equal_plain_version(spark, monkeypatch, at_once):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    draw = random.Random(at_once)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 3, [c + draw.gauss(0, 0.3) for c in centres[i % 4]]) for i in range(300)]
    rows += [(300 + i, i % 2, rows[7][2]) for i in range(40)]  # equal vectors: ties
    rows += [(400, 1, [0.0] * 6), (401, None, [1.0] * 6), (402, 1, None), (403, 2, [1.0, None] * 3), (404, 0, [float("inf")] * 6)]
    rows += [(405, 0, [float("nan")] * 6), (410, 2, [90_000.0] * 6), (411, 1, [90_000.0] * 6), (412, 2, [1.0] * 3), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, angle int")
    got = negatives.hard_negatives(table.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows)


def test_negatives_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
