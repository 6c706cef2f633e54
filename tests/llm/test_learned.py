"""Operators with fitted models: page text, personal data, toxicity. All texts here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from catalog_etl.llm.page_text import Page, extract_main_text
from catalog_etl.llm.personal_data import FEATURES, find_personal_data, listed, personal_data_report, redacted, trees_for
from catalog_etl.llm.toxicity import score_toxicity

WORDS = "river stone light walk table green open window paper slow north garden music early winter bread".split()


def sentences(rng: random.Random, n: int) -> str:
    return ". ".join(" ".join(rng.choices(WORDS, k=8)).capitalize() for _ in range(n)) + "."


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str | None) -> str:
    def passes(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn(digits)
        return kind == "email" or 8 <= len(digits) <= 15

    found = ((k, m) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(k, m[0]))
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)


@pytest.fixture(scope="module")
def private(spark):
    """Texts glued together from made-up contact data and from what resembles it."""
    parts = [
        "a.b@c.d", "@", ".", "1", "22", "4111 1111 1111 1111", "+", "1.2.3.4", "300.1.1.1", "é", "😀", " ", "-", "_x",
        "4111111111111111", "(55)", "+1 (555) 555-1234", "\n", "tel ", "ab12cd34ef56",
    ]
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(12))), "z") for i in range(800)]
    return spark.createDataFrame([*rows, rows[3], (900, None, "z"), (None, "x@y.example", None)], "doc_id long, text string, spans string")


def test_base_spans_match_plain_patterns(private):
    texts = {r["doc_id"]: r["text"] for r in private.collect()}
    for r in personal_data_report(private).collect():
        want = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(r["spans"].split(","))
        assert r["n_email"] == want.count("email") and r["n_phone"] == want.count("phone")


def test_very_long_runs_are_searched_in_linear_time(spark):
    texts = ["1" * 200_000, "a" * 200_000 + "@", "a@b" + ".c" * 20_000, "1." * 10_000]
    rows = personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_email"] + r["n_ip"] for r in rows} == {0: 0, 1: 0, 2: 1, 3: 2500}


def test_masked_texts_keep_everything_else(private):
    found = find_personal_data(private, ["text"]).select("row.text", listed(F.col("spans")).alias("s"), redacted(F.col("row.text"), F.col("spans")).alias("masked"))
    for r in found.collect():
        if r["text"] is None:
            assert r["masked"] is None
            continue
        want, at = "", 0
        for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in r["s"].split(",") if s)):
            want += r["text"][at : max(at, start)] + (f"[{kind.upper()}]" if start >= at else "")
            at = max(at, end)
        assert r["masked"] == want + r["text"][at:]


def test_cards_side_by_side_and_phones_without_plus_are_added(spark):
    # Made-up numbers: cards with a right check digit, others with a wrong one, phones, dates.
    rng = random.Random(9)

    def number(right: bool) -> str:
        plain = "4" + "".join(rng.choices("0123456789", k=14))
        last = next(d for d in "0123456789" if luhn(plain + d))
        return plain + (last if right else str((int(last) + 5) % 10))

    grouped = lambda n: " ".join(n[i : i + 4] for i in range(0, 16, 4))
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = []
    for _ in range(150):
        rows += [f"river {number(True)} stone", f"river {number(False)} stone", f"walk +1 {phone()} slow", f"on 2024-05-{rng.randrange(10, 30)} and"]
    cases = {
        f"river {number(True)} {number(True)} stone": "river [CARD] [CARD] stone",
        f"{grouped(number(True))} {grouped(number(True))}, light": "[CARD] [CARD], light",
        f"walk {phone()}, then {phone()}.": "walk [PHONE], then [PHONE].",
        (wrong := f"river {number(False)} {number(False)} stone on 2024-05-11 and 20240511"): wrong,
    }
    table = spark.createDataFrame([(t,) for t in [*rows, *cases]], "text string")
    found = find_personal_data(table, ["text"]).select("row.text", redacted(F.col("row.text"), F.col("spans")).alias("masked"))
    masked = {r["text"]: r["masked"] for r in found.collect()}
    assert {t: masked[t] for t in cases} == cases


def test_added_spans_depend_on_content_and_context_not_on_row_order(spark):
    # Made-up cards and phone numbers; the same digits after "order no" are no phone number.
    rng = random.Random(12)
    cards = []
    while len(cards) < 80:
        n = "4" + "".join(rng.choices("0123456789", k=15))
        if luhn(n):
            cards.append(n)
    rows = [f"river {n} stone" for n in cards[:60]] + [f"{a} {b}" for a, b in zip(cards[60:70], cards[70:])]
    for _ in range(150):
        local = f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
        rows += [f"please call +1 {local} soon", f"your order no {local} left"]
    cases = {"please call 212-555-0147 soon": "please call [PHONE] soon", "your order no 212-555-0147 left": "your order no 212-555-0147 left"}
    rows += cases
    results = []
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame([(t,) for t in order], "text string").repartition(1 + len(results))
        found = find_personal_data(table, ["text"], most=400)
        results.append({r["text"]: r["masked"] for r in found.select("row.text", redacted(F.col("row.text"), F.col("spans")).alias("masked")).collect()})
    assert results[0] == results[1]
    assert {t: results[0][t] for t in cases} == cases
    assert all(results[0][f"{a} {b}"] == "[CARD] [CARD]" for a, b in zip(cards[60:70], cards[70:]))


def test_every_proposal_teaches_however_little_it_weighs(spark):
    # Made-up phone numbers and order numbers, far more than the weight that they share.
    rng = random.Random(21)
    rows = []
    for _ in range(300):
        local = f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
        rows += [f"please call +1 {local} soon", f"your order no {local} left"]
    cases = {"please call 212-555-0147 soon": "please call [PHONE] soon", "your order no 212-555-0147 left": "your order no 212-555-0147 left"}
    table = spark.createDataFrame([(t,) for t in [*rows, *cases]], "text string")
    found = find_personal_data(table, ["text"], most=8).select("row.text", redacted(F.col("row.text"), F.col("spans")).alias("masked"))
    masked = {r["text"]: r["masked"] for r in found.collect()}
    assert {t: masked[t] for t in cases} == cases


def test_one_rare_format_among_many_is_learned(spark):
    rare = F.when(F.col("id") == 20_000, 1.0).otherwise(0.0)
    formats = spark.range(40_000).select(
        *[(rare if name == "dots" else F.lit(0.0)).alias(name) for name in FEATURES], rare.alias("label"),
        F.lit("ip").alias("kind"), F.lit(0).alias("half"), F.when(rare == 1, 40_000.0).otherwise(1.0).alias("weight"),
    )
    trees = trees_for(formats)
    margin = lambda dots: trees.margin(F.array(*[F.lit(dots if name == "dots" else 0.0) for name in FEATURES]))
    found = spark.range(1).select(margin(1.0).alias("rare"), margin(0.0).alias("common")).first()
    assert found["rare"] > 0 > found["common"]


def test_page_text_is_the_article(spark):
    rng = random.Random(6)
    rows, want = [], {}
    for i in range(60):
        title, parts = sentences(rng, 1), [sentences(rng, rng.randint(2, 9)) for _ in range(rng.randint(2, 6))]
        opened, closed = [("<article>", "</article>"), ('<div class="post-content">', "</div>"), ("<main>", "</main>")][i % 3]
        inside = f"<h1>{title}</h1>" + "".join(f"<p>{p.replace('river', '<b>ri</b>ver')} &amp;\n&eacute;<br>" for p in parts)
        comments = f'<div class="comments"><p>{sentences(rng, 3)}</p></div>' if i % 2 else ""
        rows.append((i, None, f"<html><head><title>x</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/a>{title}</a></li></ul></nav>"
                     f'<div class="ad">{sentences(rng, 1)}</div>{opened}{inside}{closed}{comments}<footer>&copy; {sentences(rng, 1)}</footer>'))
        want[i] = " ".join([title, *(f"{p} & é" for p in parts)])
    rows += [(60, "u", None), (61, "u", ""), (62, "u", "<div"), rows[0]]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows) and all(len(r["text"]) == r["n_chars"] for r in found)
    assert all(r["text"] == "" for r in found if r["page_id"] >= 60)
    right = sum(r["text"] == want.get(r["page_id"]) for r in found)
    assert right >= 0.9 * len(want)


def test_choices_never_contradict_those_above():
    page = Page("<div><p>one</p><div><p>two</p></div></div>")
    names = {text: i for i, text in enumerate(page.texts) if text}
    scores = [0.9] * len(page.tags)
    scores[page.parents[page.parents[names["two"]]]] = 0.0001  # the inner block is dropped with all it holds
    assert page.decoded(scores) == "one"


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    insults = ["idiot", "stupid", "pathetic", "trash", "worthless", "clown"]
    rows = []
    for i in range(900):
        words = rng.choices(WORDS, k=60)
        if i % 5 == 0:
            for word in rng.sample(insults, 3):
                words.insert(rng.randrange(60), word)
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, ""), (None, "river")]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)] + [(5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["toxic"] for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert len(found) == len(rows)
    held_out = range(600, 900)
    assert sum(found[i] == (i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert not found[1000] and not found[1001]


def test_toxicity_without_labels_or_documents(spark):
    rows = spark.createDataFrame([(1, "river " * 100_000), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert [r["toxic"] for r in score_toxicity(rows, labels.limit(0)).collect()] == [False, False]
    assert score_toxicity(rows.limit(0), labels).count() == 0
