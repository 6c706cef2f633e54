"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns with checks (number ranges, digit counts, the Luhn sum) give the base spans, which
always stand. High-recall generators propose further, overlapping spans: any word with a digit or an
at sign, any run of digits and separators, and whatever is written like a card or a national phone
number, also within such a run. Boosted trees score them by format and by the words before them. They learn
from proposals that the strict patterns decide, but see neither the checks nor a leading plus, so they
also judge what those patterns cannot: cards side by side, phone numbers without a country code.
Proposals clear of base spans and above their kind's threshold are added; cards and IP addresses must
also pass their check. Everything runs as Spark SQL expressions.

The trees and the thresholds come from the proposals of all texts, counted by their features, so the
work of learning grows with the number of different formats. The order of the rows changes nothing.

Positions count code points from 0, ends exclusive. Null texts have no spans. Rows with equal ids are
searched each on its own.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from catalog_etl.llm.quality import let
from catalog_etl.llm.tables import written

KINDS = ["email", "ip", "card", "phone"]
#: Each starts where its run of characters starts or where the last match ended, and never gives
#: characters back, so very long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Whole words with a digit or an at sign; runs of digits and separators.
PROPOSALS = [r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+", r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++"]
#: Cards in one piece or in groups of four (not a list of years).
CARD = r"(?<![0-9])(?:[0-9]{16,19}|(?!19|20)[0-9]{4}(?:[\x20-][0-9]{4}){3}(?:[\x20-][0-9]{3})?)(?![0-9])"
#: Phone numbers without a plus: (555) 123-4567, 555-123-4567, 020 7946 0958, 0044 20 7946 0958.
NATIONAL = (
    r"(?<![0-9+]|[0-9][.-]|\+[0-9]{1,3}[\x20.-])(?:(?:1[\x20.-])?(?:\([0-9]{2,5}\)[\x20-]?[0-9]{3,4}[\x20.-]?[0-9]{3,5}"
    r"|[0-9]{3}(?<gap>[\x20.-])[0-9]{3}\k<gap>[0-9]{4})|0[1-9][0-9]{0,3}[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}"
    r"|00[1-9][0-9]{0,2}[\x20-][0-9](?:[\x20-]?[0-9]){5,11})(?![0-9]|[.-][0-9])"
)
SPAN = "struct<kind:string,start:int,end:int,match:string,before:string>"
#: Words before a span that speak for personal data, and words that speak for other numbers.
CONTEXTS = {
    "contact": r"(?i)(?:mail|tel|phone|fax|call|mobile|card|visa|iban|account|contact|address|ip)\W{0,3}$",
    "reference": r"(?i)(?:order|invoice|ref|reference|isbn|issn|serial|version|part|item|id|token|key|no|nr)\W{0,4}$",
}
FEATURES = ["length", "digits", "letters", "dots", "ats", "separators", "groups", "longest_run", "last_run", "others", *CONTEXTS]
#: What all proposals weigh together at most: as much of each kind, accepted and refused.
TRAINING_SPANS = 20_000


def located(text: Column, pattern: str, kind: str, overlapping: bool = False) -> Column:
    """The pattern's matches as an array of spans, with up to 16 characters before each."""
    if overlapping:
        # Matches of no width, which split() ignores at the very start of a text.
        text, pattern = F.concat(F.lit("\n"), text), f"(?=({pattern}))"
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(overlapping))), F.split(text, pattern, -1)

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("match"),
            F.right(pair["between"], F.lit(16)).alias("before"),
        )
        return F.struct((start if overlapping else end).alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(-int(overlapping)).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    matched = F.filter(
        F.arrays_zip(found.alias("found"), between.alias("between")), lambda pair: pair["found"].isNotNull()
    )
    return F.aggregate(matched, start, add, lambda acc: acc["spans"])


def digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def holds(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern passes the kind's check."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        plain = F.regexp_replace(match, "[^0-9]", "")
        return F.length(plain).between(16, 19) & F.call_function("luhn_check", plain)
    if kind == "phone":
        return digits(match).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """The spans of all kinds that pass their checks, by kind as listed, then by start."""

    def checked(kind: str) -> Column:
        return F.filter(located(text, PATTERNS[kind], kind), lambda s: holds(kind, s["match"]))

    return F.concat(*map(checked, KINDS))


def proposed(text: Column) -> Column:
    """Overlapping proposals of at least six digits or with an at sign."""
    within = [located(text, pattern, "", overlapping=True) for pattern in (CARD, NATIONAL)]
    spans = F.concat(*[located(text, pattern, "") for pattern in PROPOSALS], *within)
    return F.filter(spans, lambda s: s["match"].contains("@") | (digits(s["match"]) >= 6))


def is_whole(pattern: str, match: Column) -> Column:
    return match.rlike(f"^(?:{pattern})$")


def is_personal(match: Column) -> Column:
    """Whether a strict pattern and its check accept a proposal from its first to its last character."""
    return reduce(or_, [is_whole(PATTERNS[kind], match) & holds(kind, match) for kind in KINDS])


def features(span: Column) -> dict[str, Column]:
    """Numbers that describe a proposal's format, without a leading plus, and what stands before it."""
    match = F.ltrim(span["match"], F.lit("+"))
    count = lambda pattern: F.regexp_count(match, F.lit(pattern)).cast("double")
    runs = F.transform(F.split(match, "[^0-9]+"), lambda run: F.length(run))
    return {
        "length": F.length(match).cast("double"),
        "digits": count("[0-9]"),
        "letters": count(r"\p{L}"),
        "dots": count(r"\."),
        "ats": count("@"),
        "separators": count(r"[\x20()-]"),
        "groups": count("[0-9]+"),
        "longest_run": F.coalesce(F.array_max(runs), F.lit(0)).cast("double"),
        "last_run": F.coalesce(F.element_at(runs, -1), F.lit(0)).cast("double"),
        "others": count(r"[^\p{L}0-9.@\x20()-]"),
        **{name: span["before"].rlike(words).cast("double") for name, words in CONTEXTS.items()},
    }


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def fitted(rows: DataFrame, most: int) -> tuple[BoostedTrees, dict[str, float]] | None:
    """Trees fitted to all proposals, and by kind the margin above which trees are right on proposals new to them.

    Every proposal counts, but those of one kind and verdict together weigh no more than their share of `most`.

    Cards and IP addresses that only fail their check are left out: their format says nothing, and the
    check follows. So are numbers written like a phone number without a country code, which the strict
    patterns cannot decide, unless the word before them says that they are something else. Phone numbers
    with a country code are also shown without it. None where no proposal is accepted.
    """
    spans = rows.select(F.explode("proposals").alias("span")).select(
        F.col("span").withField("kind", kind_of(F.col("span.match"))).alias("span"), is_personal(F.col("span.match")).alias("right")
    )
    failed = reduce(or_, [is_whole(PATTERNS[kind], F.col("span.match")) for kind in ("card", "ip")]) & ~F.col("right")
    undecided = is_whole(NATIONAL, F.col("span.match")) & ~F.col("right") & ~F.col("span.before").rlike(CONTEXTS["reference"])
    spans = spans.where(~(failed & F.col("span.kind").isin("card", "ip")) & ~undecided)
    local = F.regexp_replace("span.match", r"^\+[0-9]{1,3}[\x20.-]*", "")
    shown = F.when(F.col("span.match").startswith("+"), F.array("span.match", local)).otherwise(F.array("span.match"))
    spans = spans.select("span", "right", F.xxhash64("span.match", "span.before").alias("looks"), F.explode(shown).alias("shown"))
    described = spans.select(
        *[value.alias(name) for name, value in features(F.col("span").withField("match", F.col("shown"))).items()],
        F.col("span.kind").alias("kind"), F.col("right").cast("double").alias("label"), "looks",
    )
    # Equal proposals after equal words count once, so that copied texts do not outweigh others.
    half = F.pmod(F.xxhash64("looks"), F.lit(2)).alias("half")
    formats = written(described.distinct().groupBy(*FEATURES, "kind", "label", half).agg(F.count(F.lit(1)).alias("n")), "formats")
    sizes = {(r["kind"], r["label"]): r["n"] for r in formats.groupBy("kind", "label").agg(F.sum("n").alias("n")).collect()}
    if not any(label for _, label in sizes):
        return None
    share = {group: min(1.0, most / (2 * len(KINDS) * n)) for group, n in sizes.items()}
    each = F.coalesce(*[F.when((F.col("kind") == kind) & (F.col("label") == label), w) for (kind, label), w in share.items()])
    formats = formats.withColumn("weight", F.col("n") * each)
    # Each half is judged by trees that learned from the other.
    judged = [
        formats.where(F.col("half") == i).withColumn("margin", trees_for(formats.where(F.col("half") != i)).margin(F.array(*FEATURES)))
        for i in range(2)
    ]
    held = judged[0].unionByName(judged[1]).groupBy("kind", "margin")
    held = held.agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")).collect()
    return trees_for(formats), {kind: calibrated([r for r in held if r["kind"] == kind]) for kind in KINDS}


def trees_for(formats: DataFrame) -> BoostedTrees:
    """Trees fitted to weighted formats; where only one verdict occurs, they always give that one."""
    labels = {r["label"]: r["count"] for r in formats.groupBy("label").count().collect()}
    if len(labels) < 2:
        return BoostedTrees(FEATURES, [(1.0, -2.0 if 0.0 in labels else 2.0)])
    # So many bins that the limits to split at come from all formats.
    n = sum(labels.values())
    bins = 32 if n <= 10_000 else math.isqrt(n) + 1
    return fit_boosted_trees(formats.orderBy(*FEATURES, "label", "kind", "half"), FEATURES, "label", weight="weight", bins=bins)


def calibrated(held: list, least: float = 0.5, precision: float = 0.99) -> float:
    """The lowest margin, `least` or more, above which that share of the proposals is right."""
    limit, n, right = least, 0, 0.0
    for row in sorted(held, key=lambda r: -r["margin"]):
        n, right = n + row["n"], right + row["right"]
        if right < precision * n:
            limit = max(limit, row["margin"])
    return limit


def kind_of(match: Column) -> Column:
    """The kind an added span most resembles."""
    return (
        F.when(match.contains("@"), "email")
        .when(match.rlike(r"^[^.]*(?:\.[^.]*){3}$") & ~match.rlike(r"[\x20()+-]"), "ip")
        .when(digits(match) > 15, "card")
        .otherwise("phone")
    )


def may_be_added(match: Column) -> Column:
    """Cards and IP addresses pass their check, e-mail addresses are whole, phone numbers are written like some."""
    kind = kind_of(match)
    strict = [(kind == name) & is_whole(PATTERNS[name], match) & holds(name, match) for name in ("email", "ip", "card")]
    return reduce(or_, strict, (kind == "phone") & is_whole(NATIONAL, match))


def added_spans(proposals: Column, base: Column, trees: BoostedTrees, limits: dict[str, float]) -> Column:
    """Proposals above their kind's limit and clear of base spans; of overlapping ones the best stays."""
    clear = F.filter(proposals, lambda s: ~F.exists(base, lambda b: overlaps(b, s)) & may_be_added(s["match"]))
    scored = F.transform(
        clear,
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), kind_of(s["match"]).alias("kind"),
            let(F.array(*features(s).values()), trees.margin).alias("margin"),
        ),
    )
    limit = lambda kind: F.coalesce(*[F.when(kind == name, F.lit(float(least))) for name, least in limits.items()])
    chosen = F.array_sort(F.filter(scored, lambda s: s["margin"] > limit(s["kind"])))

    def add(kept: Column, span: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return (
            F.when((F.size(kept) == 0) | (span["start"] >= last["end"]), F.concat(kept, F.array(span)))
            .when(span["margin"] > last["margin"], F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(span)))
            .otherwise(kept)
        )

    return let(chosen, lambda spans: F.aggregate(spans, F.slice(spans, 1, 0), add))


def find_personal_data(documents: DataFrame, columns: list[str], text: str = "text", most: int = TRAINING_SPANS) -> DataFrame:
    """(row, base, spans) of every document: `row` is a struct of the given columns, the others are arrays.

    Both hold structs (kind, start, end) by kind as listed, then by start. The trees are fitted to the
    proposals of all documents, which together weigh at most `most`; every document is searched and scored.
    """
    whole = F.col("_text")
    some = whole.rlike("[0-9@]")
    none = F.array().cast(f"array<{SPAN}>")
    rows = documents.select(F.struct(*columns).alias("row"), F.coalesce(text, F.lit("")).alias("_text"))
    rows = written(
        rows.select(
            "row", F.when(some, base_spans(whole)).otherwise(none).alias("base"), F.when(some, proposed(whole)).otherwise(none).alias("proposals")
        ),
        "spans",
    )
    model = fitted(rows, most)
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    base = F.transform("base", place)
    added = F.transform(added_spans(F.col("proposals"), F.col("base"), *model), place) if model else F.slice(base, 1, 0)
    of_kind = lambda spans, kind: F.array_sort(F.filter(spans, lambda s: s["kind"] == kind))
    by_kind = lambda spans: F.concat(*[of_kind(spans, kind) for kind in KINDS])
    return rows.select("row", base.alias("base"), let(F.concat(base, added), by_kind).alias("spans"))


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap are replaced as one."""

    def add(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        mark = F.when(span["start"] >= acc["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.concat(acc["parts"], F.array(F.concat(gap, mark))).alias("parts"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, add, rest))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """(doc_id, counts of base spans by kind, base_sha256, spans) of every document."""
    found = find_personal_data(documents, ["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *[count(kind) for kind in KINDS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
