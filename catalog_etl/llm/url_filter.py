"""Allows or blocks web addresses: by rules where one fits, else by how their characters run.

Addresses that a rule decides are the examples. Their characters train two Markov models, one for
allowed and one for blocked addresses: a character's probability comes from the longest run before it
that the examples hold, smoothed with the shorter runs. An address is allowed if the difference of its
log-likelihoods, divided by its length, reaches a limit, which is set on examples that the scoring
model has not seen.

Addresses are cut into hosts and paths at the first "://"; without one, or null, both are empty. Empty
ones have nothing to judge and are allowed, as is everything if the examples are all of one kind.
Repeated addresses train and score once. An empty table gives no rows; other columns are not read. A
long address costs time in proportion to its length. No count is capped or kept on the driver: the
runs are a table that grows with the addresses.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.tables import joined_by_group, written

CONTEXT = 4
START, END = "\x02", "\x03"
BIN = 0.01
SIDES = ("allow", "block")
# Which half of the examples a model is trained on: both, or only the one named.
HALVES = ("both", "first", "second")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, as far as paths begin with the rule's path."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, address: str) -> UrlRule:
        """From an address like "example.org/en/"."""
        host, slash, path = address.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def address(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path without query and fragment."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def first_fitting(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its address and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.address))
    found = [
        F.when(rule.fits(host, path), F.struct(F.lit(rule.address).alias("address"), F.lit(rule.verdict).alias("verdict")))
        for rule in longest_first
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<address: string, verdict: string>"))


def _runs(text: Column) -> Column:
    """Each character, and the end, with the characters before it."""
    framed = F.concat(F.lit(START * CONTEXT), text, F.lit(END))
    return F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{CONTEXT + 1}}}))."), F.lit(1))


def _seen(side: str, half: str) -> Column:
    """Counts an example for the models that train on it."""
    counts = F.col("side") == side
    return F.count_if(counts if half == "both" else counts & (F.col("half") == half))


def run_ratios(runs: DataFrame) -> DataFrame:
    """Per run: how much likelier its last character is in allowed than in blocked addresses, as a logarithm.

    One column for each training half, and `n`, the number of the run's occurrences. Lengths from one
    character up to the whole run are counted; each length's probability is
    (occurrences + kinds of next characters * probability by the shorter run) / (occurrences of the
    characters before + kinds), so a length without examples passes on what the shorter one says.
    """
    models = [(side, half) for side in SIDES for half in HALVES]
    names = [f"{side}_{half}" for side, half in models]
    whole = runs.groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), *[_seen(*model).alias(name) for model, name in zip(models, names)]
    )
    whole = written(whole, "url-runs")
    length = F.explode(F.sequence(F.lit(1), F.lit(CONTEXT + 1))).alias("length")
    ends = whole.select("*", length).withColumn("end", F.expr("right(run, length)"))
    counted = ends.groupBy("end", "length").agg(*[F.sum(name).alias(name) for name in names])
    before = counted.groupBy("length", F.expr("left(end, length - 1)").alias("before")).agg(
        *[F.sum(name).alias(f"all_{name}") for name in names],
        *[F.count_if(F.col(name) > 0).alias(f"kinds_{name}") for name in names],
    )
    steps = counted.withColumn("before", F.expr("left(end, length - 1)")).join(before, ["length", "before"])
    step = F.struct("length", *names, *[f"{part}_{name}" for part in ("all", "kinds") for name in names])
    chains = (
        ends.select("run", "n", "end")
        .join(steps.select("end", step.alias("step")), "end")
        .groupBy("run", "n")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
    )

    def probability(name: str) -> Column:
        def smoothed(shorter, at):
            total = at[f"all_{name}"] + at[f"kinds_{name}"]
            return F.when(total > 0, (at[name] + at[f"kinds_{name}"] * shorter) / total).otherwise(shorter)

        return F.aggregate("steps", F.lit(1 / 256), smoothed)

    allowed, blocked = ([probability(f"{side}_{half}") for half in HALVES] for side in SIDES)
    ratios = [(F.log(a) - F.log(b)).alias(half) for a, b, half in zip(allowed, blocked, HALVES)]
    return chains.select("run", "n", *ratios)


def best_limit(examples: DataFrame) -> float:
    """The score from which on addresses are best allowed: the two kinds' shares of wrong verdicts add up to the least.

    Scores are counted in steps of a hundredth, so what reaches the driver depends on their range alone.
    """
    at = F.floor(F.col("score") / BIN).alias("bin")
    counts = [F.count_if(F.col("side") == side).alias(side) for side in SIDES]
    bins = examples.groupBy(at).agg(*counts).orderBy("bin").collect()
    allowed, blocked = (sum(row[side] for row in bins) for side in SIDES)
    if not allowed or not blocked:
        return float("-inf")
    limit, least, missed, passed = bins[0].bin, 1.0, 0, blocked
    for row, following in zip(bins, bins[1:]):
        missed, passed = missed + row.allow, passed - row.block
        if missed / allowed + passed / blocked < least:
            # Halfway through the gap, where neither kind has examples.
            limit, least = (row.bin + 1 + following.bin) / 2, missed / allowed + passed / blocked
    return limit * BIN


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, score) of every row: the rule's address or null, "allow" or "block".

    `score` is the difference of log-likelihoods per character, null where a rule decides.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    addresses = rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("rows"))
    addresses = written(
        addresses.withColumn("fit", first_fitting(rules, F.col("host"), F.col("path"))).select(
            F.monotonically_increasing_id().alias("at"),
            "*",
            F.col("fit.verdict").alias("side"),
            # All addresses of a host are in one half, so an example is scored without its neighbours.
            F.when(F.xxhash64("host") % 2 == 0, "first").otherwise("second").alias("half"),
        ),
        "url-addresses",
    )
    runs = addresses.select("at", "side", "half", F.explode(_runs(F.concat("host", "path"))).alias("run"))
    ratios = written(run_ratios(runs), "url-ratios")
    unseen = (
        F.when(F.col("side").isNull(), F.col("both"))
        .when(F.col("half") == "first", F.col("second"))
        .otherwise(F.col("first"))
    )
    scored = joined_by_group(runs, ratios, ["run"], "n").groupBy("at").agg(F.avg(unseen).alias("score"))
    judged = written(addresses.join(scored, "at"), "url-scores")
    limit = best_limit(judged.where(F.col("side").isNotNull()))
    empty = (F.col("host") == "") & (F.col("path") == "")
    by_score = F.when(empty | (F.col("score") >= limit), "allow").otherwise("block")
    verdicts = judged.select(
        "host",
        "path",
        "rows",
        F.col("fit.address").alias("rule"),
        F.coalesce("side", by_score).alias("verdict"),
        F.when(F.col("side").isNull(), F.col("score")).alias("score"),
    )
    return joined_by_group(rows, verdicts, ["host", "path"], "rows").select(key, "host", "path", "rule", "verdict", "score")
