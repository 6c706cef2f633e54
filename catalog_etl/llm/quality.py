"""Quality rules for documents and for the hosts they come from.

Each document is measured on its own and fails if it is very short or mostly repeats itself. The
failures are then counted by host. A host's failure rate is shrunk towards the rate of all hosts by
a beta prior fitted to them, so a few documents do not condemn a small host; the documents of a
host whose shrunken rate is above the limit are rejected with it.

Null texts have no words and fail. Documents without a host are judged alone. Rows with equal ids
are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.tables import joined_by_group, written

BLANK = " \t\n\x0b\f\r"
BLANKS = r"[\x20\x09-\x0D]+"
#: The strength of the prior, in documents, where hosts do not differ beyond chance.
STRONGEST = 1e6
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, body) -> Column:
    """body(value), with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int) -> Column:
    """Words inside windows of `window` words that occur more than once in the array."""
    last = F.size(words) - window
    hashes = F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, window)))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def is_repeated(pairs):
            same = lambda x, j: F.coalesce(F.get(pairs, j)["h"] == x["h"], F.lit(False))
            return F.filter(pairs, lambda x, j: same(x, j - 1) | same(x, j + 1))

        starts = F.sort_array(F.transform(let(placed, is_repeated), lambda x: x["i"]))
        widths = lambda s: F.transform(
            s, lambda at, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - at, F.lit(window)))
        )
        return F.aggregate(let(starts, widths), F.lit(0).cast("long"), lambda total, n: total + n)

    return let(
        hashes,
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(
            F.lit(0).cast("long")
        ),
    )


def measured(documents: DataFrame, text: Column) -> DataFrame:
    """Adds the measures of a text and `base_failed`."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANK))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK)) != "")
    rows = documents.withColumns(
        {
            "_counts": let(
                words,
                lambda w: F.struct(
                    F.size(w).cast("long").alias("n_words"),
                    F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                    repeated_words(w, 8).alias("n_repeat_words"),
                ),
            ),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )
    rows = rows.withColumns({n: F.col("_counts")[n] for n in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def beta_prior(hosts: int, n: int, failures: int, squares: float, spread: float) -> tuple[float, float]:
    """Mean and strength, in documents, of the beta prior of the hosts' failure rates, by the method of moments.

    Takes the number of hosts, of documents and of failures, and over all hosts the sums of documents squared
    and of failures squared by documents. Hosts count by their documents. The less their rates differ
    beyond chance, the stronger the prior.
    """
    mean = failures / n if n else 0.0
    chance = mean * (1 - mean)
    room = n - squares / n - (hosts - 1) if n else 0.0
    if chance <= 0 or room <= 0:
        return mean, STRONGEST
    alike = ((spread - n * mean * mean) / chance - (hosts - 1)) / room
    return mean, min(STRONGEST, 1 / alike - 1) if 0 < alike < 1 else (0.0 if alike >= 1 else STRONGEST)


def host_verdicts(rows: DataFrame, limit: float) -> DataFrame:
    """(host, documents, host_kept) from rows with a host and `base_failed`."""
    hosts = written(
        rows.groupBy("host").agg(
            F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")
        ),
        "hosts",
    )
    n, failures = F.col("documents"), F.col("failures")
    over = hosts.where("host <> ''").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(failures).alias("failures"),
        F.sum(n.cast("double") * n).alias("squares"), F.sum(failures.cast("double") * failures / n).alias("spread"),
    ).first()
    mean, strength = beta_prior(*over)
    shrunk = (F.col("failures") + strength * mean) / (F.col("documents") + strength)
    return hosts.select("host", "documents", ((shrunk <= limit) | (F.col("host") == "")).alias("host_kept"))


def judged(documents: DataFrame, columns: list[str], text: str = "text", host: str = "source", limit: float = 0.5) -> DataFrame:
    """(row, measures, base_failed, kept) of every document; `row` is a struct of the given columns."""
    # A host of null is told from an empty one by the mark before every name.
    name = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    rows = documents.select(F.struct(*columns).alias("row"), F.col(text).alias("_text"), name.alias("host"))
    rows = written(measured(rows, F.col("_text")).drop("_text"), "measures")
    verdicts = host_verdicts(rows.select("host", "base_failed"), limit)
    return joined_by_group(rows, verdicts, ["host"], "documents").select(
        "row", *MEASURES, "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept")
    )
