"""Near-duplicate text detection: word shingles, MinHash signatures and banded LSH.

Everything is JVM-side: shingles come from `split` and `slice`, each MinHash is the minimum
of seeded xxhash64 values over a shingle set, and bands are equi-join keys. Candidate pairs
are checked with the exact Jaccard index, so every returned pair is exact; LSH only decides
which pairs are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_etl.functions.text import WHITESPACE_RUN
from catalog_etl.session import ensure_checkpoint_dir


def with_word_shingles(df: DataFrame, text_col: str, out_col: str, width: int = 5) -> DataFrame:
    """Add the distinct runs of `width` consecutive words of the lower-cased text, split on white space.

    The words are computed in their own projection (read many times below, split once); the
    word array is then zipped with copies of itself shifted by 1..width-1 so each shingle is
    built in one pass.
    """
    trimmed = F.regexp_replace(F.lower(F.col(text_col)), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")
    with_words = df.withColumn("_words", F.split(trimmed, WHITESPACE_RUN))
    words = F.col("_words")
    n = F.size(words)
    shifted = F.arrays_zip(*[F.slice(words, k + 1, F.greatest(n, F.lit(1))).alias(f"w{k}") for k in range(width)])
    grams = F.transform(shifted, lambda z: F.concat_ws(" ", *[z[f"w{k}"] for k in range(width)]))
    full = F.slice(grams, 1, F.greatest(n - width + 1, F.lit(1)))
    shingles = F.when(n >= width, F.array_distinct(full)).otherwise(F.array().cast("array<string>"))
    return with_words.withColumn(out_col, shingles).drop("_words")


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def minhash_bands(sets: DataFrame, key: str, shingle_col: str, bands: int, rows: int) -> DataFrame:
    """(key, band) rows: `bands` band keys per set, each hashing `rows` seeded MinHash values.

    Shingles are exploded and hashed once; the seeded hashes and their per-set minimums are
    plain aggregate expressions, so they run in generated code with map-side partial
    aggregation.
    """
    hashed = sets.select(key, F.explode(shingle_col).alias("_s")).select(key, F.xxhash64("_s").alias("_h"))
    n = bands * rows
    mins = hashed.groupBy(key).agg(*[F.min(F.xxhash64("_h", F.lit(seed))).alias(f"_m{seed}") for seed in range(n)])
    band_keys = [
        F.xxhash64(F.lit(band), *[F.col(f"_m{band * rows + r}") for r in range(rows)]) for band in range(bands)
    ]
    return mins.select(key, F.explode(F.array(*band_keys)).alias("band"))


def near_duplicate_pairs(
    docs: DataFrame, id_col: str, shingle_col: str, threshold: float, bands: int = 12, rows: int = 5
) -> DataFrame:
    """(id_a, id_b, jaccard) with id_a < id_b and exact Jaccard >= threshold.

    Documents with the same shingle set are grouped first: their pairs have Jaccard 1 and are
    produced by an equi-join on the set, and LSH runs once per distinct set. With 12 bands of
    5 rows a pair at Jaccard 0.85 becomes a candidate with probability above 0.999, one at 0.7
    with probability about 0.89.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Shingle sets are read by several joins below; checkpointing computes them once.
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.col(shingle_col).alias("shingles"),
        F.sha2(F.array_join(F.array_sort(F.col(shingle_col)), "\u0000"), 256).alias("set_key"),
    ).checkpoint()
    sets = keyed.groupBy("set_key").agg(F.first("shingles").alias("shingles"))
    members = keyed.select("set_key", "id")

    same_set = (
        members.alias("a")
        .join(members.alias("b"), "set_key")
        .where(F.col("a.id") < F.col("b.id"))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    )

    banded = minhash_bands(sets, "set_key", "shingles", bands, rows)
    candidates = (
        banded.alias("a")
        .join(banded.alias("b"), "band")
        .where(F.col("a.set_key") < F.col("b.set_key"))
        .select(F.col("a.set_key").alias("key_a"), F.col("b.set_key").alias("key_b"))
        .distinct()
    )
    scored = (
        candidates.join(sets.select(F.col("set_key").alias("key_a"), F.col("shingles").alias("sh_a")), "key_a")
        .join(sets.select(F.col("set_key").alias("key_b"), F.col("shingles").alias("sh_b")), "key_b")
        .select("key_a", "key_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    across = (
        scored.join(members.select(F.col("set_key").alias("key_a"), F.col("id").alias("x")), "key_a")
        .join(members.select(F.col("set_key").alias("key_b"), F.col("id").alias("y")), "key_b")
        .select(
            F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), F.col("jaccard").cast("double")
        )
    )
    return same_set.unionByName(across)
