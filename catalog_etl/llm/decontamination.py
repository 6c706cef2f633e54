"""Benchmark passages in documents, found by greedy string tiling.

Texts are compared as lower-case words; in scripts without spaces between words, each character
counts as one. Runs of five words that a document shares with a benchmark
item are the seeds of a pair. Then the longest match between the two that overlaps no earlier one
is marked, again and again, comparing windows by Karp-Rabin hashes. The marked share of the item is
its coverage, which does not depend on the order of the passages.

Items of under five words match only as a whole. Null texts hold nothing, and items without a word match nothing.
Repeated benchmark rows count once; documents with equal ids are searched each on its own.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

SEED_WORDS = 5
#: Characters of benchmark text that tasks hold at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 8_000_000
BASE = 1_000_003
#: Thai to Myanmar, Khmer, and the Chinese and Japanese blocks.
UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[^\W{UNSPACED}]+|(?!\W)[{UNSPACED}]").findall
MATCHES = ArrayType(StructType([StructField("item_id", LongType()), StructField("coverage", DoubleType())]))


def windows(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes (modulo 2^64) of all windows of a size."""
    n = max(0, len(ids) - size + 1)
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found = found * np.uint64(BASE) + ids[i : i + n]
    return found


class StringTiles:
    """Marks the longest matches of an item and a document that do not overlap."""

    def __init__(self, item: np.ndarray, document: np.ndarray):
        self.texts = [item, document]
        self.marked = [np.zeros(len(item), bool), document == 0]  # 0: not in the benchmark

    def matches(self, size: int) -> list[tuple[int, int]]:
        """Starts, in item and document, of equal unmarked windows."""
        places = defaultdict(list)
        free = []
        for text, marked in zip(self.texts, self.marked):
            taken = np.r_[0, np.cumsum(marked)]
            free.append(np.flatnonzero(taken[size:] == taken[:-size]) if len(text) >= size else [])
        hashes = [windows(text, size) for text in self.texts]
        for i in free[0]:
            places[hashes[0][i]].append(i)
        item, document = self.texts
        return [
            (i, j)
            for j in free[1]
            for i in places.get(hashes[1][j], ())
            if (item[i : i + size] == document[j : j + size]).all()
        ]

    def covered(self, least: int) -> int:
        """Words of the item inside tiles of at least this many words."""
        longest = len(self.texts[0])
        while longest >= least:
            # A match of one size holds matches of every smaller size, so the longest is found by halving.
            low, high = least - 1, longest
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if self.matches(middle) else (low, middle - 1)
            if low < least:
                break
            for i, j in self.matches(low):
                if not (self.marked[0][i : i + low].any() or self.marked[1][j : j + low].any()):
                    self.marked[0][i : i + low] = True
                    self.marked[1][j : j + low] = True
            longest = low
        return int(self.marked[0].sum())


class Benchmark:
    """A block of benchmark items, indexed by the hashes of their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.items = []
        seeds = defaultdict(set)
        self.short = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORDS(text.lower())], np.uint64)
            if 0 < len(ids) < SEED_WORDS:
                self.short[len(ids)][int(windows(ids, len(ids))[0])].append((item_id, ids))
                continue
            for seed in windows(ids, SEED_WORDS).tolist():
                seeds[seed].add(len(self.items))
            self.items.append((item_id, ids))
        self.seeds = dict(seeds)
        self.sorted_seeds = np.array(sorted(seeds), np.uint64)

    def whole(self, ids: np.ndarray) -> list[dict]:
        """Items of under five words that stand in the text."""
        found = {}
        for size, items in self.short.items():
            hashes = windows(ids, size)
            for place in np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64))).tolist():
                for item_id, own in items[int(hashes[place])]:
                    if (own == ids[place : place + size]).all():
                        found[item_id, own.tobytes()] = {"item_id": item_id, "coverage": 1.0}
        return list(found.values())

    def found(self, text: str | None, least: float) -> list[dict]:
        """Items whose coverage by the text is at least `least`."""
        words = WORDS((text or "").lower())
        get = self.numbers.get
        ids = np.array([get(w, 0) for w in words], np.uint64)
        found = self.whole(ids)
        if len(words) < SEED_WORDS or not len(self.sorted_seeds):
            return found
        hashes = windows(ids, SEED_WORDS)
        at = np.minimum(np.searchsorted(self.sorted_seeds, hashes), len(self.sorted_seeds) - 1)
        shared = defaultdict(list)
        for place in np.flatnonzero(self.sorted_seeds[at] == hashes).tolist():
            for item in self.seeds[int(hashes[place])]:
                shared[item].append(place)
        for item, places in shared.items():
            item_id, own = self.items[item]
            # Matches long enough to count consist of seeds, so the rest of the document is left out.
            kept = np.zeros(len(ids) + 1, bool)
            for i in range(SEED_WORDS):
                kept[np.array(places) + i] = True
            edges = kept | np.r_[False, kept[:-1]]  # one 0 after each run keeps runs apart
            near = np.where(kept[:-1], ids, 0)[edges[:-1]]
            coverage = StringTiles(own, near).covered(SEED_WORDS) / len(own)
            if coverage >= least:
                found.append({"item_id": item_id, "coverage": coverage})
        return found


def with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, least: float = 0.5, text: str = "text", name: str = "benchmark_matches"
) -> DataFrame:
    """Adds an array of (item_id, coverage) of the benchmark items found in each document.

    A column that already has the given name is replaced.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    rows = documents.withColumn(name, F.array().cast(MATCHES))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = documents.sparkSession.sparkContext.broadcast([tuple(r) for r in own])

        def search(batches, index=index):
            known = Benchmark(index.value)
            for batch in batches:
                at = batch.schema.get_field_index(name)
                found = [
                    (old or []) + known.found(t, least)
                    for t, old in zip(batch.column(text).to_pylist(), batch.column(at).to_pylist())
                ]
                yield batch.set_column(at, name, pa.array(found, batch.schema.field(at).type))

        rows = rows.mapInArrow(search, rows.schema)
    return rows


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage) of every benchmark item that a document holds half of or more."""
    rows = with_benchmark_matches(documents.select(F.col("doc_id").cast("long"), "text"), benchmark)
    return rows.select("doc_id", F.explode("benchmark_matches").alias("m")).select("doc_id", "m.item_id", "m.coverage")
