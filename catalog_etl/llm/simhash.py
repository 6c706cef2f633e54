"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

A fingerprint bit is set where more than half of the document's word shingles have it set in their
64-bit hash. Fingerprints are compared by joining a binary trie of them with itself: pairs of nodes
are walked down together, their differing bits add up, and a pair is dropped once it exceeds the
budget. Two fingerprints within a budget of b bits agree entirely on one of b + 1 blocks of bits,
so one trie per block, split by the block's value, finds every link while each part stays small.

A null text has no words; documents without words have fingerprint zero and are linked like any
others. Rows with equal ids count as documents of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.tables import joined_by_group, written
from catalog_etl.operators.graph import connected_components

SEED = 42
#: Fingerprints that share a block's value are joined in one task up to this many.
TRIE_ROWS = 20_000
#: Node pairs walked down at once.
FRONTIER = 1_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; A-Z are read as a-z."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    joined, last = b" ".join(words), (ends[-n:] - 1).tolist()
    hashes = b"".join([xxh64_digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > n
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """The documents' columns and `fingerprint`, without their text."""
    rows = documents.select("text", *[c for c in documents.columns if c != "text"])
    kept = [f for f in rows.schema if f.name != "text"]

    def hashed(batches):
        for batch in batches:
            prints = pa.array([fingerprint(t, shingle) for t in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], prints], names=[*(f.name for f in kept), "fingerprint"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return rows.mapInArrow(hashed, f"{fields}fingerprint long")


def trie_links(groups: np.ndarray, prints: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints within the budget and in the same group; both arrays sorted by (group, print).

    A trie node is a range of the sorted fingerprints with a common prefix. Each group starts as its
    root paired with itself.
    """
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[starts[1:], len(groups)]
    roots = ends - starts > 1
    zeros = np.zeros(roots.sum(), np.int64)
    waiting = [(63, starts[roots], ends[roots], starts[roots], ends[roots], zeros)]
    #: ones[bit][i]: how many of the first i fingerprints have the bit set.
    ones: dict[int, np.ndarray] = {}
    left, right = [], []
    while waiting:
        bit, a, a_end, b, b_end, spent = waiting.pop()
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any() or bit < 0:
            x, y = a[single], b[single]
            near = (np.bitwise_count(prints[x] ^ prints[y]) <= budget) & (x != y)
            left.append(x[near])
            right.append(y[near])
            a, a_end, b, b_end, spent = (v[~single] for v in (a, a_end, b, b_end, spent))
        if not len(a) or bit < 0:
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            waiting += [(bit, *(v[s] for v in (a, a_end, b, b_end, spent))) for s in (slice(half), slice(half, None))]
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]
        count = ones[bit]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        children = [
            (a, a_mid, b, b_mid, spent),
            (a_mid, a_end, b_mid, b_end, spent),
            (a, a_mid, b_mid, b_end, spent + 1),
            # A node paired with itself meets its two halves once.
            tuple(v[~same] for v in (a_mid, a_end, b, b_mid, spent + 1)),
        ]
        nodes = [np.concatenate(v) for v in zip(*children)]
        alive = (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= budget)
        alive &= (nodes[0] != nodes[2]) | (nodes[1] - nodes[0] > 1)
        waiting.append((bit - 1, *(v[alive] for v in nodes)))
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n points the smallest point it is linked to, directly or not."""
    lowest = np.arange(n)
    while True:
        low = np.minimum(lowest[left], lowest[right])
        if (low == lowest[left]).all() and (low == lowest[right]).all():
            return lowest
        np.minimum.at(lowest, left, low)
        np.minimum.at(lowest, right, low)
        lowest = lowest[lowest]


def _blocks(mask: int, parts: int) -> list[int]:
    """The mask extended by each of `parts` even blocks of the bits it leaves out."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    masks = [mask | sum(block.tolist()) for block in np.array_split(np.array(free, object), parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    rows = prints.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
    return rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))


def linked_prints(prints: DataFrame, budget: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within `budget` differing bits of each other.

    Links within one trie are thinned to those that keep its members connected.
    """
    masks = _blocks(0, budget + 1)
    rows, ready = _keyed(prints, masks), []
    while masks:
        crowded = written(rows.groupBy("mask", "value").count().where(F.col("count") > TRIE_ROWS), "crowded")
        masks = sorted(r["mask"] for r in crowded.select("mask").distinct().collect())
        if not masks:
            ready.append(rows)
            break
        # The remaining bits of a crowded part are cut into blocks again, of which one must agree too.
        ready.append(rows.join(crowded, ["mask", "value"], "left_anti"))
        parts = [
            _keyed(rows.join(crowded.where(F.col("mask") == m), ["mask", "value"], "left_semi").select("fingerprint"),
                   _blocks(m % (1 << 64), budget + 1))
            for m in masks
        ]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        # Different parts can lead to the same mask; a trie must hold each fingerprint once.
        rows = written(rows.distinct(), "split")
    keyed = ready[0]
    for part in ready[1:]:
        keyed = keyed.unionByName(part)

    def links(batches):
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("mask", "value", "fingerprint")]
                held = columns if held is None else [np.concatenate(v) for v in zip(held, columns)]
                # The last group may go on in the next batch.
                last = (held[0] == held[0][-1]) & (held[1] == held[1][-1]) if len(held[0]) else np.zeros(0, bool)
                now, held = [v[~last] for v in held], [v[last] for v in held]
            elif held is None:
                return
            else:
                now = held
            if not len(now[0]):
                continue
            group = np.cumsum(np.r_[0, (now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1])])
            unsigned = now[2].view(np.uint64)
            order = np.lexsort((unsigned, group))
            lowest = spanning_links(len(order), *trie_links(group[order], unsigned[order], budget))
            linked = np.flatnonzero(lowest != np.arange(len(order)))
            found = now[2][order]
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[lowest[linked]])], names=["src", "dst"])

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = keyed.repartition(parts, "mask", "value").sortWithinPartitions("mask", "value")
    return grouped.mapInArrow(links, "src long, dst long")


def _with_end(batches):
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, shingle: int = 3, budget: int = 2, key: str = "doc_id") -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    `component_id` is the smallest key among all documents reachable over links, itself included.
    """
    rows = written(fingerprints(documents.select(key, "text"), shingle), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min(key).alias("lowest"), F.count(F.lit(1)).alias("copies")), "prints")
    links = written(linked_prints(prints.select("fingerprint"), budget), "links")
    members = connected_components(links).select(F.col("id").alias("fingerprint"), "group_id")
    grouped = prints.join(members, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    grouped = written(grouped, "groups")
    lowest = grouped.groupBy("group_id").agg(F.min("lowest").alias("component_id"), F.count(F.lit(1)).alias("prints"))
    named = joined_by_group(grouped, lowest, ["group_id"], "prints").select("fingerprint", "copies", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return joined_by_group(rows, named, ["fingerprint"], "copies").select(key, digits.alias("fingerprint"), "component_id")
