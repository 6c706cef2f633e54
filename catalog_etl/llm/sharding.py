"""Shards of near-equal bytes, with equal texts kept together.

Karmarkar-Karp differencing: every group of equal texts starts as a partial partition with one
filled part. The two partial partitions with the largest spread are combined, the fullest part of
one with the emptiest of the other, until one is left. Blocks of groups are differenced in
parallel, and the partial partitions they leave are differenced in turn, so no task or driver
holds more than one block.

Null texts count as empty and form a group with empty ones. Documents with equal ids are placed
each on its own. `slot` numbers a shard's documents from 0 without gaps.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.tables import joined_by_group, numbered, written

GROUP = ["text_hash", "text_crc32", "size"]


def difference(loads: list[list[int]], parts: int) -> tuple[list[list[int]], list[int]]:
    """Places of each item's parts in the combined partition, and the bytes of each place.

    An item is a list of at most `parts` loads, which must all land in different places.
    """
    heap = []
    for i, own in enumerate(loads):
        filled = sorted(((load, (i, j)) for j, load in enumerate(own)), key=lambda p: -p[0])
        filled += [(0, None)] * (parts - len(own))
        heap.append((filled[-1][0] - filled[0][0], i, filled))
    heapify(heap)
    while len(heap) > 1:
        _, order, fuller = heappop(heap)
        _, _, other = heappop(heap)
        joined = [
            (a + b, (x, y) if x and y else x or y) for (a, x), (b, y) in zip(fuller, reversed(other))
        ]
        joined.sort(key=lambda p: -p[0])
        heappush(heap, (joined[-1][0] - joined[0][0], order, joined))
    places = [[0] * len(own) for own in loads]
    for place, (_, tree) in enumerate(heap[0][2]):
        rest = [tree] if tree else []
        while rest:
            left, right = rest.pop()
            if isinstance(left, tuple):
                rest += [left, right]
            else:
                places[left][right] = place
    return places, [load for load, _ in heap[0][2]]


def _differenced(items: DataFrame, parts: int, label: str) -> DataFrame:
    """Adds `places`, `node` (the block an item was combined in) and, on one row a block, its `loads`."""
    kept = [f for f in items.schema if f.name != "item_loads"]
    names = [f.name for f in kept] + ["places", "node", "loads"]

    def combined(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            places, loads = difference(batch.column("item_loads").to_pylist(), parts)
            node = batch.column("item")[0].as_py()  # items are unique, so this names the block
            columns = [batch.column(f.name) for f in kept]
            columns.append(pa.array(places, pa.list_(pa.int32())))
            columns.append(pa.array([node] * len(places)))
            columns.append(pa.array([loads] + [None] * (len(places) - 1), pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return written(
        items.mapInArrow(combined, f"{fields}, places array<int>, node string, loads array<bigint>"), label
    )


def shard_groups(groups: DataFrame, parts: int) -> DataFrame:
    """Adds `shard` to groups with a unique string `item` and their bytes in `load`."""
    level = _differenced(groups.withColumn("item_loads", F.array("load")), parts, "groups")
    placed = level.withColumn("place", F.col("places")[0]).drop("places", "loads")
    while True:
        nodes = level.where("loads is not null").select(F.col("node").alias("item"), F.col("loads").alias("item_loads"))
        n = nodes.count()
        if n <= 1:
            return placed.withColumnRenamed("place", "shard").drop("node")
        # Fewer tasks at each level, so that blocks fill up and one is left in the end.
        level = _differenced(nodes.coalesce(max(1, n // 1000)), parts, "blocks")
        step = level.select(F.col("item").alias("node"), "places", F.col("node").alias("_node"))
        placed = (
            placed.join(step, "node")
            .withColumn("place", F.col("places")[F.col("place")])
            .withColumn("node", F.col("_node"))
            .drop("places", "_node")
        )


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    `size` is the text's UTF-8 bytes plus one. The law is `bytes`: sizes are near equal. A further
    shard would move documents, so `grown_shard` is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "texts",
    )
    groups = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("copies"))
    item = F.concat_ws(":", *GROUP)
    groups = groups.select(*GROUP, "copies", item.alias("item"), (F.col("size") * F.col("copies")).alias("load"))
    placed = shard_groups(groups, shards).select(*GROUP, "copies", "shard")
    sharded = written(joined_by_group(rows, placed, GROUP, "copies"), "shards")
    return numbered(sharded, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
