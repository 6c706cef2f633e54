"""The prefix tree of conversations: what they have in common from the first turn on.

A node is a distinct beginning of conversations, and the root is the empty one. Training on a tree of
turns instead of on each conversation saves the words that several conversations share.

Conversations are first grouped by digests of whole blocks of four turns. Where all conversations that
share a beginning go on with the same block, its inner nodes follow from any one of them; single turns
are compared only in blocks where neighbours differ, once per distinct block. Each conversation then
owns the nodes of which it is the smallest member: the end of its path. What a subtree adds up to is the
sum over the conversations that own a part of it, so copies of a conversation cost nothing here.

A null role or text counts as empty; turns are ordered by `turn`, null first, and turns with an equal
number by their digest. Rows without a conversation id are left out. An empty table gives no nodes;
other columns are not read. Turns are reduced to digests of 128 bits before they are shuffled, so long
texts are read once. A conversation's digests are added up in one task, which spills if it is long.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_etl.llm.tables import joined_by_group, written

BLOCK = 4
ID_BITS = 9
WORD = r"[^\x20\x09-\x0D]+"
NODE = "struct<depth: bigint, a: bigint, b: bigint>"


def _root() -> Column:
    return F.struct(*[F.lit(0).cast("bigint").alias(part) for part in ("depth", "a", "b")])


def _turn_rows(turns: DataFrame) -> DataFrame:
    """Per turn: the node it leads to, the node before it, the node before its block, and whether it is the last."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    marks = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    depth = F.col("depth")
    so_far = lambda part: F.bit_xor(F.xxhash64(part, depth)).over(order).alias(part)
    paths = marks.withColumn("depth", F.row_number().over(order).cast("bigint")).select(
        "conv_id",
        F.struct(depth, so_far("a"), so_far("b")).alias("node"),
        "words",
        F.floor((depth - 1) / BLOCK).alias("block"),
        "turn",
        "a",
        "b",
    )
    before = F.coalesce(F.lag("node").over(order), _root())
    last = F.lead("node").over(order).isNull()
    paths = paths.select("conv_id", "node", "words", "block", before.alias("parent"), last.alias("last"))
    block = Window.partitionBy("conv_id", "block").orderBy("node.depth")
    return paths.withColumn("start", F.first("parent").over(block))


def _nodes(rows: DataFrame) -> DataFrame:
    """Per node but the root: the node before it, its smallest member, the number of members, the words of its turn."""
    ends = rows.where(F.col("last") | (F.col("node.depth") % BLOCK == 0))
    blocks = written(
        ends.groupBy("start", "node", "block").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")),
        "trie-blocks",
    )
    siblings = blocks.groupBy("start").agg(F.count(F.lit(1)).alias("siblings"))
    blocks = joined_by_group(blocks, siblings, ["start"], "siblings").select("conv_id", "block", "n_convs", "siblings")
    inner = rows.join(blocks, ["conv_id", "block"]).select("node", "parent", "conv_id", "n_convs", "words", "siblings")
    alone = inner.where(F.col("siblings") == 1).drop("siblings")
    compared = (
        inner.where(F.col("siblings") > 1)
        .groupBy("node", "parent")
        .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"))
    )
    return alone.unionByName(compared)


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """Per node: the SHA-256 of its conversations' ids in ascending order, joined by commas.

    Neighbouring ids are joined in parallel; one task then feeds a node's pieces to the hash, one after
    the other, so it never holds more than a batch.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    piece = F.shiftright("conv_id", ID_BITS).alias("piece")
    pieces = ends.groupBy("node", piece).agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "piece")

    def digest(batches):
        node, so_far = None, None
        for batch in batches:
            done = []
            for at, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if at == node:
                    so_far.update(b"," + text.encode())
                else:
                    if node:
                        done.append((node, so_far.hexdigest()))
                    node, so_far = at, hashlib.sha256(text.encode())
            yield _digest_batch(done)
        if node:
            yield _digest_batch([(node, so_far.hexdigest())])

    return pieces.select("node", "ids").mapInArrow(digest, f"node {NODE}, ends_sha256 string")


def _digest_batch(done: list[tuple[dict, str]]) -> pa.RecordBatch:
    node = pa.struct([(part, pa.int64()) for part in ("depth", "a", "b")])
    return pa.RecordBatch.from_arrays(
        [pa.array([at for at, _ in done], node), pa.array([digest for _, digest in done], pa.string())],
        names=["node", "ends_sha256"],
    )


def _subtree_sums(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: the number of childless nodes and the saved words in its subtree, itself included."""
    down = Window.partitionBy("conv_id").orderBy(F.desc("node.depth"))
    own = nodes.select(
        "conv_id",
        "node",
        F.sum((F.col("n_children") == 0).cast("bigint")).over(down).alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).over(down).alias("saved_tokens"),
    )
    tops = own.groupBy("conv_id").agg(F.min_by(F.struct("node", "n_leaves", "saved_tokens"), "node.depth").alias("top"))
    tops = tops.where("top.node.depth > 0")
    total = [F.col("top.n_leaves").alias("n_leaves"), F.col("top.saved_tokens").alias("saved_tokens")]
    above = rows.join(tops, "conv_id").where("node.depth < top.node.depth").select("node", *total)
    parts = own.drop("conv_id").unionByName(above).unionByName(tops.select(_root().alias("node"), *total))
    return parts.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of `turns` (conv_id, turn, role, text).

    `conversations` (conv_id) names all conversations if some have no turn; those belong to the root.

    A node's name is its smallest member `conv_id` with its `depth` in turns. `n_convs` counts the
    conversations that begin so, `n_children` the nodes right below. Over the node's subtree,
    `n_leaves` counts the nodes without children and `saved_tokens` adds up the words of each node's
    turn for all members but one. `ends_sha256` is a digest of the ids of the conversations that end here.
    """
    rows = written(_turn_rows(turns), "trie-turns")
    ids = conversations if conversations is not None else turns
    ids = written(ids.select(F.col("conv_id").cast("bigint")).where("conv_id IS NOT NULL").distinct(), "trie-ids")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(_root().alias("node"), F.lit(None).cast(NODE).alias("parent"), "*", F.lit(0).cast("bigint").alias("words"))
    found = written(_nodes(rows).unionByName(root), "trie-nodes")
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(found.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = joined_by_group(nodes.drop("n_children").where("parent IS NOT NULL"), parents, ["parent"], "n_children")
    parent_ids = below.select("node", "parent_conv_id")
    last = rows.where("last").select("conv_id", "node")
    without_turns = ids.join(last, "conv_id", "left_anti").select("conv_id", _root().alias("node"))
    return (
        nodes.join(_subtree_sums(rows, nodes), "node")
        .join(parent_ids, "node", "left")
        .join(_hashed_ids(last.unionByName(without_turns)), "node", "left")
        .select(
            "conv_id",
            F.col("node.depth").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
