"""Token files: documents' token ids in ascending document order, in a compact binary form.

A file holds blocks of whole documents. Within a block, ids are replaced by their frequency rank
there, so common ids need one byte. A rank takes one to four bytes (`data`); the lengths of four
ranks share a separate control byte (`control`). `ranks` lists the block's ids by rank. Blocks are
rows of Parquet files, which any store that Spark can write to accepts.

Null texts count as empty: they hold only the end id. Documents with equal ids are written each on
its own, and documents without an id come first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_etl.llm.word_tokens import ID, word_encoder
from catalog_etl.session import work_dir

BLOCK_IDS = 1_000_000
BLOCKS = "part int, first long, doc_ids array<long>, sizes array<long>, ranks binary, control binary, data binary"

#: For each control byte, which of 4 x 4 bytes are stored: two bits a rank say how many beyond the first.
STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, control, data) of a block's ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), ID)
    rank_of[order] = np.arange(len(order))
    ranks = rank_of[ids]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.concatenate([more, np.zeros(-len(more) % 4, np.uint8)]).reshape(-1, 4)
    control = (quads << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return order.astype(ID).tobytes(), control.tobytes(), data.tobytes()


def decode_block(ranks: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n ids of a block."""
    stored = STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]
    found = np.zeros((n, 4), np.uint8)
    found[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranks, ID)[found.view(ID).ravel()]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end: int = 2) -> None:
    """Writes the documents' ids, each document followed by the end id, to a new folder."""

    def blocks(batches):
        encoder = word_encoder(tokenizer_file)
        first, doc_ids, texts, held = 0, [], [], 0

        def block(part):
            ids = np.frombuffer(b"".join(texts), ID)
            row = [part, first, doc_ids, [len(t) // 4 for t in texts], *encode_block(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        schema = pa.schema(
            [("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
            + [(name, pa.binary()) for name in ("ranks", "control", "data")]
        )
        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(i).to_pylist() for i in range(3))):
                doc_ids.append(doc_id)
                texts.append(encoder.ids(text, end))
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block(part)
                    first, doc_ids, texts, held = first + held, [], [], 0
        if texts:
            yield block(part)

    files = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id")
    ordered = rows.sortWithinPartitions("doc_id").select("*", F.spark_partition_id())
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files, from their decoded ids.

    `start` counts the ids of all documents before this one.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def documents(batches):
        for batch in batches:
            for b in batch.to_pylist():
                sizes = np.array(b["sizes"], np.int64)
                ends = np.cumsum(sizes)
                ids = decode_block(b["ranks"], b["control"], b["data"], int(ends[-1]))
                starts = ends - sizes
                sums = [zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)]
                columns = [pa.array(b["doc_ids"], pa.int64()), pa.array(b["first"] + starts), pa.array(sizes)]
                columns += [pa.array(sums, pa.int64()), pa.array([b["part"]] * len(sums), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "part"])

    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (  # one row a file
        blocks.select("part", size.alias("n"))
        .groupBy("part")
        .agg(F.sum("n").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    )
    rows = blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, part int")
    return rows.join(shifts, "part").select("doc_id", (F.col("start") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Writes the documents to token files in the work folder and reads them back."""
    path = work_dir(documents.sparkSession, "token-files")
    write_token_files(documents, path, tokenizer_file)
    return read_token_files(documents.sparkSession, path)
