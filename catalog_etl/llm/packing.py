"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so a packing is planned on how many pieces each
length has, never on the pieces themselves: the plan is as small for a thousand documents as for a
trillion. Pieces above a third of the capacity go at most two to a sequence and are matched
greedily, the longest with the longest that still fits beside it. Shorter pieces then fill the
tightest gap that takes them.

Null texts count as empty: they hold only the end id. Documents with equal ids or texts are packed
each on its own. Only documents longer than the capacity are cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.tables import numbered, written
from catalog_etl.llm.word_tokens import word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class PackingPlan:
    """Where the n-th piece of each length goes.

    Each run (length, first, each, sequence, offset) says: from the first-th piece of that length
    on, `each` pieces a sequence are laid end to end from the offset, starting at that sequence.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.left, self.taken = dict(counts), defaultdict(int)
        self.gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; sorted
        self._match_large([n for n in sorted(counts, reverse=True) if 3 * n > capacity])
        for length in sorted(counts, reverse=True):
            if self.left[length]:
                self._fill_gaps(length)

    def _lay(self, length: int, each: int, sequence: int, bins: int, offset: int, pieces: int) -> None:
        self.runs.append((length, self.taken[length], each, sequence, offset))
        self.taken[length] += pieces
        self.left[length] -= pieces
        if (gap := self.capacity - offset - each * length) > 0:
            insort(self.gaps, (gap, sequence, bins))

    def _match_large(self, lengths: list[int]) -> None:
        for long in lengths:
            for other in lengths:
                if other > long or long + other > self.capacity or not self.left[other]:
                    continue
                if pairs := min(self.left[long], self.left[other]) if other != long else self.left[long] // 2:
                    first, self.sequences = self.sequences, self.sequences + pairs
                    if other == long:
                        self._lay(long, 2, first, pairs, 0, 2 * pairs)
                    else:
                        self.runs.append((long, self.taken[long], 1, first, 0))
                        self.taken[long] += pairs
                        self.left[long] -= pairs
                        self._lay(other, 1, first, pairs, long, pairs)
                if not self.left[long]:
                    break
            if alone := self.left[long]:
                first, self.sequences = self.sequences, self.sequences + alone
                self._lay(long, 1, first, alone, 0, alone)

    def _fill_gaps(self, length: int) -> None:
        while left := self.left[length]:
            at = bisect_left(self.gaps, (length,))
            if at == len(self.gaps):
                bins = -(-left // (self.capacity // length))
                insort(self.gaps, (self.capacity, self.sequences, bins))
                self.sequences += bins
                continue
            gap, first, bins = self.gaps.pop(at)
            each = min(gap // length, left)
            used = min(bins, left // each)
            self._lay(length, each, first, used, self.capacity - gap, used * each)
            if used < bins:
                insort(self.gaps, (gap, first + used, bins - used))

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers within their length."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        span = int(max(runs[:, 1].max(initial=0), numbers.max(initial=0))) + 1
        at = np.searchsorted(runs[:, 0] * span + runs[:, 1], lengths * span + numbers, side="right") - 1
        _, first, each, sequence, offset = runs[at].T
        return sequence + (numbers - first) // each, offset + (numbers - first) % each * lengths


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int, end: int) -> DataFrame:
    """The documents' pieces: (doc_id, piece, start, length, ids_crc32)."""

    def cut(batches):
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.ids(text, end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Pieces with their sequence_id and their offset there: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    pieces = written(cut_documents(documents, tokenizer_file, capacity, end), "pieces")
    # At most `capacity` rows, whatever the number of documents.
    plan = PackingPlan({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)

    def place(batches):
        for batch in batches:
            lengths, numbers = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "number"))
            sequence, offset = plan.places(lengths, numbers)
            columns = [batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], names=names)

    placed = numbered(pieces, "length", "doc_id", "number").withColumn("number", F.col("number").cast("long"))
    return placed.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
