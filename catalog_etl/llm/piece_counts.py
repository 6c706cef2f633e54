"""Token counts of whole texts under a byte-pair vocabulary with byte fallback.

The count needs no identifiers: a text starts as one symbol per character, the adjacent pair whose
merged piece ranks lowest is merged again and again, and every merge removes one symbol. A symbol
that is still outside the vocabulary at the end stands for its UTF-8 bytes.

Null and empty texts have no tokens. Rows with equal ids are counted each on its own; columns of
the input other than the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_UNITS = 400_000
CACHED_LENGTH = 48


class PieceCounter(dict):
    """Counts tokens; as a dict it remembers the counts of the units seen first."""

    def __init__(self, ranks: dict[str, int]):
        """ranks: each piece's place in merge order."""
        super().__init__()
        self.ranks = ranks
        whole = all(SPACE not in p.lstrip(SPACE) and "\n" not in p for p in ranks)
        # No piece spans a line break or a space inside it, so no merge does: those are safe cuts.
        self.units = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if whole else r"(?s).+").findall

    def __missing__(self, unit: str) -> int:
        count = self.merged(unit)
        if len(self) < CACHED_UNITS and len(unit) <= CACHED_LENGTH:
            self[unit] = count
        return count

    def merged(self, unit: str) -> int:
        """Initial symbols minus merges, popping the lowest-ranked adjacent pair from a heap."""
        ranks = self.ranks
        if unit in ranks and len(unit) == 1:
            return 1
        n = len(unit)
        symbols = list(unit)
        heap = [
            (rank, i, pair) for i in range(n - 1) if (rank := ranks.get(pair := unit[i : i + 2])) is not None
        ]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        count = n
        while heap:
            _, i, pair = heappop(heap)
            left = symbols[i]
            j = after[i]
            # An entry is stale once either of its symbols was merged into another.
            if not left or j >= n or len(left) + len(symbols[j]) != len(pair) or left + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(longer := pair + symbols[k])) is not None:
                    heappush(heap, (rank, i, longer))
            h = before[i]
            if h >= 0 and (rank := ranks.get(longer := symbols[h] + pair)) is not None:
                heappush(heap, (rank, h, longer))
        for symbol in symbols:
            if symbol and symbol not in ranks:
                count += len(symbol.encode("utf-8", "surrogatepass")) - 1
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.units(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """A counter for a sentencepiece BPE model; one per Python worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
    pieces = [i for i in range(model.get_piece_size()) if not special(i)]
    return PieceCounter({model.id_to_piece(i): -model.get_score(i) for i in pieces})


def count_pieces(documents: DataFrame, model_file: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document; over_limit says n_tokens > limit."""

    def counted(batches):
        counter = piece_counter(model_file)
        for batch in batches:
            counts = [counter.count(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = documents.select(F.col("doc_id").cast("long"), "text", size.alias("n_bytes"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
