"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are inner products of vectors in whole steps, so they are exact. Every row is stored with its
length and its angle to the nearest of a few reference directions. The angle between an anchor and a row
lies between the difference and the sum of their angles to a direction, so its cosine, times both
lengths, bounds the score. Rows near one direction are sorted by angle; for each anchor only the window
of rows whose bounds, widened for rounding, reach the scores it looks for are scored.

Anchors are taken in blocks of bounded size, and each block meets all rows where they lie. Per task and
anchor at most a few rows are kept, which is enough for the exact result.

Rows without an id or label, or with a null vector or a component that is null or not finite, take no
part; nor do rows whose scores might not fit 64 bits (a length of 2^31 steps or more). Missing
components of shorter vectors count as zero. Equal scores go by the smaller id. Rows that repeat an id
count as rows of their own, but a row is never its own anchor's partner. An empty table gives no rows;
other columns are not read. Directions are picked from a sample of SAMPLE_ROWS rows: they change only
how many rows are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_etl.llm.tables import written
from catalog_etl.session import work_dir

DIRECTIONS = 12
SAMPLE_ROWS = 500
ANCHORS_AT_ONCE = 4096
# Cosines are computed to about 1e-15; bounds are widened by far more.
SLACK = 1e-9
EXACT_IN_DOUBLES = 2.0**53
PAIRS = "anchor_id bigint, id bigint, score bigint"


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors that lie far apart: each is the sampled one farthest from those before it."""
    length = np.linalg.norm(sample, axis=1)
    units = sample[length > 0] / length[length > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [units[0]]
    nearest = units @ units[0]
    for _ in range(min(DIRECTIONS, len(units)) - 1):
        chosen.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ chosen[-1])
    # The mean of the sampled vectors around each one is closer to all of them.
    groups = (units @ np.array(chosen).T).argmax(axis=1)
    means = np.array([units[groups == i].sum(axis=0) if (groups == i).any() else chosen[i] for i in range(len(chosen))])
    length = np.linalg.norm(means, axis=1)
    return np.where(length[:, None] > SLACK, means / np.maximum(length, SLACK)[:, None], chosen)


def _cosines(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and cosines of the angles to each direction (1 for a zero vector, whose scores are all 0)."""
    length = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ directions.T / np.where(length > 0, length, 1)[:, None]
    return length, np.where(length[:, None] > 0, np.clip(cosines, -1, 1), 1.0)


def stored_angles(rows: DataFrame, steps: int) -> tuple[DataFrame, np.ndarray]:
    """The usable rows with their vectors in whole steps, lengths and angles, and the directions.

    rows: id, label, vector, anchor.
    """
    step = F.transform("vector", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < 2**31))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("vector", step)
    usable = usable.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < 2.0**62)
    first = usable.select("vector", F.xxhash64("id").alias("order")).orderBy("order").limit(SAMPLE_ROWS).collect()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(width, 1)
    sample = np.zeros((max(len(first), 1), width))
    for i, row in enumerate(first):
        sample[i, : len(row.vector)] = row.vector
    directions = _directions(sample)
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))

    def measured(batches):
        for batch in batches:
            length, cosines = _cosines(_vectors(batch["vector"]), directions)
            near = cosines.argmax(axis=1)
            angle = np.arccos(cosines[np.arange(len(near)), near])
            for name, values in (("length", length), ("direction", near.astype("int32")), ("angle", angle)):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    rows = usable.select(F.col("id").cast("long"), "label", "anchor", padded.alias("vector"))
    schema = f"id bigint, label {rows.schema['label'].dataType.simpleString()}, anchor boolean, vector array<double>"
    return written(rows.mapInArrow(measured, f"{schema}, length double, direction int, angle double"), "angles"), directions


class _Anchors:
    """A block of anchors, and the search for rows whose scores lie in each one's range."""

    def __init__(self, ids, labels, vectors, directions):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.length, cosines = _cosines(vectors, directions)
        self.angles = np.arccos(cosines)

    def windows(self, direction: int, angle: np.ndarray, length: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Per anchor, the part of the rows (sorted by angle to the direction) that may score from low to high."""
        most = self.length * length.max() * (1 + SLACK)
        least = self.length * length.min() * (1 - SLACK)
        at = self.angles[:, direction]
        with np.errstate(divide="ignore", invalid="ignore"):
            # A positive score needs a cosine of at least low / most; a negative one is no bound on short rows.
            widest = np.where(low > 0, np.arccos(np.minimum(low / most, 1)), np.pi) + 1e-6
            # Rows within this sum of angles score above high for certain.
            narrowest = np.where((high >= 0) & (high < least), np.arccos(np.clip(high / least, -1, 1)), 0) - 1e-6
        widest = np.nan_to_num(widest, nan=np.pi)
        start = np.searchsorted(angle, np.maximum(at - widest, narrowest - at), "left")
        return start, np.searchsorted(angle, at + widest, "right")

    def scores(self, i: int, vectors: np.ndarray, longest: float) -> np.ndarray:
        if self.length[i] * longest < EXACT_IN_DOUBLES:
            return (vectors @ self.vectors[i]).astype("int64")
        return vectors.astype("int64") @ self.vectors[i].astype("int64")


def _groups(batch: pa.RecordBatch):
    """The batch's rows by their nearest direction, each group sorted by angle."""
    direction, angle = (batch[name].to_numpy() for name in ("direction", "angle"))
    order = np.lexsort((angle, direction))
    columns = [direction[order], angle[order], batch["length"].to_numpy()[order], batch["id"].to_numpy()[order]]
    label = np.array(batch["label"].to_pylist(), dtype=object)[order] if len(order) else np.array([])
    vectors = _vectors(batch["vector"])[order]
    cuts = np.flatnonzero(np.diff(columns[0])) + 1
    for part in np.split(np.arange(len(order)), cuts):
        if len(part):
            s = slice(part[0], part[-1] + 1)
            yield int(columns[0][s][0]), columns[1][s], columns[2][s], columns[3][s], label[s], vectors[s]


def _first(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def _pairs(anchors: _Anchors, kept: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sizes = [len(ids) for ids, _ in kept]
    columns = [np.repeat(anchors.ids, sizes), *(np.concatenate([pair[i] for pair in kept]) for i in (0, 1))]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "id", "score"])


def _search(rows: DataFrame, anchors: _Anchors, same: bool, low: np.ndarray, high: np.ndarray, best) -> DataFrame:
    """Per task and anchor, the rows of the same or of other labels that `best` keeps.

    best(i, scores, ids) gives the places of the rows to keep and the score that any further one must reach.
    """

    def found(batches):
        none = np.zeros(0, "int64")
        kept, reach = [(none, none)] * len(anchors.ids), low.copy()
        for batch in batches:
            for direction, angle, length, ids, labels, vectors in _groups(batch):
                starts, stops = anchors.windows(direction, angle, length, reach, high)
                for i in np.flatnonzero(starts < stops):
                    s = slice(starts[i], stops[i])
                    fits = ((labels[s] == anchors.labels[i]) == same) & (ids[s] != anchors.ids[i])
                    scores = anchors.scores(i, vectors[s], length.max())
                    fits &= (scores >= reach[i]) & (scores <= high[i])
                    if fits.any():
                        new_ids, new_scores = (np.concatenate(p) for p in zip(kept[i], (ids[s][fits], scores[fits])))
                        keep, reach[i] = best(i, new_scores, new_ids)
                        kept[i] = new_ids[keep], new_scores[keep]
        yield _pairs(anchors, kept)

    return rows.select("id", "label", "vector", "length", "direction", "angle").mapInArrow(found, PAIRS)


def _ranked(pairs: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    table: DataFrame,
    anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    steps: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Components are rounded down to whole steps of 1/`steps`. An anchor's positives are the closest other
    rows of its label; a positive's negatives are the closest rows of other labels that score at most
    as high as it does, and at least `least_percent` of that.
    """
    spark = table.sparkSession
    names = [F.col(c).alias(name) for c, name in ((id_column, "id"), (label, "label"), (vector, "vector"))]
    rows, directions = stored_angles(table.select(*names, F.coalesce(anchor, F.lit(False)).alias("anchor")), steps)
    out = work_dir(spark, "hard-negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    chosen = rows.where("anchor").select("id", "label", "vector")
    blocks = -(-chosen.count() // ANCHORS_AT_ONCE)
    for block in range(blocks):
        block_rows = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(block_rows):
            continue
        batch = block_rows.to_batches()[0]
        anchors = _Anchors(batch["id"].to_numpy(), batch["label"].to_pylist(), _vectors(batch["vector"]), directions)
        _mine(rows, anchors, positives, negatives, least_percent).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out) if blocks else spark.createDataFrame([], schema)


def _mine(rows: DataFrame, anchors: _Anchors, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The result for one block of anchors."""
    lowest, highest = (np.full(len(anchors.ids), end, "int64") for end in (np.iinfo("int64").min, np.iinfo("int64").max))

    def closest(i, scores, ids):
        keep = _first(scores, ids)[:positives]
        return keep, scores[keep[-1]] if len(keep) == positives else lowest[i]

    near = written(_ranked(_search(rows, anchors, True, lowest, highest, closest), ["anchor_id"], positives), "positives")
    ceilings = {r.anchor_id: sorted(r.scores) for r in near.groupBy("anchor_id").agg(F.collect_list("score").alias("scores")).collect()}
    # Only a score of 0 or more can have a negative between its share and itself.
    tops = [[s for s in ceilings.get(i, []) if s >= 0] for i in anchors.ids.tolist()]
    low = np.array([-(-least_percent * t[0] // 100) if t else 1 for t in tops], "int64")
    high = np.array([t[-1] if t else 0 for t in tops], "int64")

    def below_each(i, scores, ids):
        order = _first(scores, ids)
        descending = -scores[order]
        starts = np.searchsorted(descending, [-top for top in tops[i]], "left")
        keep = np.unique(np.concatenate([np.arange(s, min(s + negatives, len(order))) for s in starts]))
        return order[keep], low[i]

    others = _search(rows, anchors, False, low, high, below_each)
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(
        others, "anchor_id"
    )
    share = 100 * F.col("score")
    fits = (share >= least_percent * F.col("positive_score")) & (share <= 100 * F.col("positive_score"))
    return _ranked(pairs.where(fits), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
