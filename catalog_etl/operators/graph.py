"""Connected components of an undirected graph given as an edge table, by alternating star contraction.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) point every node at the smallest id of its component in O(log^2 n) rounds.
Each round is a few joins and grouped minimums; the edge table is checkpointed between rounds
so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.session import ensure_checkpoint_dir


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    below = sym.where(F.col("v") < F.col("u"))
    low = below.groupBy("u").agg(F.min("v").alias("m"))
    moved = below.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    anchor = low.select(F.col("u"), F.col("m").alias("v"))
    return moved.unionByName(anchor).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 64) -> DataFrame:
    """(id, group_id, group_size) for every node of the undirected edges; group_id is the component's smallest id."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        step = _small_star(_large_star(current)).checkpoint()
        changed = step.join(current, ["u", "v"], "left_anti").limit(1).count() + current.join(
            step, ["u", "v"], "left_anti"
        ).limit(1).count()
        current = step
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge points a node at its component's smallest id.
    pointers = current.select(F.greatest("u", "v").alias("id"), F.least("u", "v").alias("group_id"))
    roots = pointers.select(F.col("group_id").alias("id"), "group_id").distinct()
    members = pointers.unionByName(roots).distinct()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("id", "group_id", "group_size")
