"""Latest-detail snapshot of each game, and stored rows that it shows to be stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.functions.jsonbody import raw_record_columns
from catalog_etl.operators.flatten import flatten_records
from catalog_etl.operators.responses import first_row_per_key
from catalog_etl.plans.responses import successful_details
from catalog_etl.schemas import STORED_COLUMNS
from catalog_etl.session import small_python_batches, work_dir
from catalog_etl.sinks.snapshot import merge_snapshot
from catalog_etl.sources.tables import read_table


def counted_details(details: DataFrame) -> DataFrame:
    """Successful responses that fit the raw record types and carry an id, as raw record rows.

    The id comes from the body, not from the requested key.
    """
    ok = successful_details(details)
    rows = ok.select("fetched_at", "body", *raw_record_columns(F.col("_parsed"), F.col("body")))
    return rows.where(F.col("id").isNotNull())


def latest_first() -> list:
    """Latest fetch first; ties go to the smallest body."""
    return [F.col("fetched_at").desc(), F.col("body").asc()]


def latest_per_game(details: DataFrame) -> DataFrame:
    """Each game's counted response with the latest fetched_at (ties to the smallest body)."""
    return first_row_per_key(counted_details(details), ["id"], latest_first())


def latest_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each game's latest successful detail, flattened and cleaned, into a snapshot table keyed by id.

    The snapshot keeps the bodies that break ties, so merges give the same table in any order.
    """
    out_dir = out_dir or work_dir(spark, "latest_details")
    latest = latest_per_game(read_table(spark, tables_dir, "detail_responses"))
    flat = flatten_records(latest, carry=("fetched_at", "body"))
    flat = flat.select("id", "fetched_at", *STORED_COLUMNS[1:], "body")
    with small_python_batches(spark):
        return merge_snapshot(spark, flat, f"{out_dir}/snapshot", "id", latest_first()).drop("body")


def stale_stored_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games whose latest successful detail differs in name, rating, critic score or playtime."""
    latest = latest_per_game(read_table(spark, tables_dir, "detail_responses")).select(
        "id",
        "fetched_at",
        F.col("name").alias("latest_name"),
        F.col("rating").alias("latest_rating"),
        F.col("metacritic").alias("latest_metacritic"),
        F.col("playtime").alias("latest_playtime"),
    )
    stored = read_table(spark, tables_dir, "stored_games").select(
        "id",
        F.col("name").alias("stored_name"),
        F.col("rating").alias("stored_rating"),
        F.col("metacritic").alias("stored_metacritic"),
        F.col("playtime").alias("stored_playtime"),
    )
    joined = stored.join(latest, "id")
    differs = F.lit(False)
    for c in ("name", "rating", "metacritic", "playtime"):
        differs = differs | ~F.col(f"stored_{c}").eqNullSafe(F.col(f"latest_{c}"))
    return joined.where(differs).select(
        "id",
        "stored_name",
        "latest_name",
        "stored_rating",
        "latest_rating",
        "stored_metacritic",
        "latest_metacritic",
        "stored_playtime",
        "latest_playtime",
        "fetched_at",
    )
