"""Joining listed records to their detail lookups, keeping or dropping failed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.functions.jsonbody import parse_raw_record, raw_record_columns, raw_record_fits
from catalog_etl.schemas import FAILED_DESCRIPTION, RAW_RECORD_COLUMNS

LOOKUP_KEYS = ["harvest_id", "id"]


def project_details(responses: DataFrame, body: str = "body") -> DataFrame:
    """Detail responses with status 200 whose body fits the raw record types, as the eleven fields.

    An absent field is null, except an absent description, which gets the default text.
    """
    parsed = responses.where(F.col("status") == 200).withColumn("_parsed", parse_raw_record(F.col(body)))
    kept = parsed.where(raw_record_fits(F.col("_parsed"), F.col(body)))
    others = [c for c in responses.columns if c not in RAW_RECORD_COLUMNS and c != body]
    return kept.select(*others, *raw_record_columns(F.col("_parsed"), F.col(body)))


def _lookup_side(lookups: DataFrame) -> DataFrame:
    return lookups.withColumnRenamed("key", "id").withColumnRenamed("fetched_at", "lookup_fetched_at")


def enrich_drop(listing: DataFrame, lookups: DataFrame) -> DataFrame:
    """Listed rows whose lookup succeeded, every field taken from the detail body (id included).

    `lookups` holds one chosen response per (harvest_id, key) with `ok` and the parsed `detail`.
    A row listed twice appears twice.
    """
    joined = listing.join(_lookup_side(lookups).where(F.col("ok")), LOOKUP_KEYS, "inner")
    others = [c for c in listing.columns if c not in ("id", "record", "item")]
    return joined.select(*others, *[F.col(f"detail.{c}").alias(c) for c in RAW_RECORD_COLUMNS])


def enrich_keep(listing: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every listed row with a description from its lookup.

    A lookup whose body is a JSON object gives its description (the default text when the key is
    absent, null when it is JSON null); anything else gives the failure text.
    """
    joined = listing.join(_lookup_side(lookups), LOOKUP_KEYS, "left")
    description = (
        F.when(F.col("ok"), F.col("detail.description"))
        .when(F.col("is_object"), F.col("object_description"))
        .otherwise(F.lit(FAILED_DESCRIPTION))
    )
    return joined.select(*listing.columns, description.alias("description"))


def count_records(df: DataFrame, *group_cols: str) -> DataFrame:
    """Row count (per group when given); an empty input gives 0 without groups."""
    if group_cols:
        return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_records"))
    return df.agg(F.count(F.lit(1)).alias("n_records"))
