"""Detail lookups of a harvest: the response that counts per (harvest_id, key), parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.functions.fields import has_json_key
from catalog_etl.functions.jsonbody import is_json_object, parse_raw_record, raw_record_fits
from catalog_etl.operators.responses import latest_response
from catalog_etl.schemas import DEFAULT_DESCRIPTION, RAW_RECORD_COLUMNS


def chosen_lookups(details: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The counting response per (harvest_id, key), restricted to `wanted` (harvest_id, id) pairs if given.

    Columns: harvest_id, key, status, fetched_at, ok (status 200 and the body fits the raw record
    types), is_object (status 200 and the body is a JSON object), has_description (the body holds
    the key), `detail`, the eleven fields with the default description applied, and object_description
    (the description of a JSON object that gives no `detail`, with the same default), so that no
    description is carried twice. Bodies are parsed here, once per pair.
    """
    if wanted is not None:
        keys = wanted.select("harvest_id", F.col("id").alias("key")).distinct()
        details = details.join(keys, ["harvest_id", "key"], "left_semi")
    chosen = latest_response(details, ["harvest_id", "key"])
    parsed = parse_raw_record(F.col("body"))
    is_ok = (F.col("status") == 200) & raw_record_fits(parsed, F.col("body"))
    is_object = (F.col("status") == 200) & is_json_object(F.col("body"))
    has_description = F.coalesce(has_json_key(F.col("body"), "description"), F.lit(False))
    with_parts = chosen.select(
        "harvest_id",
        "key",
        "status",
        "fetched_at",
        parsed.alias("_parsed"),
        is_ok.alias("ok"),
        is_object.alias("is_object"),
        has_description.alias("has_description"),
    )
    # Partial results keep a well-typed description even when another field does not fit.
    description = F.when(F.col("has_description"), F.col("_parsed.description")).otherwise(F.lit(DEFAULT_DESCRIPTION))
    with_parts = with_parts.withColumn("object_description", F.when(F.col("is_object") & ~F.col("ok"), description))
    fields = []
    for name in RAW_RECORD_COLUMNS:
        value = F.col("_parsed").getField(name)
        if name == "description":
            value = description
        fields.append(value.alias(name))
    return with_parts.withColumn("detail", F.when(F.col("ok"), F.struct(*fields))).drop("_parsed")
