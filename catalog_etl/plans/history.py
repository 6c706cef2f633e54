"""Keeping the catalogue in step with the service: every version of a game, and the stored games as they are now."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.functions.jsonbody import body_description, parse_raw_record, raw_record_columns
from catalog_etl.operators.flatten import flatten_records
from catalog_etl.operators.responses import first_row_per_key
from catalog_etl.operators.versions import replaced_versions
from catalog_etl.plans.harvest import persist
from catalog_etl.plans.snapshots import counted_details
from catalog_etl.schemas import DEFAULT_DESCRIPTION, RAW_RECORD_COLUMNS, STORED_COLUMNS, STORED_FIELDS, STORED_SCHEMA
from catalog_etl.session import small_python_batches, work_dir
from catalog_etl.sinks.buckets import BucketedTable
from catalog_etl.sources.tables import read_table

VALUES = STORED_COLUMNS[1:]
_TIME = T.TimestampType()
RESPONSE_SCHEMA = T.StructType([*STORED_FIELDS, T.StructField("fetched_at", _TIME), T.StructField("body", T.StringType())])
SNAPSHOT_SCHEMA = T.StructType([STORED_FIELDS[0], T.StructField("fetched_at", _TIME), *STORED_FIELDS[1:]])
HISTORY_SCHEMA = T.StructType(
    [
        STORED_FIELDS[0],
        T.StructField("valid_from", _TIME),
        T.StructField("replaced_at", _TIME),
        *STORED_FIELDS[1:],
        T.StructField("changed", T.ArrayType(T.StringType())),
    ]
)
REMOVED, UPDATED, UNCHANGED = "removed", "updated", "unchanged"


def merge_into_history(spark: SparkSession, details: DataFrame, out_dir: str) -> DataFrame:
    """Merges detail responses into the history of all games under `out_dir` and returns it.

    Responses may come in any order and in any number of merges. Beside `history` lie `snapshot`, each
    game's current version, and `responses`, all that counted so far: a late one can split a version.
    Only the buckets of games with new responses are rewritten. `responses` is written last, so a merge
    that stopped is repeated in full.
    """
    table = lambda name, schema, *spread: BucketedTable(spark, f"{out_dir}/{name}", schema, spread=spread)
    seen = table("responses", RESPONSE_SCHEMA, "fetched_at")
    history, snapshot = table("history", HISTORY_SCHEMA), table("snapshot", SNAPSHOT_SCHEMA)
    moment = ["id", "fetched_at"]
    # The body holds the description too, so it is moved once.
    counted = first_row_per_key(counted_details(details).drop("description"), moment, [F.col("body").asc()])
    counted = counted.withColumn("description", body_description(F.col("body")))
    with small_python_batches(spark):
        new = persist(flatten_records(counted, carry=("fetched_at", "body")), work_dir(spark, "new_responses"))
    merged, fresh = new, new
    if seen.exists():
        known = seen.rows().select(*moment, F.col("body").alias("known"))
        fresh = new.join(known, moment, "left").where("known IS NULL OR body < known")
    touched = seen.buckets_of(fresh)
    if touched:
        if seen.exists():
            merged = seen.rows(touched).unionByName(seen.within(new, touched))
            merged = persist(first_row_per_key(merged, moment, [F.col("body").asc()]), work_dir(spark, "merged_responses"))
        history.overwrite(replaced_versions(merged, VALUES, "description"), touched)
        snapshot.overwrite(first_row_per_key(merged, ["id"], [F.col("fetched_at").desc()]), touched)
        seen.overwrite(merged, touched)
    return history.rows()


def stored_games_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each game that a later response replaced, with when it held and what then changed."""
    return merge_into_history(spark, read_table(spark, tables_dir, "detail_responses"), out_dir or work_dir(spark, "stored_games_history"))


def deciding_answers(details: DataFrame, ids: DataFrame) -> DataFrame:
    """The latest word on each of the ids: its flattened details, or `gone` if the service no longer has the game.

    Responses are dealt out before they are parsed, so that no task sorts more of them than others, however
    large the files are. Until one per id is left they carry their body alone, which is then parsed again.
    """
    details = details.select("key", "status", "fetched_at", "body").repartition("key", "fetched_at")
    found = counted_details(details).select("id", "fetched_at", F.lit(False).alias("gone"), "body")
    gone = details.where("status = 404").select(F.col("key").alias("id"), "fetched_at", F.lit(True).alias("gone"), F.lit(None).cast("string").alias("body"))
    answers = found.unionByName(gone).join(ids.select("id"), "id", "left_semi")
    latest = first_row_per_key(answers, ["id"], [F.col("fetched_at").desc(), F.col("gone").asc(), F.col("body").asc()])
    parsed = latest.withColumn("_parsed", parse_raw_record(F.col("body")))
    record = [column for name, column in zip(RAW_RECORD_COLUMNS, raw_record_columns(F.col("_parsed"), F.col("body"))) if name != "id"]
    return flatten_records(parsed.select("id", "gone", *record), carry=("gone",))


def sync_catalogue(spark: SparkSession, details: DataFrame, catalogue: BucketedTable, archive: BucketedTable) -> DataFrame:
    """Takes over changed details into the catalogue and moves removed games to the archive.

    Returns one row per game that the catalogue held, with what was done and its values afterwards.
    Only buckets with a changed or removed game are rewritten. The archive is written first and holds
    each game once, so repeating a sync that stopped gives the same tables.
    """
    stored = catalogue.rows()
    answers = deciding_answers(details, stored).select("id", "gone", F.struct(*VALUES).alias("new"))
    told = F.coalesce(F.col("new.description"), F.lit("")).isin("", DEFAULT_DESCRIPTION)
    new = {v: F.col(f"new.{v}") for v in VALUES} | {"description": F.when(told, F.col("description")).otherwise(F.col("new.description"))}
    differs = reduce(lambda a, b: a | b, [~F.col(v).eqNullSafe(new[v]) for v in VALUES])
    action = F.when(F.col("gone"), REMOVED).when(~F.col("gone") & differs, UPDATED).otherwise(UNCHANGED)
    compared = stored.join(answers, "id", "left").withColumn("action", action)
    value = lambda v: F.when(F.col("action") == UPDATED, new[v]).otherwise(F.col(v)).alias(v)
    with small_python_batches(spark):
        actions = persist(compared.select("id", "action", *map(value, VALUES)), work_dir(spark, "sync_actions"))

    removed = actions.where(F.col("action") == REMOVED).select(*STORED_COLUMNS)
    emptied = archive.buckets_of(removed)
    archive.overwrite(archive.rows(emptied).join(removed, "id", "left_anti").unionByName(removed), emptied)
    touched = catalogue.buckets_of(actions.where(F.col("action") != UNCHANGED))
    catalogue.overwrite(catalogue.within(actions.where(F.col("action") != REMOVED), touched), touched)
    return actions


def sync_stored_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brings a copy of the stored games in line with the service's latest answers: removed, updated or unchanged."""
    out_dir = out_dir or work_dir(spark, "sync_stored_catalogue")
    catalogue, archive = (BucketedTable(spark, f"{out_dir}/{name}", STORED_SCHEMA) for name in ("catalogue", "archive"))
    if not catalogue.exists():
        catalogue.overwrite(read_table(spark, tables_dir, "stored_games"))
    return sync_catalogue(spark, read_table(spark, tables_dir, "detail_responses"), catalogue, archive)
