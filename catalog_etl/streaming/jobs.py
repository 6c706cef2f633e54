"""Streaming jobs over listing pages and detail responses.

Each job takes the folder the response files arrive in and an output folder holding its
checkpoint and log. Calling a job again with the same output folder resumes where the
previous run stopped. Each returns its final result table once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.functions.jsonbody import (
    is_json_object,
    parse_listing_element,
    parse_raw_record,
    parse_results,
    raw_record_fits,
)
from catalog_etl.operators.flatten import flatten_records
from catalog_etl.operators.listing import stop_pages
from catalog_etl.operators.responses import first_row_per_key
from catalog_etl.plans.harvest import persist
from catalog_etl.plans.snapshots import counted_details
from catalog_etl.schemas import STORED_COLUMNS, STORED_FIELDS
from catalog_etl.session import small_python_batches, work_dir
from catalog_etl.sinks.buckets import BucketedTable
from catalog_etl.sources.tables import read_table
from catalog_etl.streaming.common import log_writer, logged_rows, run_until_caught_up, table_stream


def _response() -> F.Column:
    """A response as a struct whose smallest value is the one that counts: latest fetch, lowest status, smallest body."""
    return F.struct(
        (-F.unix_micros("fetched_at")).alias("age"),
        "status",
        F.col("body").isNull().alias("no_body"),
        "body",
        "fetched_at",
    )


def stream_lookups_per_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detail lookups per hour of fetch time by outcome, late rows counted in their own hour.

    Each micro-batch logs its counts per (hour, key), so distinct keys per hour stay exact.
    """
    out_dir = out_dir or work_dir(spark, "stream_lookups_per_hour")

    def counted(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "key").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("status") == 200).alias("n_ok"),
            F.count_if(F.col("status") == 404).alias("n_not_found"),
        )

    log = f"{out_dir}/log"
    run_until_caught_up(table_stream(spark, tables_dir, "detail_responses"), f"{out_dir}/checkpoint", log_writer(log, counted))
    empty = spark.createDataFrame([], "window_start timestamp, key bigint, n_rows bigint, n_ok bigint, n_not_found bigint")
    return logged_rows(spark, log, empty).groupBy("window_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_ok").alias("n_ok"),
        F.sum("n_not_found").alias("n_not_found"),
        (F.sum("n_rows") - F.sum("n_ok") - F.sum("n_not_found")).alias("n_other"),
        F.count_distinct("key").alias("n_keys"),
    )


def stream_failed_lookups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lookups whose latest response failed; an entry disappears once a later retry succeeds.

    Each micro-batch logs, per (harvest_id, key), its number of attempts and the response that counts.
    """
    out_dir = out_dir or work_dir(spark, "stream_failed_lookups")

    def latest(batch: DataFrame) -> DataFrame:
        return batch.groupBy("harvest_id", "key").agg(F.min(_response()).alias("latest"), F.count(F.lit(1)).alias("n_attempts"))

    log = f"{out_dir}/log"
    stream = table_stream(spark, tables_dir, "detail_responses")
    run_until_caught_up(stream, f"{out_dir}/checkpoint", log_writer(log, latest))
    logged = logged_rows(spark, log, latest(spark.createDataFrame([], stream.schema)))
    lookups = logged.groupBy("harvest_id", "key").agg(F.min("latest").alias("latest"), F.sum("n_attempts").alias("n_attempts"))
    lookups = lookups.select("harvest_id", "key", "latest.status", "latest.body", "latest.fetched_at", "n_attempts")
    ok = (F.col("status") == 200) & raw_record_fits(parse_raw_record(F.col("body")), F.col("body"))
    return lookups.where(~ok).select(
        "harvest_id",
        "key",
        F.when(F.col("status") == 200, F.lit(-1)).otherwise(F.col("status")).cast("int").alias("status"),
        "fetched_at",
        "n_attempts",
    )


def stream_harvest_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each harvest's stop page, kept page count and listed record count, from streamed listing pages.

    Each micro-batch logs the response that counts of every page it holds.
    """
    out_dir = out_dir or work_dir(spark, "stream_harvest_progress")

    def latest(batch: DataFrame) -> DataFrame:
        return batch.groupBy("harvest_id", "page").agg(F.min(_response()).alias("latest"))

    log = f"{out_dir}/log"
    stream = table_stream(spark, tables_dir, "listing_pages")
    run_until_caught_up(stream, f"{out_dir}/checkpoint", log_writer(log, latest))
    logged = logged_rows(spark, log, latest(spark.createDataFrame([], stream.schema)))
    counting = logged.groupBy("harvest_id", "page").agg(F.min("latest").alias("latest"))
    body = F.col("latest.body")
    results = parse_results(body)
    good = (F.col("latest.status") == 200) & is_json_object(body) & F.coalesce(F.size(results) > 0, F.lit(False))
    pages = counting.select("harvest_id", "page", good.alias("good"), F.when(good, F.size(results)).alias("n_results"))
    runs = read_table(spark, tables_dir, "harvest_runs")
    stops = stop_pages(runs, pages)
    kept = pages.where("good").join(stops, "harvest_id").where(
        (F.col("page") >= F.col("start_page"))
        & (F.col("page") <= F.col("max_page"))
        & (F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
    )
    totals = kept.groupBy("harvest_id").agg(
        F.count(F.lit(1)).alias("kept_pages"), F.sum("n_results").alias("listed_rows")
    )
    return (
        stops.select("harvest_id", "stop_page")
        .join(totals, "harvest_id", "left")
        .select(
            "harvest_id",
            "stop_page",
            F.coalesce("kept_pages", F.lit(0)).cast("bigint").alias("kept_pages"),
            F.coalesce("listed_rows", F.lit(0)).cast("bigint").alias("listed_rows"),
        )
    )


def stream_new_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listed ids not in the stored catalogue, with when and in which harvest each was first seen."""
    out_dir = out_dir or work_dir(spark, "stream_new_ids")
    stream = table_stream(spark, tables_dir, "listing_pages")
    results = parse_results(F.col("body"))
    usable = stream.where((F.col("status") == 200) & is_json_object(F.col("body")) & results.isNotNull())
    ids = F.array_distinct(
        F.filter(F.transform(results, lambda e: parse_listing_element(e).getField("id")), lambda i: i.isNotNull())
    )
    listed = usable.select("harvest_id", "fetched_at", F.explode(ids).alias("id"))
    stored = read_table(spark, tables_dir, "stored_games").select("id")
    unstored = listed.join(stored, "id", "left_anti")

    def first_seen(batch: DataFrame) -> DataFrame:
        return batch.groupBy("id").agg(
            F.min(F.struct("fetched_at", "harvest_id")).alias("first"), F.count(F.lit(1)).alias("n_rows")
        )

    log = f"{out_dir}/log"
    run_until_caught_up(unstored, f"{out_dir}/checkpoint", log_writer(log, first_seen))
    empty = spark.createDataFrame([], "id bigint, first struct<fetched_at: timestamp, harvest_id: bigint>, n_rows bigint")
    seen = logged_rows(spark, log, empty).groupBy("id").agg(F.min("first").alias("first"), F.sum("n_rows").alias("n_rows"))
    return seen.select(
        "id", F.col("first.fetched_at").alias("first_seen"), F.col("first.harvest_id").alias("first_harvest"), "n_rows"
    )


def stream_load_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the stored catalogue current from streamed detail responses.

    After each micro-batch the table on disk holds the stored games and, for every other id so far, its
    earliest counted response, flattened and cleaned. An earlier response that arrives late replaces only
    a row the stream added. A batch rewrites the buckets of the ids it changes, and a replayed one none.
    """
    out_dir = out_dir or work_dir(spark, "stream_load_details")
    schema = T.StructType([*STORED_FIELDS, T.StructField("fetched_at", T.TimestampType()), T.StructField("body", T.StringType())])
    catalogue = BucketedTable(spark, f"{out_dir}/stored", schema)
    if not catalogue.exists():
        stored = read_table(spark, tables_dir, "stored_games").select(*STORED_COLUMNS)
        catalogue.overwrite(stored.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema.fields[-2:]}))
    order = [F.col("fetched_at").asc(), F.col("body").asc()]

    def merge(batch: DataFrame, batch_id: int) -> None:
        earliest = first_row_per_key(counted_details(batch), ["id"], order)
        present = catalogue.rows().select("id", F.struct("fetched_at", "body").alias("present"))
        earlier = F.struct("fetched_at", "body") < F.col("present")
        wins = F.col("present").isNull() | (F.col("present.fetched_at").isNotNull() & earlier)
        new = flatten_records(earliest.join(present, "id", "left").where(wins), carry=("fetched_at", "body"))
        with small_python_batches(new.sparkSession):
            new = persist(new.select(*schema.names), work_dir(spark, "streamed_details"))
        touched = catalogue.buckets_of(new)
        catalogue.overwrite(catalogue.rows(touched).join(new, "id", "left_anti").unionByName(new), touched)

    run_until_caught_up(table_stream(spark, tables_dir, "detail_responses"), f"{out_dir}/checkpoint", merge)
    return catalogue.rows().select(*STORED_COLUMNS)
