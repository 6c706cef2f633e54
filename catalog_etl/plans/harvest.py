"""Harvest jobs: kept listing pages, listing records, lookups, and the staged harvest outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.functions.fields import name_list
from catalog_etl.functions.jsonbody import results_element_texts
from catalog_etl.functions.text import clean_description
from catalog_etl.operators.listing import chosen_pages, kept_from, kept_pages, listing_elements
from catalog_etl.operators.lookups import chosen_lookups
from catalog_etl.operators.enrich import enrich_drop, enrich_keep
from catalog_etl.operators.numbering import arrival_index
from catalog_etl.operators.responses import latest_response
from catalog_etl.schemas import RAW_RECORD_COLUMNS, RAW_RECORD_SCHEMA
from catalog_etl.session import ensure_checkpoint_dir, work_dir
from catalog_etl.sinks.staging import add_empty_partitions, json_sink, read_staged
from catalog_etl.sources.tables import read_table


#: So many records of a harvest, or all if fewer, are staged by one task.
RECORDS_TOGETHER = 20_000


@dataclass
class HarvestTables:
    runs: DataFrame
    listing_pages: DataFrame
    detail_responses: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> HarvestTables:
        return cls(
            read_table(spark, tables_dir, "harvest_runs"),
            read_table(spark, tables_dir, "listing_pages"),
            read_table(spark, tables_dir, "detail_responses"),
        )


def persist(df: DataFrame, path: str) -> DataFrame:
    """Write a table to shared storage and read it back, so later steps never recompute it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- listing side


def kept_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each harvest keeps, with its stop page and the number of results per page."""
    t = HarvestTables.load(spark, tables_dir)
    return kept_pages(t.runs, t.listing_pages).drop("results")


def _elements(t: HarvestTables) -> DataFrame:
    return listing_elements(kept_pages(t.runs, t.listing_pages))


def listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every kept page as typed fields, in page and position order."""
    e = _elements(HarvestTables.load(spark, tables_dir))
    return e.select(
        "harvest_id",
        "page",
        "pos",
        F.col("id").isNotNull().alias("has_id"),
        "id",
        F.col("item.slug").alias("slug"),
        F.col("item.name").alias("name"),
        F.col("item.released").alias("released"),
        F.col("item.rating").alias("rating"),
        F.col("item.metacritic").alias("metacritic"),
        F.col("item.playtime").alias("playtime"),
        name_list(F.col("item.parent_platforms"), "platform", "name").alias("platform_names"),
        name_list(F.col("item.genres"), "name").alias("genre_names"),
    )


def lookup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One detail lookup per distinct id on a harvest's kept pages, with where it was first listed."""
    e = _elements(HarvestTables.load(spark, tables_dir)).where(F.col("id").isNotNull())
    first = F.min(F.struct("page", "pos"))
    return e.groupBy("harvest_id", "id").agg(F.count(F.lit(1)).alias("n_listed"), first.alias("_first")).select(
        "harvest_id", "id", "n_listed", F.col("_first.page").alias("first_page"), F.col("_first.pos").alias("first_pos")
    )


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed more than once in one harvest, with how their listed names vary."""
    e = _elements(HarvestTables.load(spark, tables_dir)).where(F.col("id").isNotNull())
    at = F.struct("page", "pos")
    return (
        e.groupBy("harvest_id", "id")
        .agg(
            F.count(F.lit(1)).alias("n_listed"),
            F.countDistinct(F.struct(F.col("item.name"))).alias("n_names"),
            F.min_by(F.col("item.name"), at).alias("first_name"),
            F.max_by(F.col("item.name"), at).alias("last_name"),
        )
        .where(F.col("n_listed") >= 2)
    )


def _harvest_ids(t: HarvestTables) -> DataFrame:
    return _elements(t).where(F.col("id").isNotNull()).select("harvest_id", "id").distinct()


def listing_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's best listing position per harvest, and its best position in the previous harvest listing it."""
    t = HarvestTables.load(spark, tables_dir)
    e = _elements(t).where(F.col("id").isNotNull())
    runs = t.runs.select("harvest_id", "started_at", "page_size")
    position = (F.col("page") - 1) * F.col("page_size") + F.col("pos")
    best = (
        e.join(runs, "harvest_id")
        .groupBy("harvest_id", "id", "started_at")
        .agg(F.min(position).cast("bigint").alias("best_position"))
    )
    w = Window.partitionBy("id").orderBy("started_at", "harvest_id")
    return best.withColumn("prev_best", F.lag("best_position").over(w)).select(
        "harvest_id", "id", "started_at", "best_position", "prev_best"
    )


def new_ids_per_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest in start order: distinct listed ids, ids never listed before, and ids seen so far."""
    t = HarvestTables.load(spark, tables_dir)
    runs = t.runs.select("harvest_id", "started_at")
    ids = _harvest_ids(t).join(runs, "harvest_id")
    first_seen = ids.groupBy("id").agg(F.min(F.struct("started_at", "harvest_id")).alias("_first"))
    new_per_harvest = first_seen.groupBy(F.col("_first.harvest_id").alias("harvest_id")).agg(
        F.count(F.lit(1)).alias("new_ids")
    )
    distinct_per_harvest = ids.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("distinct_ids"))
    per_run = (
        runs.join(distinct_per_harvest, "harvest_id", "left")
        .join(new_per_harvest, "harvest_id", "left")
        .fillna(0, ["distinct_ids", "new_ids"])
    )
    # One row per harvest run: a small table, ordered as a whole for the running total.
    running = Window.orderBy("started_at", "harvest_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(
        "harvest_id",
        "started_at",
        F.col("distinct_ids").cast("bigint"),
        F.col("new_ids").cast("bigint"),
        F.sum("new_ids").over(running).cast("bigint").alias("cumulative_ids"),
    )


def harvest_store_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest, how many distinct listed ids are already stored and how many are not."""
    t = HarvestTables.load(spark, tables_dir)
    stored = read_table(spark, tables_dir, "stored_games").select(F.col("id"), F.lit(True).alias("_stored"))
    ids = _harvest_ids(t).join(stored, "id", "left")
    counts = ids.groupBy("harvest_id").agg(
        F.count(F.lit(1)).alias("distinct_ids"), F.count("_stored").alias("stored_ids")
    )
    return (
        t.runs.select("harvest_id")
        .join(counts, "harvest_id", "left")
        .fillna(0, ["distinct_ids", "stored_ids"])
        .select(
            "harvest_id",
            F.col("distinct_ids").cast("bigint"),
            F.col("stored_ids").cast("bigint"),
            (F.col("distinct_ids") - F.col("stored_ids")).cast("bigint").alias("unstored_ids"),
        )
    )


# ---------------------------------------------------------------- lookups


@dataclass
class HarvestView:
    """Listing elements of kept pages, each joined to its harvest's chosen lookup response."""

    pages: DataFrame
    elements: DataFrame
    lookups: DataFrame
    joined: DataFrame
    responses: DataFrame
    stops: DataFrame


def harvest_view(t: HarvestTables, persist_dir: str | None = None) -> HarvestView:
    """Build the view; with `persist_dir`, the chosen responses are written there before use."""
    responses, stops = chosen_pages(t.runs, t.listing_pages)
    pages = kept_from(responses, stops)
    if persist_dir is not None:
        pages = persist(pages, f"{persist_dir}/kept_pages")
    elements = listing_elements(pages)
    wanted = elements.where(F.col("id").isNotNull()).select("harvest_id", "id")
    lookups = chosen_lookups(t.detail_responses, wanted)
    if persist_dir is not None:
        lookups = persist(lookups, f"{persist_dir}/lookups")
    else:
        # Read by several branches below; checkpointing parses each chosen body once.
        ensure_checkpoint_dir(lookups.sparkSession)
        lookups = lookups.checkpoint()
    joined = elements.join(
        lookups.withColumnRenamed("key", "id").withColumnRenamed("fetched_at", "lookup_fetched_at"),
        ["harvest_id", "id"],
        "left",
    )
    return HarvestView(pages, elements, lookups, joined, responses, stops)


def harvested_records(view: HarvestView) -> DataFrame:
    """Records of successful lookups, all fields from the detail body, numbered per harvest.

    The listed ids are numbered before they get their details, so the sort moves no details.
    """
    found = view.lookups.where("ok").select("harvest_id", F.col("key").alias("id"))
    listed = view.elements.select("harvest_id", "page", "pos", "id").join(found, ["harvest_id", "id"], "left_semi")
    return enrich_drop(arrival_index(listed), view.lookups).select("harvest_id", "seq", *RAW_RECORD_COLUMNS)


def stage_records(records: DataFrame, path: str) -> None:
    """Writes numbered records as JSON, a folder per harvest, records with near numbers side by side."""
    near = records.repartition("harvest_id", F.floor(F.col("seq") / RECORDS_TOGETHER))
    json_sink(near, path, partition_by="harvest_id")


STAGED_SCHEMA = T.StructType(
    [T.StructField("harvest_id", T.LongType()), T.StructField("seq", T.LongType())] + list(RAW_RECORD_SCHEMA.fields)
)
KEPT_STAGED_SCHEMA = T.StructType(
    [
        T.StructField("harvest_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def failed_lookup_report(view: HarvestView) -> DataFrame:
    """Distinct listed (harvest_id, id) whose lookup failed, with the recorded status (-1 when unusable or missing)."""
    wanted = view.elements.where(F.col("id").isNotNull()).select("harvest_id", "id").distinct()
    lookups = view.lookups.select("harvest_id", F.col("key").alias("id"), "status", "ok")
    failed = wanted.join(lookups, ["harvest_id", "id"], "left").where(~F.coalesce(F.col("ok"), F.lit(False)))
    status = F.when(F.col("status").isNull() | (F.col("status") == 200), F.lit(-1)).otherwise(F.col("status"))
    return failed.select("harvest_id", F.col("id").alias("key"), status.cast("int").alias("status"))


def harvest_details_only(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harvest every run: replace each kept listing record by its detail lookup's eleven fields, drop failures.

    Writes, under `out_dir`: the persisted chosen responses, the staged records as JSON per
    harvest (null fields written), the row count per harvest, and the dropped lookups.
    Returns the staged records read back.
    """
    out_dir = out_dir or work_dir(spark, "harvest_details_only")
    t = HarvestTables.load(spark, tables_dir)
    view = harvest_view(t, persist_dir=f"{out_dir}/responses")
    stage_records(harvested_records(view), f"{out_dir}/staged")
    staged = read_staged(spark, f"{out_dir}/staged", STAGED_SCHEMA)
    counts = t.runs.select("harvest_id").join(
        staged.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("n_records")), "harvest_id", "left"
    )
    counts.fillna(0, ["n_records"]).write.parquet(f"{out_dir}/report_counts")
    failed_lookup_report(view).write.parquet(f"{out_dir}/report_dropped_lookups")
    return staged.select("harvest_id", "seq", *RAW_RECORD_COLUMNS)


def element_texts(listing_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """(harvest_id, page, pos, record_text): each kept element's text exactly as in its page body."""
    keys = ["harvest_id", "page"]
    chosen = latest_response(listing_pages.join(pages.select(*keys), keys, "left_semi"), keys)
    return chosen.select(*keys, F.posexplode(results_element_texts(F.col("body"))).alias("_pos", "record_text")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("pos"), "record_text"
    )


def harvest_keep_failures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harvest every run keeping all kept listing records; each gets its description from its lookup.

    A failed, missing or unusable lookup gives 'Failed to retrieve description'. Writes the
    staged records per harvest as JSON (an empty harvest still gets its folder), row counts,
    and failed page and lookup requests. Returns the staged records read back.
    """
    out_dir = out_dir or work_dir(spark, "harvest_keep_failures")
    t = HarvestTables.load(spark, tables_dir)
    view = harvest_view(t, persist_dir=f"{out_dir}/responses")
    enriched = enrich_keep(view.elements.select("harvest_id", "page", "pos", "id", "record"), view.lookups)
    at = ["harvest_id", "page", "pos"]
    rows = enriched.join(element_texts(t.listing_pages, view.pages), at, "left").join(arrival_index(view.elements.select(*at)), at)
    record = F.coalesce(F.col("record_text"), F.col("record")).alias("record")
    stage_records(rows.select("harvest_id", "seq", "page", "pos", "id", record, "description"), f"{out_dir}/staged")
    add_empty_partitions(spark, f"{out_dir}/staged", "harvest_id", t.runs, KEPT_STAGED_SCHEMA)
    staged = read_staged(spark, f"{out_dir}/staged", KEPT_STAGED_SCHEMA)
    counts = t.runs.select("harvest_id").join(
        staged.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("n_records")), "harvest_id", "left"
    )
    counts.fillna(0, ["n_records"]).write.parquet(f"{out_dir}/report_counts")
    failed_requests_table(t, view).write.parquet(f"{out_dir}/report_failed_requests")
    return staged.select("harvest_id", "seq", "page", "pos", "id", "record", "description")


# ---------------------------------------------------------------- failures and counts


def failed_requests_table(t: HarvestTables, view: HarvestView) -> DataFrame:
    """Stop pages, kept records without an integer id, and failed lookups, each with a status."""
    stops = view.stops.where(F.col("stop_page").isNotNull())
    stop_rows = stops.join(
        view.responses.select("harvest_id", F.col("page").alias("stop_page"), "status"), ["harvest_id", "stop_page"], "left"
    ).select(
        F.lit("page").alias("kind"),
        "harvest_id",
        F.col("stop_page").alias("page"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("bigint").alias("key"),
        F.when(F.col("status").isNull() | (F.col("status") == 200), F.lit(-1)).otherwise(F.col("status")).alias(
            "status"
        ),
    )
    record_rows = view.elements.where(F.col("id").isNull()).select(
        F.lit("record").alias("kind"),
        "harvest_id",
        "page",
        "pos",
        F.lit(None).cast("bigint").alias("key"),
        F.lit(-1).alias("status"),
    )
    lookup_rows = failed_lookup_report(view).select(
        F.lit("lookup").alias("kind"),
        "harvest_id",
        F.lit(None).cast("int").alias("page"),
        F.lit(None).cast("int").alias("pos"),
        "key",
        "status",
    )
    return stop_rows.unionByName(record_rows).unionByName(lookup_rows).select(
        "kind", "harvest_id", F.col("page").cast("int"), F.col("pos").cast("int"), "key", F.col("status").cast("int")
    )


def failed_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every failed request a harvest used, written as a report table and read back."""
    out_dir = out_dir or work_dir(spark, "failed_requests")
    t = HarvestTables.load(spark, tables_dir)
    report = failed_requests_table(t, harvest_view(t))
    report.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def harvest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest: kept pages, listed rows, distinct and failed ids, failed and kept rows, default descriptions."""
    t = HarvestTables.load(spark, tables_dir)
    view = harvest_view(t)
    pages = view.pages.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("kept_pages"))
    ok = F.coalesce(F.col("ok"), F.lit(False))
    rows = view.joined.groupBy("harvest_id").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct(F.when(F.col("id").isNotNull() & ~ok, F.col("id"))).alias("failed_ids"),
        F.count(F.when(~ok, F.lit(1))).alias("failed_rows"),
        F.count(F.when(ok & ~F.col("has_description"), F.lit(1))).alias("default_rows"),
    )
    counted = t.runs.select("harvest_id").join(pages, "harvest_id", "left").join(rows, "harvest_id", "left")
    cols = ["kept_pages", "listed_rows", "distinct_ids", "failed_ids", "failed_rows", "default_rows"]
    counted = counted.fillna(0, cols)
    return counted.select(
        "harvest_id",
        *[F.col(c).cast("bigint") for c in cols[:5]],
        (F.col("listed_rows") - F.col("failed_rows")).cast("bigint").alias("kept_rows"),
        F.col("default_rows").cast("bigint"),
    )


def listing_detail_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested records whose listing entry and detail body disagree on id or name."""
    view = harvest_view(HarvestTables.load(spark, tables_dir))
    ok = view.joined.where(F.col("ok"))
    differs = ~F.col("detail.id").eqNullSafe(F.col("id")) | ~F.col("detail.name").eqNullSafe(F.col("item.name"))
    return ok.where(differs).select(
        "harvest_id",
        "page",
        "pos",
        F.col("id").alias("listed_id"),
        F.col("detail.id").alias("detail_id"),
        F.col("item.name").alias("listed_name"),
        F.col("detail.name").alias("detail_name"),
    )


def missing_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested records per harvest whose description is absent, null, empty or blank markup."""
    view = harvest_view(HarvestTables.load(spark, tables_dir))
    # Cleaning runs once per chosen lookup, not once per listed row.
    lookups = view.lookups.where(F.col("ok")).select(
        "harvest_id",
        F.col("key").alias("id"),
        "has_description",
        F.col("detail.description").alias("description"),
    )
    text = F.col("description")
    state = (
        F.when(~F.col("has_description"), F.lit("absent"))
        .when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(clean_description(text) == "", F.lit("blank"))
    )
    states = lookups.select("harvest_id", "id", state.alias("state")).where(F.col("state").isNotNull())
    records = view.elements.where(F.col("id").isNotNull()).select("harvest_id", "id")
    return records.join(states, ["harvest_id", "id"]).groupBy("harvest_id", "state").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def harvest_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each harvest's time span and request volume from its recorded responses."""
    t = HarvestTables.load(spark, tables_dir)
    pages = t.listing_pages.select("harvest_id", "fetched_at", F.lit(1).alias("_page"), F.lit(0).alias("_lookup"))
    lookups = t.detail_responses.select(
        "harvest_id", "fetched_at", F.lit(0).alias("_page"), F.lit(1).alias("_lookup")
    )
    spans = pages.unionByName(lookups).groupBy("harvest_id").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.sum("_page").alias("page_requests"),
        F.sum("_lookup").alias("lookup_requests"),
    )
    runs = t.runs.select("harvest_id").join(spans, "harvest_id", "left").fillna(0, ["page_requests", "lookup_requests"])
    seconds = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)
    return runs.select(
        "harvest_id",
        "first_at",
        "last_at",
        seconds.alias("seconds"),
        F.col("page_requests").cast("bigint"),
        F.col("lookup_requests").cast("bigint"),
        F.when(seconds != 0, F.col("lookup_requests") / seconds).alias("lookups_per_second"),
    )


# DuckDB statement stating each harvest's span and request volume.

HARVEST_DURATIONS_SQL = """
WITH r AS (
  SELECT harvest_id, fetched_at, 1 AS p, 0 AS l FROM listing_pages
  UNION ALL SELECT harvest_id, fetched_at, 0, 1 FROM detail_responses),
s AS (SELECT harvest_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
             sum(p) AS page_requests, sum(l) AS lookup_requests FROM r GROUP BY harvest_id)
SELECT h.harvest_id, first_at, last_at,
       (epoch_us(last_at) - epoch_us(first_at)) / 1000000.0 AS seconds,
       CAST(coalesce(page_requests, 0) AS BIGINT) AS page_requests,
       CAST(coalesce(lookup_requests, 0) AS BIGINT) AS lookup_requests,
       CASE WHEN last_at > first_at THEN lookup_requests / ((epoch_us(last_at) - epoch_us(first_at)) / 1000000.0) END
         AS lookups_per_second
FROM harvest_runs h LEFT JOIN s USING (harvest_id)
"""
