"""Whole-chain jobs: fetching responses, resumable harvests, and harvest-to-catalogue loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.operators.flatten import flatten_records
from catalog_etl.operators.listing import kept_pages, listing_elements
from catalog_etl.plans.harvest import (
    STAGED_SCHEMA,
    HarvestTables,
    failed_requests_table,
    harvest_view,
    harvested_records,
    persist,
    stage_records,
)
from catalog_etl.schemas import RAW_RECORD_COLUMNS, STORED_SCHEMA
from catalog_etl.session import work_dir
from catalog_etl.sinks.staging import read_staged
from catalog_etl.sinks.table import commit_unit, committed_units, ensure_table, load_new_sources
from catalog_etl.sinks.table import read_table as read_stored_table
from catalog_etl.sources.api import RecordedTransport, page_requests
from catalog_etl.sources.tables import read_table

PAGE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("harvest_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
LOOKUP_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("harvest_id", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def fetch_listing_pages(spark: SparkSession, tables_dir: str, transport=None, out_dir: str | None = None) -> DataFrame:
    """Request every page from start_page to max_page of each run and persist each raw response.

    Without a transport, responses are answered from the recorded listing pages.
    """
    out_dir = out_dir or work_dir(spark, "fetch_listing_pages")
    transport = transport or RecordedTransport(listing_pages=read_table(spark, tables_dir, "listing_pages"))
    requests = page_requests(read_table(spark, tables_dir, "harvest_runs"))
    return persist(transport.fetch_pages(requests), out_dir)


def listed_ids(listing_pages: DataFrame) -> DataFrame:
    """Distinct (harvest_id, key) listed on any good page: the lookups a harvest requests."""
    from catalog_etl.operators.listing import page_responses

    good = page_responses(listing_pages).where("good").select("harvest_id", "page", "results")
    ids = listing_elements(good).where(F.col("id").isNotNull())
    return ids.select("harvest_id", F.col("id").alias("key")).distinct()


def fetch_details(spark: SparkSession, tables_dir: str, transport=None, out_dir: str | None = None) -> DataFrame:
    """Request the detail record of each distinct listed id once and persist each raw response.

    Without a transport, responses are answered from the recorded detail responses.
    """
    out_dir = out_dir or work_dir(spark, "fetch_details")
    transport = transport or RecordedTransport(detail_responses=read_table(spark, tables_dir, "detail_responses"))
    listed = listed_ids(read_table(spark, tables_dir, "listing_pages"))
    requests = listed.groupBy("key").agg(F.min("harvest_id").alias("harvest_id"))  # the first harvest asks for all
    return persist(transport.fetch_details(requests), out_dir)


# ---------------------------------------------------------------- resumable harvest


class HarvestStopped(RuntimeError):
    """Raised when a harvest is told to stop after a number of requests."""


class ResponseStore:
    """Persisted responses of a harvest: pages by (harvest_id, page), lookups by (harvest_id, key).

    Each fetch round is committed as one folder, so a stop loses at most the round in flight
    and a resumed harvest requests only what has no persisted response.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.pages_path = f"{path}/pages"
        self.lookups_path = f"{path}/lookups"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not committed_units(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return read_stored_table(self.spark, path, schema)

    def pages(self) -> DataFrame:
        return self._read(self.pages_path, PAGE_RESPONSE_SCHEMA)

    def lookups(self) -> DataFrame:
        return self._read(self.lookups_path, LOOKUP_RESPONSE_SCHEMA)

    def add(self, path: str, responses: DataFrame, schema: T.StructType) -> None:
        round_no = len(committed_units(self.spark, path)) + 1
        commit_unit(self.spark, responses.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), path, f"round-{round_no:05d}")


def _take(requests: DataFrame, keys: list[str], budget: int | None) -> tuple[DataFrame, bool]:
    """The requests to make now: all of them, or the first `budget` in key order (a simulated stop)."""
    if budget is None:
        return requests, False
    return requests.orderBy(*keys).limit(budget), True


def run_harvest(
    spark: SparkSession,
    runs: DataFrame,
    transport,
    store: ResponseStore,
    page_budget: int | None = None,
    lookup_budget: int | None = None,
) -> HarvestTables:
    """Fetch what the store lacks (pages, then lookups of kept pages) and return the persisted responses.

    A budget limits the requests of this run and stops it afterwards with HarvestStopped.
    """
    page_keys = ["harvest_id", "page"]
    wanted_pages = page_requests(runs).join(store.pages().select(*page_keys), page_keys, "left_anti")
    todo, limited = _take(wanted_pages, page_keys, page_budget)
    store.add(store.pages_path, transport.fetch_pages(todo), PAGE_RESPONSE_SCHEMA)
    if limited:
        raise HarvestStopped("stopped after a share of the page requests")

    lookup_keys = ["harvest_id", "key"]
    elements = listing_elements(kept_pages(runs, store.pages()))
    listed = elements.where(F.col("id").isNotNull()).select("harvest_id", F.col("id").alias("key")).distinct()
    wanted = listed.join(store.lookups().select(*lookup_keys), lookup_keys, "left_anti")
    todo, limited = _take(wanted, lookup_keys, lookup_budget)
    store.add(store.lookups_path, transport.fetch_details(todo), LOOKUP_RESPONSE_SCHEMA)
    if limited:
        raise HarvestStopped("stopped after a share of the lookups")
    return HarvestTables(runs, store.pages(), store.lookups())


def stage_harvest(spark: SparkSession, tables: HarvestTables, staged_path: str) -> DataFrame:
    """Write the harvested records once per harvest as JSON and return them read back."""
    stage_records(harvested_records(harvest_view(tables)), staged_path)
    return read_staged(spark, staged_path, STAGED_SCHEMA).select("harvest_id", "seq", *RAW_RECORD_COLUMNS)


def resume_harvest_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stop a harvest part way through its pages, again part way through its lookups, then resume it.

    Every response persisted before a stop is reused; the resumed run requests only the rest.
    The staged records equal those of an uninterrupted harvest.
    """
    out_dir = out_dir or work_dir(spark, "resume_harvest_after_stop")
    runs = read_table(spark, tables_dir, "harvest_runs")
    transport = RecordedTransport(
        read_table(spark, tables_dir, "listing_pages"), read_table(spark, tables_dir, "detail_responses")
    )
    store = ResponseStore(spark, f"{out_dir}/responses")
    n_pages = page_requests(runs).count()
    for budgets in ({"page_budget": max(1, n_pages // 2)}, {"lookup_budget": 5}):
        try:
            run_harvest(spark, runs, transport, store, **budgets)
        except HarvestStopped:
            pass
    tables = run_harvest(spark, runs, transport, store)
    for persisted, keys in ((tables.listing_pages, ["harvest_id", "page"]), (tables.detail_responses, ["harvest_id", "key"])):
        if persisted.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
            raise RuntimeError("a persisted response was requested again")
    return stage_harvest(spark, tables, f"{out_dir}/staged")


# ---------------------------------------------------------------- harvest into the catalogue


def harvest_to_stored_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harvest every run (failed lookups dropped), stage the records, and insert-or-ignore them into the catalogue.

    Records load in harvest start order, then seq; the first record of an id wins and null ids
    go to a rejects table. Failed requests are written as a report.
    """
    out_dir = out_dir or work_dir(spark, "harvest_to_stored_table")
    t = HarvestTables.load(spark, tables_dir)
    run_dir = f"{out_dir}/runs/{uuid.uuid4().hex[:12]}"  # each run keeps its own responses and staged records
    view = harvest_view(t, persist_dir=f"{run_dir}/responses")
    stage_records(harvested_records(view), f"{run_dir}/staged")
    failed_requests_table(t, view).write.mode("append").parquet(f"{out_dir}/report_failed_requests")
    staged = read_staged(spark, f"{run_dir}/staged", STAGED_SCHEMA).join(
        t.runs.select("harvest_id", "started_at"), "harvest_id"
    )
    table_path = f"{out_dir}/stored"
    ensure_table(spark, table_path, STORED_SCHEMA, initial=read_table(spark, tables_dir, "stored_games"))
    order = ("started_at", "harvest_id", "seq")
    load_new_sources(
        spark, staged, table_path, STORED_SCHEMA, "harvest_id", "id", order, f"{out_dir}/rejects", flatten_records
    )
    return read_stored_table(spark, table_path, STORED_SCHEMA)


