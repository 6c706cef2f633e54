"""A harvest that asks the service itself and keeps every answer it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.operators.listing import kept_from, listing_elements, page_responses, stop_pages
from catalog_etl.plans.harvest import persist
from catalog_etl.session import ensure_checkpoint_dir, work_dir
from catalog_etl.sources.service import RecordedService, Service, request_details, request_pages
from catalog_etl.sources.tables import read_table


def harvest_from_service(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, service: Service | None = None, in_flight: int = 8
) -> DataFrame:
    """Asks a service for each harvest's listing pages and for the details of every game listed on them.

    Pages are requested until one has no records; that one is kept too, and tells why the harvest ended.
    Answers are stored before they are used, so no request is sent twice. At most `in_flight` requests
    are open at a time. Without a service, one that answers from the recorded responses is asked.

    Returns one row per request: kind ("page" or "lookup"), target (page number or game id), status and
    body. Writes the number of listed records per harvest to `report_listed`.
    """
    out_dir = out_dir or work_dir(spark, "harvest_from_service")
    ensure_checkpoint_dir(spark)
    runs = read_table(spark, tables_dir, "harvest_runs")
    service = service or RecordedService.record(
        read_table(spark, tables_dir, "listing_pages"), read_table(spark, tables_dir, "detail_responses"), f"{out_dir}/recorded"
    )
    pages = persist(request_pages(spark, service, runs, in_flight), f"{out_dir}/pages")
    responses = page_responses(pages.withColumn("fetched_at", F.lit(None).cast("timestamp"))).drop("body").checkpoint()
    stops = stop_pages(runs, responses)
    elements = listing_elements(kept_from(responses, stops))
    listed = elements.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("n_listed"))
    runs.select("harvest_id").join(listed, "harvest_id", "left").fillna(0).write.parquet(f"{out_dir}/report_listed")

    wanted = elements.where("id IS NOT NULL").select("harvest_id", F.col("id").alias("key")).distinct()
    lookups = persist(request_details(service, wanted, in_flight), f"{out_dir}/lookups")
    # The last page asked for is the first without records, unless the strict parser already refused one before it.
    used = pages.join(stops.select("harvest_id", "stop_page"), "harvest_id").where("stop_page IS NULL OR page <= stop_page")
    answer = lambda kind, target: ["harvest_id", F.lit(kind).alias("kind"), F.col(target).cast("bigint").alias("target"), "status", "body"]
    return used.select(*answer("page", "page")).unionByName(lookups.select(*answer("lookup", "key")))
