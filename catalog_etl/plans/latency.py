"""Time between a harvest's consecutive requests, to find throttling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_etl.session import ensure_checkpoint_dir
from catalog_etl.sources.tables import read_table

HARVEST_PAGE_LATENCY_SQL = """
WITH fetches AS (
    SELECT DISTINCT harvest_id, false AS is_lookup, page AS target, fetched_at FROM listing_pages
    UNION ALL
    SELECT DISTINCT harvest_id, true, key, fetched_at FROM detail_responses
), gaps AS (
    SELECT *, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (
        PARTITION BY harvest_id ORDER BY fetched_at, is_lookup, target))) / 1e6 AS gap
    FROM fetches
)
SELECT harvest_id, CASE WHEN is_lookup THEN 'lookup' ELSE 'page' END AS kind, count(*) AS n_gaps,
       min(gap) AS min_gap, avg(gap) AS mean_gap, quantile_disc(gap, 0.5) AS median_gap,
       quantile_disc(gap, 0.95) AS p95_gap, max(gap) AS max_gap,
       first(fetched_at ORDER BY gap DESC, fetched_at) AS longest_at
FROM gaps WHERE gap IS NOT NULL GROUP BY harvest_id, is_lookup
"""


def harvest_page_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest and kind of request (page or lookup), the spread of seconds since the fetch before.

    Fetches are compared within each hour, and each hour hands its last fetch on to the next one
    with any, so a long harvest never meets in one task.
    """
    ensure_checkpoint_dir(spark)
    pages = read_table(spark, tables_dir, "listing_pages").select(
        "harvest_id", F.lit(False).alias("is_lookup"), F.col("page").cast("long").alias("target"), "fetched_at"
    )
    lookups = read_table(spark, tables_dir, "detail_responses").select(
        "harvest_id", F.lit(True).alias("is_lookup"), F.col("key").alias("target"), "fetched_at"
    )
    fetches = pages.unionByName(lookups).distinct().withColumn("hour", F.date_trunc("hour", "fetched_at")).checkpoint()
    hours = fetches.groupBy("harvest_id", "hour").agg(F.max("fetched_at").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("harvest_id").orderBy("hour"))
    within = Window.partitionBy("harvest_id", "hour").orderBy("fetched_at", "is_lookup", "target")
    before = F.coalesce(F.lag("fetched_at").over(within), F.col("earlier"))
    gaps = (
        fetches.join(hours.select("harvest_id", "hour", earlier.alias("earlier")), ["harvest_id", "hour"])
        .withColumn("gap", (F.unix_micros("fetched_at") - F.unix_micros(before)) / 1e6)
        .where(F.col("gap").isNotNull())
    )
    return gaps.groupBy("harvest_id", F.when(F.col("is_lookup"), "lookup").otherwise("page").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.min("gap").alias("min_gap"),
        F.avg("gap").alias("mean_gap"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").alias("median_gap"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY gap)").alias("p95_gap"),
        F.max("gap").alias("max_gap"),
        F.min(F.struct(-F.col("gap"), "fetched_at"))["fetched_at"].alias("longest_at"),
    )
