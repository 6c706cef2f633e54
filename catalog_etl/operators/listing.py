"""Listing pages: which recorded pages a harvest keeps, and the records on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.functions.jsonbody import is_json_object, parse_listing_element, parse_results
from catalog_etl.operators.responses import latest_response
from catalog_etl.session import ensure_checkpoint_dir


def page_responses(listing_pages: DataFrame) -> DataFrame:
    """The response that counts per (harvest_id, page), with its results array and a good flag.

    A page is good when its status is 200, its body is a JSON object, and `results` is a
    non-empty array.
    """
    chosen = latest_response(listing_pages, ["harvest_id", "page"])
    results = parse_results(F.col("body"))
    good = (
        (F.col("status") == 200)
        & is_json_object(F.col("body"))
        & F.coalesce(F.size(results) > 0, F.lit(False))
    )
    return chosen.select(
        "harvest_id",
        "page",
        "status",
        "fetched_at",
        "body",
        F.when(good, results).alias("results"),
        good.alias("good"),
    )


def stop_pages(harvest_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per harvest, the first page in start_page..max_page that is bad or unrecorded (null if none).

    The first non-good page is either start_page or the page after some good page, so the
    candidates are those pages minus the good ones; no window over a harvest's pages is needed.
    """
    runs = harvest_runs.select("harvest_id", "start_page", "max_page")
    good = responses.where("good").select("harvest_id", "page")
    in_range = good.join(runs, "harvest_id").where(
        (F.col("page") >= F.col("start_page")) & (F.col("page") <= F.col("max_page"))
    )
    candidates = in_range.select("harvest_id", (F.col("page") + 1).alias("page"), "max_page").unionByName(
        runs.select("harvest_id", F.col("start_page").alias("page"), "max_page")
    )
    first_bad = (
        candidates.where(F.col("page") <= F.col("max_page"))
        .select("harvest_id", "page")
        .join(in_range.select("harvest_id", "page"), ["harvest_id", "page"], "left_anti")
        .groupBy("harvest_id")
        .agg(F.min("page").alias("stop_page"))
    )
    return runs.join(first_bad, "harvest_id", "left").select(
        "harvest_id", "start_page", "max_page", F.col("stop_page").cast("int").alias("stop_page")
    )


def chosen_pages(harvest_runs: DataFrame, listing_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(responses, stops): the chosen response per page and each harvest's stop page.

    The chosen responses (one row per page, raw body dropped) are checkpointed, so the
    stop-page search and the kept pages read them once instead of re-reading and re-parsing
    the recorded pages.
    """
    ensure_checkpoint_dir(listing_pages.sparkSession)
    responses = page_responses(listing_pages).drop("body").checkpoint()
    return responses, stop_pages(harvest_runs, responses)


def kept_from(responses: DataFrame, stops: DataFrame) -> DataFrame:
    """Good pages in start_page..max_page before the stop page."""
    return (
        responses.where("good")
        .join(stops, "harvest_id")
        .where(
            (F.col("page") >= F.col("start_page"))
            & (F.col("page") <= F.col("max_page"))
            & (F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
        )
        .select(
            "harvest_id",
            "page",
            "stop_page",
            F.size("results").cast("int").alias("n_results"),
            "fetched_at",
            "results",
        )
    )


def kept_pages(harvest_runs: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Pages whose records a harvest keeps: in range and before the stop page.

    Columns: harvest_id, page, stop_page, n_results, fetched_at, results.
    """
    return kept_from(*chosen_pages(harvest_runs, listing_pages))


def listing_elements(kept: DataFrame) -> DataFrame:
    """One row per results element of kept pages: harvest_id, page, pos (1-based), record, and typed fields.

    `item` holds the element read leniently; `id` is its integer id or null.
    """
    exploded = kept.select("harvest_id", "page", F.posexplode("results").alias("_pos", "record"))
    item = parse_listing_element(F.col("record"))
    return exploded.select(
        "harvest_id",
        "page",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        "record",
        item.alias("item"),
    ).withColumn("id", F.col("item.id"))


def page_cutoff(listing_pages: DataFrame, harvest_runs: DataFrame) -> DataFrame:
    """The pages a harvest keeps: those in range before the first bad or unrecorded page."""
    return kept_pages(harvest_runs, listing_pages)


def concat_pages(kept: DataFrame) -> DataFrame:
    """All records of the kept pages in (page, pos) order, repeats kept: an ordered union of pages."""
    return listing_elements(kept)
