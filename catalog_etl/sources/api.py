"""Requests to the catalogue API, run in parallel on executors with bounded concurrency.

A transport turns a table of requests into a table of responses (status, body, fetched_at).
`HttpTransport` calls the service from executor Python workers; the number of partitions of
the request table bounds how many requests are in flight. `RecordedTransport` answers from
responses recorded earlier, which lets a harvest be replayed or resumed without the network.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.operators.responses import latest_response
from catalog_etl.session import work_dir

RESPONSE_COLUMNS = "status int, body string, fetched_at timestamp"


def page_requests(harvest_runs: DataFrame) -> DataFrame:
    """(harvest_id, page, page_size) for every page from start_page to max_page of each run."""
    return harvest_runs.select(
        "harvest_id",
        F.explode(F.sequence(F.col("start_page"), F.col("max_page"))).alias("page"),
        "page_size",
    )


def urllib_get(url: str, timeout: float) -> tuple[int, str | None]:
    """GET a URL; (status, text), or (-1, None) when no response arrived."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError):
        return -1, None


class HttpTransport:
    """Calls `base_url` for each request from executor workers.

    The API key is a constructor argument; it goes into request URLs only and is never
    stored in a column. `get` is the function that performs one GET.
    """

    def __init__(
        self,
        base_url: str,
        api_key: str | None = None,
        concurrency: int = 8,
        timeout: float = 30.0,
        get: Callable[[str, float], tuple[int, str | None]] = urllib_get,
    ):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.concurrency = concurrency
        self.timeout = timeout
        self.get = get

    def _run(self, requests: DataFrame, key_cols: list[str], url_of: Callable[[pd.Series], str]) -> DataFrame:
        get, timeout = self.get, self.timeout

        def call(batches):
            for batch in batches:
                statuses, bodies, times = [], [], []
                for _, row in batch.iterrows():
                    status, body = get(url_of(row), timeout)
                    statuses.append(status)
                    bodies.append(body)
                    times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
                out = batch[key_cols].copy()
                out["status"] = pd.Series(statuses, dtype="int32", index=batch.index)
                out["body"] = pd.Series(bodies, dtype="object", index=batch.index)
                out["fetched_at"] = pd.Series(times, index=batch.index)
                yield out

        schema = ", ".join(f"{c} {requests.schema[c].dataType.simpleString()}" for c in key_cols)
        return requests.repartition(self.concurrency).mapInPandas(call, f"{schema}, {RESPONSE_COLUMNS}")

    def _query(self, params: dict) -> str:
        if self.api_key:
            params = dict(params, key=self.api_key)
        return urllib.parse.urlencode(params)

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        base, query = self.base_url, self._query
        return self._run(
            requests,
            ["harvest_id", "page"],
            lambda r: f"{base}/games?{query({'page': int(r['page']), 'page_size': int(r['page_size'])})}",
        )

    def fetch_details(self, requests: DataFrame) -> DataFrame:
        base, query = self.base_url, self._query
        return self._run(requests, ["harvest_id", "key"], lambda r: f"{base}/games/{int(r['key'])}?{query({})}")


class RecordedTransport:
    """Answers requests from recorded responses: the one that counts per request, or status -1 if none."""

    def __init__(self, listing_pages: DataFrame | None = None, detail_responses: DataFrame | None = None):
        self.listing_pages = listing_pages
        self.detail_responses = detail_responses

    @staticmethod
    def _answer(requests: DataFrame, recorded: DataFrame, keys: list[str]) -> DataFrame:
        wanted = requests.select(*keys).distinct()
        chosen = latest_response(recorded.join(wanted, keys, "left_semi"), keys)
        answered = wanted.join(chosen.select(*keys, "status", "body", "fetched_at"), keys, "left")
        return answered.select(
            *keys, F.coalesce(F.col("status"), F.lit(-1)).alias("status"), "body", "fetched_at"
        )

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        return self._answer(requests, self.listing_pages, ["harvest_id", "page"])

    def fetch_details(self, requests: DataFrame) -> DataFrame:
        return self._answer(requests, self.detail_responses, ["harvest_id", "key"])


def _kept(responses: DataFrame, label: str) -> DataFrame:
    """The responses from a table written once, so that reading them again sends no request again."""
    path = work_dir(responses.sparkSession, label)
    responses.write.parquet(path)
    return responses.sparkSession.read.parquet(path)


def paged_scan(
    spark,
    endpoint: str,
    start_page: int = 1,
    max_page: int = 200,
    page_size: int = 20,
    api_key: str | None = None,
    concurrency: int = 8,
    get: Callable[[str, float], tuple[int, str | None]] = urllib_get,
) -> DataFrame:
    """Request pages start_page..max_page of a listing endpoint in parallel: (page, status, body, fetched_at)."""
    runs = spark.createDataFrame(
        [(0, start_page, max_page, page_size)], "harvest_id bigint, start_page int, max_page int, page_size int"
    )
    transport = HttpTransport(endpoint, api_key=api_key, concurrency=concurrency, get=get)
    return _kept(transport.fetch_pages(page_requests(runs)).drop("harvest_id"), "pages")


def keyed_lookup(
    keys: DataFrame,
    endpoint: str,
    key: str = "id",
    api_key: str | None = None,
    concurrency: int = 8,
    get: Callable[[str, float], tuple[int, str | None]] = urllib_get,
) -> DataFrame:
    """Request `{endpoint}/games/{key}` once per distinct key: (key, status, body, fetched_at)."""
    requests = keys.select(F.lit(0).cast("bigint").alias("harvest_id"), F.col(key).cast("bigint").alias("key")).distinct()
    transport = HttpTransport(endpoint, api_key=api_key, concurrency=concurrency, get=get)
    return _kept(transport.fetch_details(requests).drop("harvest_id"), "details")
