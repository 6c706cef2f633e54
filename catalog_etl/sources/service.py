"""A catalogue service: its requests, a Spark data source that pages through it, and parallel lookups.

A service is an object with `get(path, params) -> (status, text or None)`. `HttpService` calls a live
one. `RecordedService` answers the same calls from recorded responses, without a network. Each task
sends one request at a time, so the number of partitions bounds the requests in flight.
"""

from __future__ import annotations

import json
import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Protocol
from urllib.parse import urlencode

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from catalog_etl.operators.responses import latest_response
from catalog_etl.sources.api import urllib_get

LOOKUP_SCHEMA = "harvest_id bigint, key bigint, status int, body string"
NO_ANSWER = (-1, None)
ANSWERS_PER_FILE = 500
#: So many pages of a harvest, which are asked for one after another, lie in one file.
PAGES_TOGETHER = 50


class Service(Protocol):
    def get(self, path: str, params: dict[str, int]) -> tuple[int, str | None]:
        """The status and text of one request; status -1 if no response arrived."""


class HttpService:
    """A live service. The API key goes into request URLs only."""

    def __init__(self, base_url: str, api_key: str | None = None, timeout: float = 30.0):
        self.base_url, self.api_key, self.timeout = base_url.rstrip("/"), api_key, timeout

    def get(self, path: str, params: dict[str, int]) -> tuple[int, str | None]:
        query = urlencode(params | ({"key": self.api_key} if self.api_key else {}))
        return urllib_get(f"{self.base_url}/{path}?{query}", self.timeout)


def page_request(harvest_id: int, page: int, page_size: int) -> tuple[str, dict[str, int]]:
    """The path and parameters that ask for a listing page; the harvest's id goes along to tell runs apart."""
    return "games", {"page": page, "page_size": page_size, "harvest": harvest_id}


def lookup_request(harvest_id: int, key: int) -> tuple[str, dict[str, int]]:
    """The path and parameters that ask for one game's details."""
    return f"games/{key}", {"harvest": harvest_id}


# ---------------------------------------------------------------- recorded answers


@lru_cache(maxsize=32)
def _answers(folder: str, part: int) -> dict[str, tuple[int, str | None]]:
    """One part of the recorded answers, kept by the worker while it is in use."""
    files, path = pafs.FileSystem.from_uri(folder) if ":" in folder else (pafs.LocalFileSystem(), folder)
    path = f"{path}/part={part}"
    if files.get_file_info(path).type == pafs.FileType.NotFound:
        return {}
    rows = pq.read_table(path, filesystem=files, columns=["request", "status", "body"], partitioning=None).to_pylist()
    return {row["request"]: (row["status"], row["body"]) for row in rows}


class RecordedService:
    """Answers from responses recorded earlier: for each request the latest, or none.

    The answers lie in a folder that every executor can read, in small files by a checksum of the
    request, so a worker reads only what it is asked for. Lookups sent in the order of `place` read
    each file once.
    """

    def __init__(self, folder: str, parts: int):
        self.folder, self.parts = folder, parts

    @classmethod
    def record(cls, listing_pages: DataFrame, detail_responses: DataFrame, folder: str) -> RecordedService:
        """Writes the answers to a new folder."""
        request = lambda kind, target: F.concat_ws("/", "harvest_id", F.lit(kind), target).alias("request")
        service = cls(folder, (listing_pages.count() + detail_responses.count()) // ANSWERS_PER_FILE + 1)
        chosen = lambda rows, kind, target: latest_response(rows, ["harvest_id", target]).select(
            request(kind, target), "status", "body", service.place(kind, target).alias("part")
        )
        answers = chosen(listing_pages, "page", "page").unionByName(chosen(detail_responses, "key", "key"))
        answers.repartition("part").sortWithinPartitions("part").write.partitionBy("part").parquet(folder)
        return service

    def place(self, kind: str = "key", target: str = "key") -> Column:
        """The file with the answer to the request of a row (harvest_id, key)."""
        near = F.floor(F.col(target) / PAGES_TOGETHER) if kind == "page" else F.col(target)
        return F.crc32(F.concat_ws("/", "harvest_id", F.lit(kind), near).cast("binary")) % self.parts

    def get(self, path: str, params: dict[str, int]) -> tuple[int, str | None]:
        kind, target = ("page", params["page"]) if path == "games" else ("key", path.removeprefix("games/"))
        near = target // PAGES_TOGETHER if kind == "page" else target
        part = zlib.crc32(f"{params['harvest']}/{kind}/{near}".encode()) % self.parts
        return _answers(self.folder, part).get(f"{params['harvest']}/{kind}/{target}", NO_ANSWER)


# ---------------------------------------------------------------- listing pages


def ends_listing(status: int, body: str | None) -> bool:
    """True for an answer without records, after which no further page is asked for."""
    if status != 200 or not body:
        return True
    try:
        page = json.loads(body)
    except ValueError:
        return True
    return not (isinstance(page, dict) and isinstance(page.get("results"), list) and page["results"])


def ask_pages(service: Service, runs: Sequence[Sequence[int]]) -> Iterator[tuple]:
    """The answers to the page requests of runs (harvest_id, start_page, max_page, page_size), one after another."""
    for harvest_id, start_page, max_page, page_size in runs:
        for page in range(start_page, max_page + 1):
            status, body = service.get(*page_request(harvest_id, page, page_size))
            yield harvest_id, page, status, body
            if ends_listing(status, body):
                break


def listing_source(service: Service, runs: Sequence[Sequence[int]], in_flight: int) -> type[DataSource]:
    """A data source whose rows are the answers to the runs' page requests, each run up to its first page without records.

    A run's pages are asked for one after another, as only the answer tells whether there is a next one;
    `in_flight` runs go on at a time. The runs are a list, since Spark plans a source's partitions from it.
    """
    longest_first = sorted(map(tuple, runs), key=lambda run: run[1] - run[2])
    parts = [part for i in range(in_flight) if (part := longest_first[i::in_flight])] or [[]]
    # Spark plans and reads such a source in processes that know only installed packages, so the way to this one goes along.
    package_root = str(Path(__file__).resolve().parents[2])
    asking = CPickleSerializer().dumps((ask_pages, service))

    class Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition(part) for part in parts]

        def read(self, partition):
            if package_root not in sys.path:
                sys.path.append(package_root)
            ask, of = CPickleSerializer().loads(asking)
            yield from ask(of, partition.value)

    class ListingPages(DataSource):
        @classmethod
        def name(cls):
            return "catalogue_listing"

        def schema(self):
            return "harvest_id bigint, page int, status int, body string"

        def reader(self, schema):
            return Reader()

    return ListingPages


def request_pages(spark: SparkSession, service: Service, harvest_runs: DataFrame, in_flight: int) -> DataFrame:
    """(harvest_id, page, status, body) of each run's page requests. Reading it again sends them again, so store it first."""
    runs = harvest_runs.select("harvest_id", "start_page", "max_page", "page_size").collect()
    source = listing_source(service, runs, in_flight)
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load()


# ---------------------------------------------------------------- lookups


def request_details(service: Service, wanted: DataFrame, in_flight: int) -> DataFrame:
    """(harvest_id, key, status, body) for each row (harvest_id, key). Reading it again sends the requests again.

    A service with a `place` gets the requests in that order.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requests = zip(batch["harvest_id"].to_pylist(), batch["key"].to_pylist())
            for at in range(0, len(batch), 200):  # bodies are large, so pass them on in small batches
                part = [next(requests) for _ in range(min(200, len(batch) - at))]
                answers = [service.get(*lookup_request(*request)) for request in part]
                columns = [*zip(*part), *zip(*answers)]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.string()]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=["harvest_id", "key", "status", "body"])

    requests = wanted.select("harvest_id", "key")
    if place := getattr(service, "place", None):
        requests = requests.repartition(in_flight, place()).sortWithinPartitions(place())
    else:
        requests = requests.repartition(in_flight)
    return requests.mapInArrow(ask, LOOKUP_SCHEMA)
