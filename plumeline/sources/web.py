"""Fetch pages over HTTP on the executors, with a bounded number of retries."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.schemas import TABLE_SCHEMAS
from plumeline.session import shuffle_partitions
from plumeline.workspace import ship_package, materialize_parquet

Get = Callable[[str, float], tuple[int | None, str | None]]


class Answer(NamedTuple):
    """The result of one request attempt. `status` is None if no response was received."""

    page: int
    attempt: int
    fetched_at: datetime
    status: int | None
    body: str | None


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request, or (None, None) without a complete response."""
    # Endpoints come from input data, so check the scheme: `urlopen` also opens local files.
    if not url.startswith(("https://", "http://")):
        raise ValueError(f"not a web address: {url}")
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Fetcher:
    """An HTTP client for feed pages, with a concurrency limit and retries.

    Each endpoint gets at most `connections` concurrent requests. A page is tried up to `attempts`
    times, with exponential backoff starting at `pause` seconds. Replace `get` to add authentication.
    """

    get: Get = http_get
    connections: int = 8
    attempts: int = 3
    pause: float = 1.0
    timeout: float = 60.0

    def answers(self, url: str, page: int, first_attempt: int = 1) -> Iterator[Answer]:
        """Request a page and yield each attempt, retrying on no response, HTTP 429 or 5xx."""
        for retry in range(self.attempts):
            if retry:
                time.sleep(self.pause * 2 ** (retry - 1))
            status, body = self.get(url, self.timeout)
            yield Answer(page, first_attempt + retry, datetime.now(UTC), status, body)
            if status is not None and status != 429 and status < 500:
                return

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each `endpoint, run_id, page, attempt, url` row and materialize the page log."""
        spark = requests.sparkSession
        ship_package(spark)
        schema = StructType.fromDDL(TABLE_SCHEMAS["feed_pages"])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    responses = self.answers(
                        request["url"], request["page"], request["attempt"]
                    )
                    rows = [
                        {"run_id": request["run_id"], **x._asdict()} for x in responses
                    ]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        connection_slot = pmod(xxhash64("run_id", "page"), lit(self.connections))
        repartitioned = requests.repartition(
            shuffle_partitions(spark), "endpoint", connection_slot
        )
        return materialize_parquet(repartitioned.mapInArrow(fetch_partition, schema))
