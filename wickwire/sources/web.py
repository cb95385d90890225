"""HTTP requests that run on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wickwire.scratch import materialize

TIMEOUT_SECONDS = 10
CONNECTIONS = 8

# Maps a URL to its response status and body, both None if there was no response.
HttpGetter = Callable[[str], tuple[int | None, str | None]]

_ANSWER = "fetched_at timestamp_ntz, http_status int, body string"
_ANSWERS_IN_MEMORY = 64


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return the status and body, even for HTTP errors. Failed requests return (None, None) so the job continues."""
    try:
        try:
            response = urlopen(
                Request(url, headers={"User-Agent": "wickwire"}),
                timeout=TIMEOUT_SECONDS,
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except (OSError, HTTPException, LookupError, ValueError):
        return None, None


def _fetch_batches(
    get: HttpGetter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ANSWERS_IN_MEMORY):
            requests = batch.slice(start, _ANSWERS_IN_MEMORY)
            timestamps, statuses, bodies = zip(
                *((datetime.now(UTC), *get(url)) for url in requests["url"].to_pylist())
            )
            yield (
                requests.append_column(
                    "fetched_at", pa.array(timestamps, pa.timestamp("us"))
                )
                .append_column("http_status", pa.array(statuses, pa.int32()))
                .append_column("body", pa.array(bodies, pa.string()))
            )


def fetch(
    requests: DataFrame, get: HttpGetter = http_get, connections: int = CONNECTIONS
) -> DataFrame:
    """Request every row's `url`, `connections` at a time, and add `fetched_at`, `http_status` and `body`.

    The responses are materialized immediately so that downstream actions do not repeat the requests.
    """
    schema = StructType([*requests.schema, *StructType.fromDDL(_ANSWER)])
    return materialize(
        requests.repartition(connections, "url").mapInArrow(
            partial(_fetch_batches, get), schema
        )
    )
