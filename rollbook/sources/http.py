"""Fetching many URLs from the executors."""

import http.client
import urllib.parse
import urllib.request
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook import model
from rollbook.session import get_python_task_count

WEB_SCHEMES = ("http", "https")

# Responses are handed on in groups of this many per connection, which bounds a task's memory.
_RESPONSES_PER_CONNECTION = 8
_URLS_PER_TASK = 1000


def fetch(
    requests: DataFrame,
    schemes: Collection[str] = WEB_SCHEMES,
    tasks: int | None = None,
    connections: int = 4,
    timeout: float = 30.0,
) -> DataFrame:
    """Send one plain GET per `source_url` and add `fetched_at`, `body` and `error` to the rows.

    A URL that cannot be read gets a null body and does not stop the others. Each task keeps up to
    `connections` requests open, so limit the `tasks` if the endpoints cannot bear the whole cluster.
    Every action fetches again: write the result and read it from there.
    """
    added = pa.schema(
        [
            ("fetched_at", pa.timestamp("us")),
            ("body", pa.string()),
            ("error", pa.string()),
        ]
    )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_size = connections * _RESPONSES_PER_CONNECTION
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, group_size):
                    group = batch.slice(start, group_size)
                    answers = pool.map(
                        lambda url: get(url, timeout, schemes),
                        group["source_url"].to_pylist(),
                    )
                    columns = pa.RecordBatch.from_pylist(list(answers), added).columns
                    yield pa.record_batch(
                        group.columns + columns, group.schema.names + added.names
                    )

    schema = model.schema(
        requests.schema, fetched_at=model.TIME, body=model.TEXT, error=model.TEXT
    )
    tasks = tasks or get_python_task_count(
        requests.sparkSession, requests.count(), _URLS_PER_TASK
    )
    return requests.repartition(tasks).mapInArrow(fetch_batches, schema)


def get(url: str | None, timeout: float, schemes: Collection[str]) -> dict:
    """Read one URL as UTF-8, with U+FFFD for bytes that are not."""
    body = error = None
    try:
        if urllib.parse.urlsplit(url or "").scheme not in schemes:
            raise ValueError(f"the URL must start with one of {', '.join(schemes)}")
        with urllib.request.urlopen(url, timeout=timeout) as response:
            body = response.read().decode("utf-8", "replace")
    except (OSError, ValueError, http.client.HTTPException) as failure:
        error = f"{type(failure).__name__}: {failure}"
    return {
        "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        "body": body,
        "error": error,
    }
