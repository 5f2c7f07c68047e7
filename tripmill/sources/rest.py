"""Calling a REST endpoint from tasks. Responses are kept as they came, failures included."""

import time
from collections.abc import Iterator
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tripmill.functions.times import utc_now
from tripmill.sources.scratch import stash

MAX_CONNECTIONS = 8
TIMEOUT_SECONDS = 30
RETRY_PAUSES_SECONDS = (0.5, 2)

# The status recorded for a request that got no answer at all.
NO_RESPONSE_STATUS = 0

_RESPONSE_SCHEMA = pa.schema(
    {
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "payload": pa.string(),
    }
)


def fetch(requests: DataFrame, connections: int = MAX_CONNECTIONS) -> DataFrame:
    """Get each row's `url`, and add `http_status`, `fetched_at` and `payload`.

    The answers are stored before anything reads them, so no later step asks the server again.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, url in enumerate(batch["url"].to_pylist()):
                status, payload = get(url)
                values = [*batch.slice(at, 1).columns, [status], [utc_now()], [payload]]
                yield pa.record_batch(
                    values, schema=pa.schema([*batch.schema, *_RESPONSE_SCHEMA])
                )

    schema = StructType(
        [
            *requests.schema,
            *from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
        ]
    )
    return stash(requests.repartition(connections).mapInArrow(answer, schema))


def get(url: str) -> tuple[int, str | None]:
    """The status and body of one address. A busy, failing or silent server is asked again."""
    for pause in RETRY_PAUSES_SECONDS:
        status, body = _get_once(url)
        if (
            status not in (NO_RESPONSE_STATUS, HTTPStatus.TOO_MANY_REQUESTS)
            and status < 500
        ):
            return status, body
        time.sleep(pause)
    return _get_once(url)


def _get_once(url: str) -> tuple[int, str | None]:
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status or HTTPStatus.OK.value, response.read().decode(
                errors="replace"
            )
    except HTTPError as refusal:
        return refusal.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None
