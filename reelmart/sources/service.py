"""Send a DataFrame of requests to the chart service from the executors.

The caller supplies the transport, and only the transport holds the API key. Failures are returned
as rows with an error category. Exception messages are omitted because they could leak the key.
"""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from typing import Any, BinaryIO, NamedTuple
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.runtime import materialize
from reelmart.schemas import TIMESTAMP, INT, TEXT, struct

# Serialize this module's code with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each feed's path relative to the base URL, and a mapping of query parameters to request columns.
ENDPOINTS = {
    "daily": ("boxoffice/searchDailyBoxOfficeList.json", {"targetDt": "target_dt"}),
    "weekly": (
        "boxoffice/searchWeeklyBoxOfficeList.json",
        {"targetDt": "target_dt", "weekGb": "week_gb"},
    ),
    "detail": ("movie/searchMovieInfo.json", {"movieCd": "movie_cd"}),
}

_FETCH_RESULT_FIELDS = {
    "fetched_at": TIMESTAMP,
    "http_status": INT,
    "body": TEXT,
    "error": TEXT,
}
_FETCH_RESULT_ARROW_TYPES = (
    pa.timestamp("us", "UTC"),
    pa.int32(),
    pa.string(),
    pa.string(),
)
_RESPONSES_PER_BATCH = 256
_READ_CHUNK_BYTES = 1 << 16


class ServiceResponse(NamedTuple):
    """The HTTP status and body returned by the service."""

    status: int
    body: str | None


class FetchResult(NamedTuple):
    """The result of a request. On failure, ``error`` is timeout, http_error or transport_error."""

    fetched_at: int
    http_status: int | None = None
    body: str | None = None
    error: str | None = None

    def is_final(self) -> bool:
        """Return whether the request succeeded or failed with a non-retryable error."""
        status = self.http_status or HTTPStatus.GATEWAY_TIMEOUT
        return (
            status < HTTPStatus.INTERNAL_SERVER_ERROR
            and status != HTTPStatus.TOO_MANY_REQUESTS
        )


# Takes a request row and a timeout in seconds. Raises TimeoutError when the timeout expires.
Transport = Callable[[Mapping[str, Any], float], ServiceResponse]


def resource(feed: str) -> Column:
    """Build the request path and query string for a feed, without credentials."""
    path, parameters = ENDPOINTS[feed]
    pairs = [
        F.concat(F.lit(f"{name}="), F.url_encode(column))
        for name, column in parameters.items()
    ]
    return F.concat(F.lit(f"{path}?"), F.concat_ws("&", *pairs))


def chart_resource() -> Column:
    """Build the daily or weekly :func:`resource`, depending on the ``feed`` column."""
    return F.when(F.col("feed") == "weekly", resource("weekly")).otherwise(
        resource("daily")
    )


@dataclass(frozen=True)
class HttpTransport:
    """Fetches each request's ``resource`` from the service at ``base_url``."""

    base_url: str
    key: str = field(repr=False)
    open_url: Callable[..., Any] = field(default=urlopen, repr=False)

    def __call__(self, request: Mapping[str, Any], timeout: float) -> ServiceResponse:
        url = f"{self.base_url.rstrip('/')}/{request['resource']}&{urlencode({'key': self.key})}"
        deadline = time.monotonic() + timeout
        try:
            with self.open_url(url, timeout=timeout) as response:
                return ServiceResponse(
                    response.status, _read_with_deadline(deadline, response)
                )
        except HTTPError as exc:
            return ServiceResponse(exc.code, None)
        except URLError as exc:
            timed_out = isinstance(exc.reason, TimeoutError)
            raise (TimeoutError if timed_out else ConnectionError) from None


def _read_with_deadline(deadline: float, response: BinaryIO) -> str:
    """Read the full body by ``deadline``. A socket timeout does not limit the total read time."""
    chunks = []
    while chunk := response.read1(_READ_CHUNK_BYTES):
        if time.monotonic() > deadline:
            raise TimeoutError
        chunks.append(chunk)
    return b"".join(chunks).decode("utf-8", errors="replace")


@dataclass(frozen=True)
class RequestPolicy:
    """Timeout, retry and throttling settings for requests.

    Each request waits ``pause_seconds`` first. Timeouts, transport errors and HTTP 429 or 5xx
    responses are retried with exponential backoff, up to ``attempts`` tries in total.
    """

    timeout_seconds: float = 20.0
    attempts: int = 1
    pause_seconds: float = 0.0

    def send(self, transport: Transport, request: Mapping[str, Any]) -> FetchResult:
        """Send one request with retries. Transport exceptions are returned as error results."""
        for attempt in range(max(self.attempts, 1)):
            if self.pause_seconds:
                time.sleep(self.pause_seconds * 2**attempt)
            result = self._try_once(transport, request)
            if result.is_final():
                break
        return result

    def _try_once(
        self, transport: Transport, request: Mapping[str, Any]
    ) -> FetchResult:
        now = time.time_ns() // 1_000
        try:
            status, body = transport(request, self.timeout_seconds)
        except TimeoutError:
            return FetchResult(now, error="timeout")
        except Exception:
            return FetchResult(now, error="transport_error")
        if status >= HTTPStatus.BAD_REQUEST:
            return FetchResult(now, status, error="http_error")
        return FetchResult(now, status, body)


@dataclass(frozen=True)
class Fetcher:
    """Sends requests through ``transport`` in ``workers`` parallel tasks (default: one per core)."""

    transport: Transport
    policy: RequestPolicy = RequestPolicy()
    workers: int | None = None

    def fetch(self, requests_df: DataFrame, *key_columns: str) -> DataFrame:
        """Send each request and return its ``key_columns`` with the :class:`FetchResult` fields.

        ``key_columns`` must uniquely identify a request. Results are materialized in shared
        scratch space before they are returned, so later actions do not resend the requests.
        """
        key_fields = {
            column: requests_df.schema[column].dataType for column in key_columns
        }
        workers = (
            self.workers or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        send = partial(self.policy.send, self.transport)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                    results = map(
                        pa.array,
                        zip(*map(send, chunk.to_pylist())),
                        _FETCH_RESULT_ARROW_TYPES,
                    )
                    columns = [*chunk.select(key_columns).columns, *results]
                    yield pa.RecordBatch.from_arrays(
                        columns, names=[*key_columns, *_FETCH_RESULT_FIELDS]
                    )

        partitioned_df = requests_df.repartition(workers, *key_columns)
        return materialize(
            partitioned_df.mapInArrow(
                fetch_batches, struct(**key_fields, **_FETCH_RESULT_FIELDS)
            )
        )
