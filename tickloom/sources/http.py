"""HTTP requests sent from the executors through a pluggable transport."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import materialize

OK = 200

_log = logging.getLogger(__name__)


class Request(NamedTuple):
    """A GET if there is no body, else a JSON POST. ``context`` holds the row's other columns."""

    url: str
    body: str | None
    context: Mapping[str, Any]


class Response(NamedTuple):
    """A response of any status. If none arrives, the transport raises or returns a null status."""

    status: int | None
    body: str | None = None
    fetched_at: datetime | None = None


Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over the network. Each task has its own copy, which reuses its connection."""

    timeout_seconds: float = 10

    @cached_property
    def session(self):
        """The lazily created HTTP session. The ``requests`` package is only required here."""
        import requests

        return requests.Session()

    def __call__(self, request: Request) -> Response:
        if request.body is None:
            response = self.session.get(request.url, timeout=self.timeout_seconds)
        else:
            response = self.session.post(
                request.url,
                data=request.body.encode(),
                headers={"Content-Type": "application/json"},
                timeout=self.timeout_seconds,
            )
        return Response(response.status_code, response.text, datetime.now(timezone.utc))


@dataclass(frozen=True)
class Endpoint:
    """A URL, its transport, and the maximum number of concurrent requests per task."""

    url: str
    transport: Transport = HttpTransport()
    requests_at_once: int = 1


# Accepts every record without sending it anywhere.
DRY_RUN = Endpoint("dry-run:", lambda request: Response(OK))


def fetch_quotes(
    symbols: DataFrame, feed: Endpoint, keep: Sequence[str] = (), lazy: bool = False
) -> DataFrame:
    """Request a quote for each row's symbol and return the responses with the ``keep`` columns.

    ``ok`` is true for status 200. If the transport raised, ``status``, ``body`` and
    ``fetched_at`` are null. The result is materialized, so rereading it sends no new requests.

    With ``lazy``, the caller must materialize the result and report failures. Every action on a
    lazy result resends the requests, so it must be evaluated only once.
    """
    request_df = symbols.withColumn(
        "url", F.concat(F.lit(f"{feed.url}?symbol="), "symbol")
    )
    request_df = request_df.repartition(
        symbols.sparkSession.sparkContext.defaultParallelism
    )
    response_df = _send_requests(request_df, feed, keep=(*keep, "symbol", "url"))
    response_df = response_df.withColumn("ok", F.col("status").eqNullSafe(OK))
    if not lazy:
        response_df = materialize(response_df)
        log_failures(feed, response_df.where(~F.col("ok")).count())
    return response_df


def log_failures(feed: Endpoint, failure_count: int) -> None:
    """Log a warning if any requests were rejected or received no response."""
    if failure_count:
        _log.warning("%d requests to %s failed", failure_count, feed.url)


def post_records(
    payloads: DataFrame, store: Endpoint, by: Sequence[str] = ()
) -> DataFrame:
    """Post each row's ``body`` once and return response counts, grouped by the ``by`` columns.

    Failures are not retried and do not block other records. Spark task retries resend requests, so
    the receiver must tolerate duplicates. The counts are materialized; rereading posts nothing.
    """
    return materialize(_post_and_count_responses(payloads, store, by))


def post_all(payloads: DataFrame, store: Endpoint) -> dict[str, int]:
    """Post each row as ``post_records`` does, and return the total response counts."""
    return _post_and_count_responses(payloads, store, ()).collect()[0].asDict()


def _post_and_count_responses(
    payloads: DataFrame, store: Endpoint, by: Sequence[str]
) -> DataFrame:
    return (
        _send_requests(payloads, store, keep=by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("attempted"),
            F.count_if(F.col("status") == OK).alias("delivered"),
            F.count_if(F.col("status") != OK).alias("refused"),
            F.count_if(F.col("status").isNull()).alias("raised"),
        )
    )


def _send_requests(df: DataFrame, endpoint: Endpoint, keep: Sequence[str]) -> DataFrame:
    """Send one request per row, using the ``url`` and ``body`` columns if present."""
    response_type = pa.struct(
        {
            "status": pa.int32(),
            "body": pa.string(),
            "fetched_at": pa.timestamp("us", "UTC"),
        }
    )

    def send_request(row: dict[str, Any]) -> Response:
        request = Request(row.pop("url", endpoint.url), row.pop("body", None), row)
        try:
            return endpoint.transport(request)
        except Exception as error:
            _log.info("no answer from %s: %r", request.url, error)
            return Response(None)

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(endpoint.requests_at_once) as pool:
            map_fn = map if endpoint.requests_at_once == 1 else pool.map
            for batch in batches:
                responses = pa.array(
                    map_fn(send_request, batch.to_pylist()), response_type
                )
                columns = [batch[name] for name in keep] + responses.flatten()
                yield pa.record_batch(columns, names=[*keep, *Response._fields])

    response_schema = StructType.fromDDL(
        "status int, body string, fetched_at timestamp"
    )
    return df.mapInArrow(
        send_batches,
        StructType([*(df.schema[name] for name in keep), *response_schema]),
    )
