"""HTTP calls to external services, made from the executors and returned as rows."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_CONFIGURED = "API_KEY_MISSING"

_RESPONSE_SCHEMA = pa.schema(
    {
        "ended_us": pa.int64(),
        "latency_ms": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
_RESPONSE_DDL = (
    "ended_us bigint, latency_ms int, http_status int, body string, error string"
)

Transport = Callable[[urllib.request.Request, float], tuple[int, bytes]]


def send(request: urllib.request.Request, timeout: float) -> tuple[int, bytes]:
    """Send a request and return its status and body. HTTP error statuses do not raise."""
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read()


@dataclass(frozen=True)
class Endpoint:
    """Connection settings for an external service.

    ``url`` may contain ``{column}`` placeholders, filled from each row, and ``{token}``. If
    ``token_header`` is set, the token is sent in that header. At most ``tasks * connections``
    requests run concurrently, regardless of cluster size. Responses are persisted after every
    ``chunk`` requests, so an interrupted job repeats at most that many.
    """

    url: str = field(repr=False)
    token: str = field(default="", repr=False)
    token_header: str | None = None
    tasks: int = 8
    connections: int = 8
    chunk: int = 2000
    transport: Transport = send

    @classmethod
    def from_settings(cls, spark: SparkSession, service: str) -> Endpoint | None:
        """Build an endpoint from ``spark.tidegate.SERVICE.*``. Return None if ``url`` is unset."""

        def get_setting(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(f"spark.tidegate.{service}.{name}", default)

        if not get_setting("url"):
            return None
        return cls(
            url=get_setting("url"),
            token=get_setting("token", ""),
            token_header=get_setting("tokenHeader"),
            tasks=int(get_setting("tasks", str(cls.tasks))),
            connections=int(get_setting("connections", str(cls.connections))),
            chunk=int(get_setting("chunk", str(cls.chunk))),
        )

    def call(self, row: dict, timeout: float) -> dict:
        """POST the row's JSON ``request_body``, or GET if absent. Report errors in the result."""
        params = {**row, "token": self.token}
        payload = params.pop("request_body", None)
        result, start_time = {}, time.monotonic()
        try:
            url = self.url.format_map(
                {k: quote(str(v), safe="") for k, v in params.items()}
            )
            headers = dict.fromkeys(("Accept", "Content-Type"), "application/json")
            request = urllib.request.Request(url, payload and payload.encode(), headers)
            if self.token_header:
                request.add_unredirected_header(self.token_header, self.token)
            result["http_status"], body = self.transport(request, timeout)
            result["body"] = body.decode(errors="replace")
        except (OSError, HTTPException, ValueError) as exc:
            # Record only the exception type: the message may contain the URL and leak the token.
            cause = getattr(exc, "reason", None)
            result["error"] = type(
                cause if isinstance(cause, OSError) else exc
            ).__name__
        result["latency_ms"] = int((time.monotonic() - start_time) * 1000)
        result["ended_us"] = time.time_ns() // 1000
        return result


def call_service(
    requests_df: DataFrame, endpoint: Endpoint | None, timeout: float
) -> DataFrame:
    """Send one request per row and replace ``request_body`` with the response columns.

    These are ``replied_at``, ``latency_ms``, ``http_status``, ``body`` and ``error``.
    Without an endpoint nothing is sent, and every row gets the error ``API_KEY_MISSING``. Every
    action or task retry resends the requests, so materialize the result before reusing it.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(endpoint.connections) as pool:
            for batch in batches:
                responses = pool.map(
                    lambda row: endpoint.call(row, timeout), batch.to_pylist()
                )
                response_batch = pa.RecordBatch.from_pylist(
                    list(responses), _RESPONSE_SCHEMA
                )
                names = batch.schema.names + _RESPONSE_SCHEMA.names
                yield pa.RecordBatch.from_arrays(
                    batch.columns + response_batch.columns, names
                )

    if endpoint is None:
        error_struct = (
            f"struct(unix_micros(now()), NULL, NULL, NULL, '{NOT_CONFIGURED}')"
        )
        responses_df = requests_df.selectExpr(
            "*", f"inline(array(CAST({error_struct} AS struct<{_RESPONSE_DDL}>)))"
        )
    else:
        input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in requests_df.dtypes)
        repartitioned_df = requests_df.repartition(endpoint.tasks)
        responses_df = repartitioned_df.mapInArrow(
            send_batches, f"{input_ddl}, {_RESPONSE_DDL}"
        )
    result_df = responses_df.selectExpr("*", "timestamp_micros(ended_us) AS replied_at")
    return result_df.drop("ended_us", "request_body")
