"""Fetching market snapshots from the HTTP API, distributed over executors.

Requests are spread over tasks by fetch batch (``repartition`` on the batch
key caps concurrency at the number of partitions); within a task the requests
of a batch run one after another, each retried on HTTP or parse errors before
the task gives up.  Fetching has side effects, so its output is landed once
(``fetch_and_land``) and read back rather than recomputed.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.functions.paths import bronze_object_key

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport takes one request record (url, params, headers, timeout and the
# request row's other fields) and returns (HTTP status, response text).
Transport = Callable[[Mapping], tuple[int, str]]

# Credential fields searched for the API key, first non-empty wins.
API_KEY_FIELDS = ("x_cg_demo_api_key", "api_key", "password")
DEFAULT_KEY_HEADER = "x-api-key"
DEFAULT_TIMEOUT_SECONDS = 30.0
DEFAULT_RETRIES = 3

_FETCHED = "run_id bigint, coin_id string, as_of_date date, body string, error string, fetched_at timestamp"


class FetchFailed(RuntimeError):
    """A request kept failing after all retries."""


def api_key(credentials: Mapping | None) -> str | None:
    """The first non-empty API key among the credential fields, or None."""
    if not credentials:
        return None
    for name in API_KEY_FIELDS:
        value = credentials.get(name)
        if value:
            return str(value)
    return None


def urllib_transport(request: Mapping) -> tuple[int, str]:
    """Plain HTTP GET with the standard library."""
    query = urllib.parse.urlencode(request.get("params") or {})
    url = request["url"] + ("?" + query if query else "")
    req = urllib.request.Request(url, headers=dict(request.get("headers") or {}))
    try:
        with urllib.request.urlopen(req, timeout=request.get("timeout", DEFAULT_TIMEOUT_SECONDS)) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _fetch_one(transport: Transport, request: dict, retries: int, backoff: float) -> str:
    last = None
    for attempt in range(retries + 1):
        try:
            status, text = transport(request)
            if 200 <= status < 300:
                json.loads(text)  # a body that is not JSON fails the request
                return text
            last = f"HTTP {status}"
        except (OSError, ValueError) as err:
            last = repr(err)
        if attempt < retries and backoff:
            time.sleep(backoff * (2**attempt))
    raise FetchFailed(f"{request['url']} {request.get('params')}: {last} after {retries} retries")


def fetch_snapshots(
    requests: DataFrame,
    transport: Transport = urllib_transport,
    credentials: Mapping | None = None,
    key_header: str = DEFAULT_KEY_HEADER,
    retries: int = DEFAULT_RETRIES,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    concurrency: int | None = None,
    backoff_seconds: float = 1.0,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Fetch one snapshot per request row.

    ``requests`` holds ``run_id, coin_id, as_of_date, url, date_param`` and
    ``batch_id``; other columns are passed to the transport in the request
    record.  Returns ``run_id, coin_id, as_of_date, object_key, body, error,
    fetched_at``.  A request still failing after its retries fails the job,
    or with ``raise_on_failure=False`` gives a row with a null body and the
    error.  The API key never appears in any column.
    """
    key = api_key(credentials)
    headers = {key_header: key} if key else {}
    extra = [c for c in requests.columns if c not in ("url", "date_param")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                request = {**{c: rec[c] for c in extra}, "url": rec["url"], "params": {"date": rec["date_param"]},
                           "headers": headers, "timeout": timeout}
                body, error = None, None
                try:
                    body = _fetch_one(transport, request, retries, backoff_seconds)
                except FetchFailed as err:
                    if raise_on_failure:
                        raise
                    error = str(err)
                out.append((rec["run_id"], rec["coin_id"], rec["as_of_date"], body, error,
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["run_id", "coin_id", "as_of_date", "body", "error", "fetched_at"])

    parts = concurrency or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.repartition(parts, "run_id", "batch_id")
    fetched = spread.mapInPandas(run, _FETCHED)
    return fetched.select(
        "run_id", "coin_id", "as_of_date", bronze_object_key("coin_id", "as_of_date").alias("object_key"),
        "body", "error", "fetched_at",
    )


def fetch_and_land(requests: DataFrame, bronze_root: str, fetch_log: str, **fetch_options) -> DataFrame:
    """Fetch every request and land each body under its object key.

    The fetch runs exactly once: its rows (without bodies' credentials) are
    written to ``fetch_log`` first, then the successful bodies are landed
    from that log.  Returns the log as read back: one row per request with
    ``object_key`` and ``error``.
    """
    from strataflow.sources.bronze import write_objects

    spark = requests.sparkSession
    fetch_snapshots(requests, **fetch_options).write.mode("overwrite").parquet(fetch_log)
    log = spark.read.parquet(fetch_log)
    # a key that several runs planned keeps its latest response
    ok = log.where(F.col("error").isNull()).groupBy("object_key").agg(F.max_by("body", "fetched_at").alias("body"))
    write_objects(ok, bronze_root)
    return log.select("run_id", "coin_id", "as_of_date", "object_key", "error", "fetched_at")
