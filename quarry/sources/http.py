"""HTTP fetching as a Spark job: one GET per input row, executed inside tasks.

Each task opens one client and works through its rows; the request parameters come from the
row, so the set of requests is as distributed as the input. Retries are bounded, and a request
that still fails is recorded as a row (status NULL for no response, with the error text), never
dropped. Because actions recompute lineage, the result should be staged (``stage``) right after
fetching, so later steps read the stored responses instead of sending the requests again. The
number of partitions bounds the number of concurrent clients (the API's rate limit).
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# transport(url, headers, params, timeout) -> (status, body); raising means "no response".
Transport = Callable[[str, Mapping[str, str], Mapping[str, str], float], tuple[int, str]]

RETRY_STATUSES = (429, 500, 502, 503, 504)

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
]


def urllib_transport(url: str, headers: Mapping[str, str], params: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Plain GET with the standard library; HTTP errors return their status and body."""
    query = urllib.parse.urlencode(dict(params))
    req = urllib.request.Request(f"{url}?{query}" if query else url, headers=dict(headers), method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetch_partition(url: str, headers: Mapping[str, str], transport: Transport, retries: int, backoff: float,
                     timeout: float, params_col: str):
    def run(batches):
        for pdf in batches:
            statuses, bodies, attempts, times, errors = [], [], [], [], []
            for params in pdf[params_col]:
                params = dict(params or {})
                status, body, error, n = None, None, None, 0
                sent = dt.datetime.now(dt.timezone.utc)
                while n < retries:
                    n += 1
                    sent = dt.datetime.now(dt.timezone.utc)
                    try:
                        status, body = transport(url, headers, params, timeout)
                        error = None
                    except Exception as exc:  # no response: record it and retry within the bound
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if status is not None and status not in RETRY_STATUSES:
                        break
                    if n < retries:
                        time.sleep(backoff * (2 ** (n - 1)))
                statuses.append(status)
                bodies.append(body)
                attempts.append(n)
                times.append(sent)
                errors.append(error)
            out = pdf.copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["attempts"] = pd.array(attempts, dtype="Int32")
            out["requested_at"] = pd.to_datetime(times, utc=True)
            out["error"] = errors
            yield out
    return run


def http_fetch(
    df: DataFrame,
    url: str,
    params: Column,
    headers: Mapping[str, str] | None = None,
    transport: Transport | None = None,
    retries: int = 3,
    backoff: float = 0.5,
    timeout: float = 30.0,
    partitions: int | None = None,
    near: Sequence[str] = (),
) -> DataFrame:
    """Add ``status, body, attempts, requested_at, error`` to every row by sending one GET.

    ``params`` is a ``map<string,string>`` column built from the row (e.g. a tile's corners).
    ``partitions`` caps concurrency: at most that many clients run at once (default: one for each task
    the cluster can run). Each client sends its requests in the order of the columns in ``near``, and
    those that lie close together there go through the same client, so that a source can answer them
    from what it has just read.
    """
    # An explicit number: adaptive execution would put such small rows, and all requests, into one task.
    clients = partitions or df.sparkSession.sparkContext.defaultParallelism
    src = df.repartitionByRange(clients, *near).sortWithinPartitions(*near) if near else df.repartition(clients)
    src = src.withColumn("__params", params)
    schema = T.StructType(src.schema.fields + RESPONSE_FIELDS)
    fn = _fetch_partition(url, dict(headers or {}), transport or urllib_transport, retries, backoff, timeout, "__params")
    return src.mapInPandas(fn, schema).drop("__params")


def decimal_text(c: Column, scale: int = 24) -> Column:
    """A coordinate as plain decimal text (never scientific notation) for request parameters."""
    text = c.cast(f"decimal(38,{scale})").cast("string")
    return F.when(F.instr(text, ".") > 0, F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def box_params(top_lat: Column, top_long: Column, bottom_lat: Column, bottom_long: Column) -> Column:
    """Bounding-box request parameters: topLeft[lat], topLeft[long], bottomRight[lat], bottomRight[long]."""
    return F.create_map(
        F.lit("topLeft[lat]"), decimal_text(top_lat),
        F.lit("topLeft[long]"), decimal_text(top_long),
        F.lit("bottomRight[lat]"), decimal_text(bottom_lat),
        F.lit("bottomRight[long]"), decimal_text(bottom_long),
    )
