"""Fetch JSON documents for a table of URLs.

Each partition builds one HTTP client and issues GET requests only (Spark may run
a task twice, so nothing with side effects is sent), with a timeout. A host's URLs are
dealt over a few partitions, which bounds the requests it gets at once. Failures that may
pass are retried after growing delays. The responses are written to a table before
anything else reads them, so later branches of a plan never repeat the requests.
An HTTP error status is kept as a failed response, not raised, and a transport
failure gives a NULL status with the error text.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schemas import ROSTER_PAYLOADS_SCHEMA
from starloom.session import ship_package

DEFAULT_TIMEOUT = 10.0
#: Statuses that a later request may not get: timeouts, too many requests and server errors.
PASSING = frozenset([408, 425, 429, 500, 502, 503, 504])


@dataclass
class Response:
    status: int | None
    body: str | None
    error: str | None


Transport = Callable[[str], Response]
TransportFactory = Callable[[], Transport]


def urllib_transport(timeout: float = DEFAULT_TIMEOUT) -> TransportFactory:
    """A factory for a plain GET client from the standard library."""

    def build() -> Transport:
        def get(url: str) -> Response:
            request = urllib.request.Request(url, method="GET", headers={"Accept": "application/json"})
            try:
                with urllib.request.urlopen(request, timeout=timeout) as resp:
                    return Response(resp.status, resp.read().decode("utf-8", errors="replace"), None)
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", errors="replace") if err.fp else None
                return Response(err.code, body, f"HTTP {err.code}: {err.reason}")
            except (urllib.error.URLError, TimeoutError, OSError, ValueError) as err:
                return Response(None, None, f"{type(err).__name__}: {err}")

        return get

    return build


@dataclass(frozen=True)
class Politeness:
    """How a host is treated: retries of a URL, seconds before the first (then doubled), and requests at once."""

    retries: int = 2
    delay: float = 0.5
    per_host: int = 4


def _with_retries(get: Transport, url: str, how: Politeness) -> tuple[dt.datetime, Response]:
    """The last response for ``url``, and when it was asked for."""
    for attempt in range(how.retries + 1):
        if attempt:
            time.sleep(how.delay * 2 ** (attempt - 1))
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        response = get(url)
        if response.status is not None and response.status not in PASSING:
            break
    return started, response


def fetch_json(
    urls: DataFrame, transport: TransportFactory | None = None, url_col: str = "url", how: Politeness = Politeness()
) -> DataFrame:
    """One response row per input row: ``fetch_id, url, fetched_at, status, body, error``.

    ``urls`` holds ``fetch_id`` and the URL column. The transport factory runs once
    per partition on the executors; tests pass a fake one.
    """
    ship_package(urls.sparkSession)
    factory = transport or urllib_transport()
    host = F.lower(F.regexp_extract(F.col(url_col), "^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1))
    # All URLs of a host with the same number go to one task, which asks for one after another.
    dealt = urls.select("fetch_id", url_col).repartition(host, F.pmod(F.xxhash64("fetch_id"), F.lit(how.per_host)))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = factory()
        for batch in batches:
            rows = []
            for fetch_id, url in zip(batch["fetch_id"], batch[url_col]):
                if url is None:
                    started, resp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), Response(None, None, "no url")
                else:
                    started, resp = _with_retries(get, url, how)
                rows.append((fetch_id, url, started, resp.status, resp.body, resp.error))
            out = pd.DataFrame(rows, columns=ROSTER_PAYLOADS_SCHEMA.fieldNames())
            out["status"] = out["status"].astype("Int32")
            yield out

    return dealt.mapInPandas(fetch, ROSTER_PAYLOADS_SCHEMA)


def fetch_and_store(urls: DataFrame, path: str, transport: TransportFactory | None = None) -> DataFrame:
    """Fetch once, write the responses to ``path`` and read them back."""
    fetch_json(urls, transport).write.mode("overwrite").parquet(path)
    return urls.sparkSession.read.schema(ROSTER_PAYLOADS_SCHEMA).parquet(path)
