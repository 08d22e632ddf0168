"""URL fetching with a fake transport: no server is started. The URLs and bodies
are made up for the test."""

import json
import tempfile
import time

from pyspark.sql import functions as F

from starloom.plans.roster import report_lines
from starloom.sources.http import Politeness, Response, fetch_and_store, fetch_json


def fake_transport():
    def get(url):
        if url.endswith("/ok"):
            return Response(200, '{"number": 1, "people": [{"craft": "ISS", "name": "Ana"}]}', None)
        if url.endswith("/down"):
            return Response(503, "unavailable", "HTTP 503: Service Unavailable")
        return Response(None, None, "URLError: no route")

    return get


def test_fetch_store_then_report(spark):
    urls = spark.createDataFrame(
        [(1, "http://roster.test/ok"), (2, "http://roster.test/down"), (3, "http://nowhere.test/x")], "fetch_id bigint, url string"
    )
    stored = fetch_and_store(urls, tempfile.mkdtemp(prefix="fetch-") + "/r", fake_transport)
    got = {r["fetch_id"]: (r["status"], r["error"] is None) for r in stored.collect()}
    assert got == {1: (200, True), 2: (503, False), 3: (None, False)}
    lines = {(r["fetch_id"], r["line_no"]): r["message"] for r in report_lines(stored).collect()}
    assert lines[(1, 1)] == "Ana is in space flying on the ISS! Hello! :)"
    assert lines[(2, 3)] == lines[(3, 3)] == "12 people are in space!"


def test_failures_are_retried_after_growing_delays(spark):
    def build():
        asked = {}

        def get(url):
            asked.setdefault(url, []).append(time.monotonic())
            times = asked[url]
            if len(times) <= (2 if "flaky" in url else 9) and "gone" not in url:
                return Response(503, None, "HTTP 503") if len(times) % 2 else Response(None, None, "timed out")
            gaps = [b - a for a, b in zip(times, times[1:])]
            return Response(404 if "gone" in url else 200, json.dumps(gaps), None)

        return get

    urls = spark.createDataFrame([(1, "http://a.example/flaky"), (2, "http://a.example/gone"), (3, "http://b.example/down")], "fetch_id bigint, url string")
    found = {r.fetch_id: r for r in fetch_json(urls, build, how=Politeness(retries=2, delay=0.1)).collect()}
    assert [found[i].status for i in (1, 2, 3)] == [200, 404, 503]
    first, second = json.loads(found[1].body)
    assert first >= 0.1 and second >= 0.2 and json.loads(found[2].body) == []


def test_no_host_gets_more_requests_at_once_than_its_limit(spark):
    def build():
        def get(url):
            start = time.time()
            time.sleep(0.05)
            return Response(200, json.dumps([start, time.time()]), None)

        return get

    urls = spark.range(60).select(F.col("id").alias("fetch_id"), F.format_string("http://%s.example/%d", F.when(F.col("id") % 3 == 0, "a").otherwise("b"), "id").alias("url"))
    rows = fetch_json(urls.repartition(8), build, how=Politeness(per_host=2)).collect()
    for host in ("//a.", "//b."):
        spans = [json.loads(r.body) for r in rows if host in r.url]
        assert len(spans) == (20 if "a" in host else 40)
        assert max(sum(a <= start < b for a, b in spans) for start, _ in spans) <= 2
