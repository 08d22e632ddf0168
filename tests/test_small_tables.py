"""Reports over a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from starloom import schemas
from starloom.plans import galaxy, roster, vectors

DAY = dt.datetime(2026, 9, 1)


def hours(n):
    return DAY + dt.timedelta(hours=n)


UNIT = [1.0] + [0.0] * 383
TABLES = {
    "galaxy_feed": (
        schemas.FEED_SCHEMA,
        [
            (1, 1, hours(1), "Alba", 100, 90, "Dwarf", None),
            (1, 1, hours(1), "Alba", 100, 90, "Dwarf", None),  # delivered again
            (2, 1, hours(2), "Alba", 300_000, 90, "Spiral", None),
            (3, 1, hours(3), None, 5, 5, None, None),
            (4, 1, hours(30), " alba", 700_000, None, None, None),
            (5, 2, hours(25), "Brena", 3_000_000_000, 1, None, None),
            (6, 2, hours(26), "Corda", 499_999, 1, None, "new"),
            (7, 2, hours(80), "Corda", 500_000, 1, None, "old"),
            (8, 2, hours(27), "Alba", 100, 90, "Dwarf", None),
        ],
    ),
    "galaxy_data": (schemas.GALAXY_SCHEMA, [("Corda", 500_000, 1, None, "old"), ("CORDA", None, None, None, None)]),
    "etl_runs": (
        schemas.RUNS_SCHEMA,
        [(1, DAY, 200_000.0, 10, 1), (2, hours(24), None, 10, 2), (3, hours(48), None, 10, 3)],
    ),
    "word_vectors": (schemas.WORD_VECTORS_SCHEMA, [(1, "sun", UNIT, DAY), (2, "moon", UNIT[1:], DAY), (3, "star", None, DAY)]),
    "search_requests": (
        schemas.SEARCH_REQUESTS_SCHEMA,
        [(1, DAY, "sun", None), (2, DAY, "Sun", []), (3, DAY, "moon", []), (4, DAY, None, []), (5, DAY, "", []), (6, DAY, "x" * 51, [])],
    ),
    "roster_payloads": (
        schemas.ROSTER_PAYLOADS_SCHEMA,
        [
            (1, "a", hours(1), 200, '{"number": 1, "people": [{"craft": "X", "name": "Y"}]}', None),
            (2, "a", hours(3), 200, '{"number": 4, "people": []}', None),
            (3, "a", hours(3), 200, '{"number": 0, "people": []}', None),
            (4, "b", hours(1), None, None, "timed out"),
            (5, "b", hours(0), 404, '{"number": 0, "people": []}', None),
            (6, "b", hours(0), 200, "[]", None),
            (7, "b", hours(0), 200, '{"number": "0", "people": []}', None),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


CASES = {
    galaxy.check_primary_key: [(1, "Alba", "duplicate", 2), (1, None, "null_key", 1), (2, "Corda", "duplicate", 2)],
    galaxy.quarantine_galaxy_records: [(3, 1, None, "null_name"), (5, 2, "Brena", "out_of_range")],
    galaxy.ignored_revisions: [(6, "Corda", 500_000, 499_999, ["distance_from_milkyway", "characteristics"])],
    galaxy.name_variant_report: [("alba", " alba", 1, False), ("alba", "Alba", 3, False), ("corda", "CORDA", 0, True), ("corda", "Corda", 2, True)],
    # Run 1 keeps one near row; run 2 keeps Alba and Corda, which are both stored by then.
    galaxy.load_audit_per_run: [(1, DAY, 4, 4, 1, 1, 0), (2, hours(24), 4, 4, 2, 0, 2), (3, hours(48), 0, 0, 0, 0, 0)],
    galaxy.threshold_sequence_load: [(1, 200_000.0, 1), (2, 500_000.0, 2), (3, 100_000.0, 2), (4, 1_000_000.0, 3)],
    galaxy.late_feed_records: [(1, DAY, 4, 1, 1), (2, hours(24), 4, 1, 2)],
    vectors.unanswerable_requests: [
        (2, "Sun", "not_stored"), (3, "moon", "not_stored"), (4, None, "invalid_query"), (5, "", "invalid_query"), (6, "x" * 51, "invalid_query"),
    ],
    roster.roster_fallback_audit: [
        ("a", "ok", 3), ("b", "http_status", 1), ("b", "malformed_body", 1), ("b", "missing_field", 1), ("b", "transport_error", 1),
    ],
    roster.roster_headcount_check: [(2, 4, 0, False), *((i, 12, 2, True) for i in (4, 5, 6, 7))],
}


@pytest.mark.parametrize("report", CASES, ids=lambda f: f.__name__)
def test_report(spark, folder, report):
    assert sorted(map(tuple, report(spark, folder).collect()), key=repr) == sorted(CASES[report], key=repr)


def test_latest_report_takes_the_last_fetch_even_if_it_failed(spark, folder):
    got = roster.roster_report_latest(spark, folder).orderBy("url", "line_no").collect()
    assert [(r.url, r.fetch_id, r.line_no, r.used_fallback) for r in got] == [("a", 3, 1, False), ("b", 4, 1, True), ("b", 4, 2, True), ("b", 4, 3, True)]
    assert got[0].message == "0 people are in space!"


def test_backfill_equals_the_runs_one_by_one(spark, folder, tmp_path):
    feed, runs = galaxy.read_feed(spark, folder), galaxy.read_runs(spark, folder)
    at_once = galaxy.galaxy_table(spark, str(tmp_path / "at-once"))
    one_by_one = galaxy.galaxy_table(spark, str(tmp_path / "one-by-one"))
    galaxy.backfill(at_once, feed, runs)
    for run_id in (1, 2, 3):
        galaxy.run_threshold_load(one_by_one, feed, runs, run_id)
    rows = sorted(map(tuple, at_once.read().collect()), key=repr)
    assert rows == sorted(map(tuple, one_by_one.read().collect()), key=repr)
    assert [r[:2] for r in rows] == [("Alba", 100), ("Corda", 499_999)]
