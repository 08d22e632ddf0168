"""Histories, stays and unbroken runs, checked by hand and across slice borders."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starloom.operators.galaxy import version_history
from starloom.operators.periods import unbroken_runs, with_neighbour
from starloom.plans.roster import stays
from starloom.schemas import FEED_SCHEMA, ROSTER_PAYLOADS_SCHEMA


def at(hour):
    return dt.datetime(2026, 9, 1) + dt.timedelta(hours=hour)


def test_neighbours_cross_slice_borders(spark):
    rows = spark.range(1, 12).withColumnRenamed("id", "n")
    before = {r.n: r.b and r.b.n for r in with_neighbour(rows, "n", ["n"], "b", slice_rows=3).collect()}
    after = {r.n: r.b and r.b.n for r in with_neighbour(rows, "n", ["n"], "b", after=True, slice_rows=3).collect()}
    assert before == {n: n - 1 if n > 1 else None for n in range(1, 12)}
    assert after == {n: n + 1 if n < 11 else None for n in range(1, 12)}


def test_runs_match_a_plain_scan_at_any_slice_size(spark):
    rng = random.Random(5)
    held = {k: sorted(rng.sample(range(1, 60), 40)) for k in "ab"} | {"c": list(range(1, 60)), "d": [6]}
    expected = set()
    for k, places in held.items():
        start = places[0]
        for here, following in zip(places, [*places[1:], None]):
            if following != here + 1:
                expected.add((k, start, here, here - start + 1))
                start = following
    df = spark.createDataFrame([(k, n) for k, places in held.items() for n in places], "k string, n bigint")
    for size in (1, 2, 7, 1000):
        got = unbroken_runs(df, ["k"], "n", [], slice_rows=size)
        assert {(r.k, r.first.n, r.last.n, r.n_rows) for r in got.collect()} == expected


def test_versions_of_a_galaxy(spark):
    def record(i, hour, name, distance, kind="Spiral"):
        return (i, 1, at(hour), name, distance, None, kind, None)

    feed = [
        record(1, 0, "A", 10), record(2, 1, "A", 10), record(3, 2, "A", None), record(4, 3, "A", None),
        record(5, 4, "A", 10), record(5, 4, "A", 10), record(6, 2, "B", 10), record(7, 0, None, 10),
    ]
    got = version_history(spark.createDataFrame(feed, FEED_SCHEMA)).orderBy("name", "version").collect()
    assert [(r.name, r.version, r.distance_from_milkyway, r.valid_from, r.valid_to, r.n_records) for r in got] == [
        ("A", 1, 10, at(0), at(2), 2),
        ("A", 2, None, at(2), at(4), 2),
        ("A", 3, 10, at(4), None, 1),
        ("B", 1, 10, at(2), None, 1),
    ]
    assert version_history(spark.createDataFrame([], FEED_SCHEMA)).count() == 0


def test_stays_skip_unusable_payloads(spark):
    # Payloads made up for the test.
    def body(*names):
        people = ", ".join(f'{{"craft": "K", "name": {n}}}' for n in names)
        return f'{{"number": {len(names)}, "people": [{people}]}}'

    bodies = [body('"Ana"', '"Ana"', '"Bo"'), "broken", body('"Ana"', "7"), body('"Bo"'), body('"Ana"')]
    rows = [(i, "u", at(i), 200, b, None) for i, b in enumerate(bodies)] + [(9, "v", at(0), 500, bodies[0], "x")]
    got = stays(spark.createDataFrame(rows, ROSTER_PAYLOADS_SCHEMA)).drop("url", "first_seen", "last_seen")
    assert {tuple(r) for r in got.collect()} == {("Ana", 0, 2, 2), ("Bo", 0, 0, 1), ("Bo", 3, 3, 1), ("Ana", 4, 4, 1)}
