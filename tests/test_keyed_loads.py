"""Keyed loads: create-if-absent, align-by-name, insert-or-ignore, threshold runs."""

import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.galaxy import filter_below
from starloom.operators.keyed import UnknownColumn, align_by_name
from starloom.plans import galaxy as G
from starloom.schemas import GALAXY_SCHEMA

# Invented galaxies: name and distance from the Milky Way. The tests fill in other columns.
GALAXIES = [
    ("Aldra Dwarf", 20000), ("Bremis Cloud", 35000), ("Corvane Dwarf", 50000), ("Delmara I", 80000),
    ("Esker Cloud", 110000), ("Fenwick Dwarf", 190000), ("Galden II", 200000), ("Hestral Dwarf", 230000),
    ("Ildemar", 270000), ("Jorun Dwarf", 310000), ("Kestry III", 370000), ("Lomand Dwarf", 480000),
    ("Mirvane", 560000), ("Nostra Cloud", 680000), ("Ormeth Spiral", 790000), ("Pellan Dwarf", 900000),
    ("Quorin", 1200000), ("Rastel Spiral", 1700000), ("Selvane", 2100000), ("Tormund Spiral", 2600000),
]

FEED_COLS = "record_id bigint, run_id bigint, fetched_at timestamp_ntz, name string, distance_from_milkyway bigint, distance_from_solarsystem bigint, type_of_galaxy string, characteristics string"


def feed_rows(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 9, 1)
    rows = [
        (i, 1, t0 + dt.timedelta(minutes=i), name, d, d if name != "Corvane Dwarf" else 25000, "Dwarf", f"record {i}")
        for i, (name, d) in enumerate(GALAXIES)
    ]
    return spark.createDataFrame(rows, FEED_COLS)


def fresh_table(spark):
    return G.galaxy_table(spark, tempfile.mkdtemp(prefix="galaxy-table-") + "/t")


def test_thresholds_loaded_in_turn(spark):
    feed = feed_rows(spark)
    for thresholds, sizes in (
        ([200000], [6]),
        ([500000, 500000], [12, 12]),
        ([500000, 100000], [12, 12]),
        ([100000, 1000000], [4, 16]),
    ):
        table = fresh_table(spark)
        table.create_if_absent()
        got = []
        for i, t in enumerate(thresholds):
            G.load_feed_rows(table, filter_below(feed, t), f"load-{i}")
            got.append(table.read().count())
        assert got == sizes, thresholds


def test_report_lists_kept_rows_in_distance_order(spark):
    table = fresh_table(spark)
    table.create_if_absent()
    G.load_feed_rows(table, filter_below(feed_rows(spark), 500000), "load")
    report = G.report(table.read()).orderBy("row_no").collect()
    assert [r["name"] for r in report] == [n for n, d in GALAXIES if d < 500000]
    assert [r["row_no"] for r in report] == list(range(1, 13))


def test_create_if_absent_keeps_existing_rows(spark):
    table = fresh_table(spark)
    assert table.create_if_absent() is True
    assert table.read().count() == 0
    assert table.read().schema.fieldNames() == GALAXY_SCHEMA.fieldNames()
    G.load_feed_rows(table, feed_rows(spark), "load")
    assert table.create_if_absent() is False
    assert table.read().count() == 20


def test_rerun_of_a_load_is_a_no_op(spark):
    table = fresh_table(spark)
    table.create_if_absent()
    feed = feed_rows(spark)
    G.load_feed_rows(table, feed, "same")
    first = sorted(table.read().collect())
    G.load_feed_rows(table, feed, "same")
    G.load_feed_rows(table, feed, "another")
    assert sorted(table.read().collect()) == first


def test_stored_rows_win_over_revisions(spark):
    table = fresh_table(spark)
    table.create_if_absent()
    feed = feed_rows(spark)
    G.load_feed_rows(table, feed, "first")
    revised = feed.withColumn("distance_from_milkyway", F.col("distance_from_milkyway") + 1).withColumn(
        "record_id", F.col("record_id") + 100
    )
    G.load_feed_rows(table, revised, "second")
    stored = {r["name"]: r["distance_from_milkyway"] for r in table.read().collect()}
    assert stored == dict(GALAXIES)


def test_null_keys_and_overflow_are_quarantined(spark):
    import datetime as dt

    t = dt.datetime(2026, 9, 1)
    rows = [
        (1, 1, t, None, 10, 10, "Dwarf", "no name"),
        (2, 1, t, "Big", 3_000_000_000, 10, "Dwarf", "too far for int"),
        (3, 1, t, "Fine", 10, None, None, None),
    ]
    table = fresh_table(spark)
    table.create_if_absent()
    G.load_feed_rows(table, spark.createDataFrame(rows, FEED_COLS), "load")
    assert [r["name"] for r in table.read().collect()] == ["Fine"]
    reasons = {r["record_id"]: r["reason"] for r in table.read_quarantine(
        spark.createDataFrame([], "record_id bigint, run_id bigint, name string, reason string").schema).collect()}
    assert reasons == {1: "null_name", 2: "out_of_range"}


def test_first_arrival_of_a_name_wins(spark):
    import datetime as dt

    t = dt.datetime(2026, 9, 1)
    rows = [
        (5, 1, t + dt.timedelta(hours=1), "A", 1, 1, "late", None),
        (9, 1, t, "A", 2, 2, "second id", None),
        (7, 1, t, "A", 3, 3, "first id", None),
        (8, 1, t, "a", 4, 4, "other case", None),
    ]
    table = fresh_table(spark)
    table.create_if_absent()
    G.load_feed_rows(table, spark.createDataFrame(rows, FEED_COLS), "load")
    got = {r["name"]: r["type_of_galaxy"] for r in table.read().collect()}
    assert got == {"A": "first id", "a": "other case"}


def test_align_by_name(spark):
    src = spark.createDataFrame([("x", "n1", 5), ("y", "n2", 3_000_000_000)], "characteristics string, name string, distance_from_milkyway bigint")
    aligned, rejected = align_by_name(src, GALAXY_SCHEMA)
    assert aligned.schema == GALAXY_SCHEMA or [f.dataType for f in aligned.schema] == [f.dataType for f in GALAXY_SCHEMA]
    assert aligned.columns == GALAXY_SCHEMA.fieldNames()
    assert [tuple(r) for r in aligned.collect()] == [("n1", 5, None, None, "x")]
    assert [r["reason"] for r in rejected.collect()] == ["out_of_range"]
    with pytest.raises(UnknownColumn):
        align_by_name(src.withColumn("colour", F.lit("red")), GALAXY_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B", "C", "a", " A"]), st.integers(-5, 600000)),
        min_size=1,
        max_size=12,
    )
)
def test_loading_twice_equals_loading_once(spark, rows):
    import datetime as dt

    t = dt.datetime(2026, 9, 1)
    data = [(i, 1, t + dt.timedelta(seconds=i % 3), n, d, d, None, None) for i, (n, d) in enumerate(rows)]
    feed = spark.createDataFrame(data, FEED_COLS)
    once, twice = fresh_table(spark), fresh_table(spark)
    G.insert_feed(once, feed, "x")
    G.insert_feed(twice, feed, "x")
    G.insert_feed(twice, feed, "y")
    assert sorted(once.read().collect()) == sorted(twice.read().collect())
    assert once.read().count() == len({n for n, _ in rows})


def test_daily_run_writes_its_report_and_reruns_change_nothing(spark):
    import datetime as dt

    feed = feed_rows(spark)
    runs = spark.createDataFrame(
        [(1, dt.datetime(2026, 9, 1), None, 20, 42)],
        "run_id bigint, logical_date timestamp_ntz, closeness_threshold double, num_galaxies bigint, sample_seed bigint",
    )
    table = fresh_table(spark)
    report_path = tempfile.mkdtemp(prefix="report-") + "/r"
    first = G.run_threshold_load(table, feed, runs, report_path=report_path)
    names = sorted(r["name"] for r in first.table.collect())
    assert names == sorted(n for n, d in GALAXIES if d < 500000)
    again = G.run_threshold_load(table, feed, runs)
    assert sorted(r["name"] for r in again.table.collect()) == names
    printed = spark.read.parquet(report_path).orderBy("row_no").collect()
    assert [r["name"] for r in printed] == [n for n, d in GALAXIES if d < 500000]


def named(spark, *names, first_id=0):
    """Feed records of the given names, all near enough to load."""
    import datetime as dt

    at = dt.datetime(2026, 9, 1)
    return spark.createDataFrame([(first_id + i, 1, at, n, 1000, 1000, "Dwarf", f"record {first_id + i}") for i, n in enumerate(names)], FEED_COLS)


def names_in(table):
    return sorted(r.name for r in table.read().select("name").collect())


def test_a_load_keeps_what_the_same_load_stored_before(spark):
    table = fresh_table(spark)
    table.create_if_absent()
    G.insert_feed(table, named(spark, "A", "B"))
    G.insert_feed(table, named(spark, "B", "C", first_id=10))
    assert names_in(table) == ["A", "B", "C"]
    G.insert_feed(table, named(spark, "B", "C", first_id=10))
    assert names_in(table) == ["A", "B", "C"]
    assert table.read().filter("name = 'B'").first().characteristics == "record 1"


def test_runs_and_backfills_keep_rows_when_late_records_arrive(spark):
    runs = spark.createDataFrame([(1, 500000.0, 2, 7)], "run_id bigint, closeness_threshold double, num_galaxies bigint, sample_seed bigint")
    runs = runs.withColumn("logical_date", F.expr("timestamp_ntz'2026-09-01'"))
    early = named(spark, "A", "B")
    late = early.unionByName(named(spark, *(f"L{i}" for i in range(30)), first_id=100))
    table = fresh_table(spark)
    for feed in (early, late, late):
        G.backfill(table, feed, runs)
        assert {"A", "B"} <= set(names_in(table)) and len(names_in(table)) <= 4


def test_loads_without_the_new_keys_are_not_read(spark):
    table = fresh_table(spark)
    table.create_if_absent()
    names = F.concat(F.lit("g"), F.col("id"))
    rows = spark.range(20_000).select(names.alias("name"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in GALAXY_SCHEMA.fields[1:]])
    loads = rows.withColumn("load_id", F.concat(F.lit("load-"), F.floor(F.substring("name", 2, 9).cast("int") / 500)))
    table.append_loads(loads)
    asked = rows.filter(F.col("name").isin("g1", "g2", "g7777")).unionByName(rows.limit(30).withColumn("name", F.concat(F.lit("new"), "name")))
    skipped = table.key_filters.without(asked)
    assert not {"load-0", "load-15"} & set(skipped) and len(skipped) > 30  # of 40 loads
    read = table.stored_keys(asked)
    assert read.count() == 500 * (40 - len(skipped)) and "PartitionFilters: [" in read._jdf.queryExecution().toString()
    inserted = table.insert_or_ignore(asked.withColumn("at", F.lit(1)), "next", order=["at"])
    assert inserted.count() == 30 and table.read().count() == 20_030
    assert table.insert_or_ignore(asked.withColumn("at", F.lit(1)), "again", order=["at"]).count() == 0


def test_loads_stored_without_filters_are_always_read(spark):
    table = fresh_table(spark)
    row = [("Stored", 1, 1, "Spiral", None)]
    stored = spark.createDataFrame(row, GALAXY_SCHEMA).withColumn("load_id", F.lit("old"))
    stored.write.partitionBy("load_id").parquet(table.path)
    source = spark.createDataFrame(row + [("New", 2, 2, "Spiral", None)], GALAXY_SCHEMA).withColumn("at", F.lit(1))
    for load, inserted in (("a", ["New"]), ("b", [])):
        assert [r.name for r in table.insert_or_ignore(source, load, order=["at"]).collect()] == inserted
