"""Streams survive a restart and a replayed micro-batch adds nothing."""

import datetime as dt
import os
import shutil
import tempfile

from starloom.plans import galaxy as G
from starloom.schemas import FEED_SCHEMA, ROSTER_PAYLOADS_SCHEMA, WORD_VECTORS_SCHEMA
from starloom.streaming.jobs import (
    StreamSource,
    galaxy_load_batch,
    incremental_galaxy_load,
    roster_report_stream,
    vector_append_stream,
)
from starloom.streaming import jobs
from tests.conftest import data
from tests.helpers import spark_rows

T0 = dt.datetime(2026, 9, 1)


def feed_batch(spark, rows):
    return spark.createDataFrame(
        [(rid, 1, T0 + dt.timedelta(hours=h), name, d, d, "Dwarf", None) for rid, h, name, d in rows], FEED_SCHEMA
    )


def drop_file(df, folder, name):
    """Write ``df`` as one Parquet file that arrives in ``folder`` complete."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    part = [f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{staging}/out/{part}", os.path.join(folder, f"{name}.parquet"))


def test_incremental_load_restarts_without_loss_or_doubles(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src, ck = f"{work}/in", f"{work}/ck"
    table = G.galaxy_table(spark, f"{work}/table")
    table.create_if_absent()
    table.seed_from(spark.createDataFrame([("Stored", 1, 1, "Spiral", None)], table.schema))
    drop_file(feed_batch(spark, [(1, 0, "A", 10), (2, 1, "A", 20), (3, 0, "B", 600000), (4, 0, "Stored", 5)]), src, "f1")
    incremental_galaxy_load(spark, StreamSource(src, max_files_per_trigger=1), table, ck)
    first = {r["name"]: r["distance_from_milkyway"] for r in table.read().collect()}
    assert first == {"Stored": 1, "A": 10}
    # more files arrive; the restarted stream resumes from its checkpoint
    drop_file(feed_batch(spark, [(1, 0, "A", 10), (5, 5, "B", 30), (6, 6, "C", None)]), src, "f2")
    drop_file(feed_batch(spark, [(7, 7, "B", 40), (8, 8, "D", 3_000_000_000)]), src, "f3")
    incremental_galaxy_load(spark, StreamSource(src, max_files_per_trigger=1), table, ck)
    second = {r["name"]: r["distance_from_milkyway"] for r in table.read().collect()}
    assert second == {"Stored": 1, "A": 10, "B": 30}
    # replaying an already committed micro-batch inserts nothing
    galaxy_load_batch(table, 500000)(feed_batch(spark, [(9, 9, "E", 1)]).limit(0), 0)
    galaxy_load_batch(table, 500000)(feed_batch(spark, [(5, 5, "B", 30)]), 1)
    assert {r["name"]: r["distance_from_milkyway"] for r in table.read().collect()} == second


def test_roster_stream_appends_each_line_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"

    def payload(i, body):
        return (i, "http://roster.test/a", T0 + dt.timedelta(minutes=i), 200, body, None)

    drop_file(spark.createDataFrame([payload(1, '{"number": 1, "people": [{"craft": "K", "name": "N"}]}')], ROSTER_PAYLOADS_SCHEMA), src, "p1")
    roster_report_stream(spark, StreamSource(src), out, ck)
    drop_file(spark.createDataFrame([payload(2, "broken")], ROSTER_PAYLOADS_SCHEMA), src, "p2")
    lines = roster_report_stream(spark, StreamSource(src), out, ck)
    roster_report_stream(spark, StreamSource(src), out, ck)
    got = sorted((r["fetch_id"], r["line_no"]) for r in lines.collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]


def test_vector_stream_quarantines_invalid_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/in"
    good = [0.1] * 384
    rows = [(1, "a", good, T0), (2, "b", None, T0), (3, "c", good[:383], T0), (4, "d", good[:383] + [None], T0), (5, "a", good, T0)]
    drop_file(spark.createDataFrame(rows, WORD_VECTORS_SCHEMA), src, "v1")
    table = vector_append_stream(spark, StreamSource(src), f"{work}/t", f"{work}/q", f"{work}/ck")
    assert sorted(r["vec_id"] for r in table.collect()) == [1, 5]
    q = spark.read.parquet(f"{work}/q").select("vec_id", "reason").collect()
    assert sorted((r["vec_id"], r["reason"]) for r in q) == [(2, "null_vector"), (3, "wrong_length"), (4, "null_element")]
    again = vector_append_stream(spark, StreamSource(src), f"{work}/t", f"{work}/q", f"{work}/ck")
    assert again.count() == 2


def test_streams_read_tables_of_several_files(spark, tmp_path):
    folder = data("sf0.001")
    for name in ("word_vectors", "search_requests", "roster_payloads"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for run in (jobs.run_vector_append_stream, jobs.run_search_requests_stream, jobs.run_roster_report_stream):
        assert spark_rows(run(spark, str(tmp_path))) == spark_rows(run(spark, folder))


def test_streams_keep_rows_under_a_new_checkpoint(spark, tmp_path):
    vectors = spark.read.parquet(f"{data('sf0.001')}/word_vectors.parquet")
    sizes = []
    for i, part in enumerate((vectors.filter("vec_id % 2 = 0"), vectors.filter("vec_id % 2 = 1"), vectors)):
        part.write.parquet(f"{tmp_path}/in{i}/word_vectors.parquet")
        source = jobs.StreamSource(f"{tmp_path}/in{i}", table="word_vectors")
        stored = jobs.vector_append_stream(spark, source, f"{tmp_path}/table", f"{tmp_path}/bad", f"{tmp_path}/checkpoint{i}")
        sizes.append(stored.count())
    assert 0 < sizes[0] < sizes[1] == sizes[2] == jobs.run_vector_append_stream(spark, data("sf0.001")).count()
