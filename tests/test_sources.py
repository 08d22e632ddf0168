"""Declared schemas: a missing or mistyped source column is an error, never a silent NULL."""

import tempfile

import pytest

from starloom.schemas import FEED_SCHEMA
from starloom.sources.tables import SchemaMismatch, read_table
from tests.conftest import data


def test_feed_reads_under_its_declared_schema(spark):
    df = read_table(spark, data("sf0.001") + "/galaxy_feed.parquet", FEED_SCHEMA)
    assert df.schema == FEED_SCHEMA


def test_missing_and_mistyped_columns_fail(spark):
    src = spark.read.parquet(data("sf0.001") + "/galaxy_feed.parquet")
    missing = tempfile.mkdtemp(prefix="src-") + "/t"
    src.drop("characteristics").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column 'characteristics'"):
        read_table(spark, missing, FEED_SCHEMA)
    mistyped = tempfile.mkdtemp(prefix="src-") + "/t"
    src.withColumn("run_id", src["run_id"].cast("string")).write.parquet(mistyped)
    with pytest.raises(SchemaMismatch, match="run_id"):
        read_table(spark, mistyped, FEED_SCHEMA)


def test_a_single_incomplete_file_is_an_error(spark, tmp_path):
    import pytest

    from starloom.plans.galaxy import extract_galaxy_records, read_feed
    from starloom.sources.tables import SchemaMismatch
    from tests.conftest import data

    feed = read_feed(spark, data("sf0.001"))
    path = f"{tmp_path}/galaxy_feed.parquet"
    feed.repartition(3).write.parquet(path)
    assert extract_galaxy_records(spark, str(tmp_path)).count() == feed.count()
    feed.drop("name").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        extract_galaxy_records(spark, str(tmp_path))
