"""Exact-size seeded samples: exact size, independent of partitioning, equal to brute force."""

import hashlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.ordering import sample_exact_n, sample_exact_n_per_group, with_row_number
from pyspark.sql import functions as F


def brute(ids, n, seed):
    keyed = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    return keyed[:n]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sets(st.integers(-10**12, 10**12), max_size=60), st.integers(0, 80), st.integers(0, 10**9), st.integers(1, 7))
def test_sample_is_exact_and_partition_independent(spark, ids, n, seed, parts):
    df = spark.createDataFrame([(i,) for i in ids], "record_id bigint").repartition(parts)
    got = sample_exact_n(df, n, seed).orderBy("sample_rank").collect()
    assert [r["record_id"] for r in got] == brute(list(ids), n, seed)
    assert [r["sample_rank"] for r in got] == list(range(1, len(got) + 1))


def test_negative_size_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "record_id bigint")
    with pytest.raises(ValueError):
        sample_exact_n(df, -1, 42)


def test_per_group_sample_matches_brute_force(spark):
    rows = [(g, i, n, seed) for g, n, seed in ((1, 5, 11), (2, 50, 3), (3, 0, 9)) for i in range(g * 1000, g * 1000 + 40)]
    df = spark.createDataFrame(rows, "run_id bigint, record_id bigint, num_galaxies bigint, sample_seed bigint")
    got = sample_exact_n_per_group(df.repartition(3), "run_id", "num_galaxies", "sample_seed")
    by_run = {}
    for r in got.collect():
        by_run.setdefault(r["run_id"], []).append((r["sample_rank"], r["record_id"]))
    for g, n, seed in ((1, 5, 11), (2, 50, 3)):
        assert sorted(by_run[g]) == list(enumerate(brute(list(range(g * 1000, g * 1000 + 40)), n, seed), start=1))
    assert 3 not in by_run


def test_group_row_numbers_span_partitions(spark):
    from starloom.operators.ordering import with_group_row_number

    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 3000).alias("v"))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = with_group_row_number(df, ["g"], [F.col("v")], "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in range(3):
        rows = sorted((r["n"], r["v"]) for r in got if r["g"] == g)
        assert [n for n, _ in rows] == list(range(1, 1001))
        assert [v for _, v in rows] == sorted(v for _, v in rows)


def test_global_row_numbers_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    got = with_row_number(df, [F.col("v")], "n").collect()
    assert sorted((r["n"], r["v"]) for r in got) == [(i + 1, i) for i in range(1000)]
