from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from starloom.llm.shards import assign_shards, jump_shard, write_shards


def test_one_more_shard_takes_rows_into_itself_only(spark):
    keys = spark.range(20000)
    for n in (1, 2, 15, 16, 17, 40):
        rows = keys.select(jump_shard(F.col("id"), n).alias("a"), jump_shard(F.col("id"), n + 1).alias("b")).collect()
        assert {r.b for r in rows if r.a != r.b} == {n}
        sizes = Counter(r.b for r in rows)
        assert set(sizes) == set(range(n + 1))
        assert max(abs(c * (n + 1) / 20000 - 1) for c in sizes.values()) < 0.25


def test_slots_have_no_gaps_and_rows_none_lost(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 4).collect()
    expected = sorted((str(r.doc_id), len((r.text or "").encode()) + 1, crc32((r.text or "").encode())) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in rows) == expected
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc_id == 3}) == 1
    assert assign_shards(no_docs, 4).count() == 0


def test_written_shards_keep_all_columns(spark, odd_docs, tmp_path):
    write_shards(odd_docs, 3, f"{tmp_path}/out")  # has a column named shard already
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.count() == odd_docs.count() and set(odd_docs.columns) < set(back.columns)
