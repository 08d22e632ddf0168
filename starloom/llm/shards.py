"""Consistent assignment of documents to shards, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import fresh, read
from starloom.session import stored

#: Jumps made for every key; a key rarely needs more than the logarithm of the shards.
FIRST_JUMPS = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key under jump consistent hashing.

    A key jumps from shard to shard, each time to the next shard that would take it if
    shards were appended one by one, and stays at the last one below ``shards``. The
    jumps depend on the key and the place jumped from only, so one more shard takes
    rows into itself and moves no other. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(float(1 << 31))
        onward = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / draw).alias("next"))
        return F.when(at["next"] < shards, onward).otherwise(at)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    early = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))), start, jump)
    if shards <= FIRST_JUMPS:
        return early["shard"].cast("int")
    late = F.aggregate(F.sequence(F.lit(FIRST_JUMPS + 1), F.lit(shards)), early, jump)
    return F.when(early["next"] >= shards, early["shard"]).otherwise(late["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard, its gapless slot there, and its
    shard if there were one more.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none), ``text_crc32`` the
    checksum of those bytes. Rows that repeat keep slots of their own. Only these few
    numbers are shuffled, never texts: slots count rows by the task that wrote them, and
    each task's first slot is the sum of the earlier tasks' rows in that shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            jump_shard(F.col("doc_id"), shards).alias("shard"),
            jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shards",
    ).withColumn("task", F.shiftright("row", 33))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row")) - 1
    return (
        rows.withColumn("place", place)
        .join(first, ["shard", "task"])
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write all rows and columns of ``docs`` to ``path``, one subfolder ``shard=<n>`` for each shard.

    The folders' key gets underscores added if ``docs`` has a column ``shard`` itself.
    """
    name = fresh(docs, "shard")
    docs.withColumn(name, jump_shard(F.col("doc_id"), shards)).write.partitionBy(name).parquet(path)


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` over 16 shards by document id."""
    return assign_shards(read(spark, folder, "documents", "doc_id", "text"), 16)
