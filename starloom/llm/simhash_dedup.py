"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints link if they differ in at most ``max_bits`` bits. Every fingerprint is
embedded as the bit counts of its sixteen 4-bit segments; the Manhattan distance of two
such points never exceeds the bit distance. Points are joined on a grid: each takes the
cells that lie within half the distance, so linked fingerprints always share one. What
has company in a cell is then verified exactly: two fingerprints are within ``max_bits``
just when some 64-bit value lies within half of that from both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.bits import bit_votes, pack_bits
from starloom.operators.components import connected_components
from starloom.llm.tables import fresh, read
from starloom.session import ship_package, stored

#: Words of a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; zero without any word.

    Only A to Z are lower-cased, and only ASCII white space parts words. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    hashes = [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())]
    value = pack_bits(2 * bit_votes(np.array(hashes, np.uint64)) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _segment_counts(value: Column) -> Column:
    """The bit counts of the sixteen 4-bit segments, each in its own segment."""

    def half(x: Column) -> Column:
        pairs = x.bitwiseAND(0x55555555) + F.shiftright(x, 1).bitwiseAND(0x55555555)
        return pairs.bitwiseAND(0x33333333) + F.shiftright(pairs, 2).bitwiseAND(0x33333333)

    low, high = value.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(value, 32)
    return F.shiftleft(half(high), 32).bitwiseOR(half(low))


def _near_masks(bits: int) -> Column:
    """All 64-bit values with at most ``bits`` bits set, as an array."""
    chosen = [sum(1 << b for b in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in chosen))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all values of ``prints`` (fp) at most ``max_bits`` apart.

    ``max_bits`` is even. Rather than every pair of a crowd, each crowd around a value is
    linked to its smallest member, which joins the same fingerprints together. ``prints``
    holds each value once.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = _near_masks(max_bits // 2)
    around = F.transform(masks, lambda m: F.col("fp").bitwiseXOR(m))
    cells = prints.select("fp", F.explode(F.array_distinct(F.transform(around, _segment_counts))).alias("cell"))
    order = Window.partitionBy("cell").orderBy("fp")
    company = F.lag("fp").over(order).isNotNull() | F.lead("fp").over(order).isNotNull()
    crowded = cells.withColumn("company", company).filter("company")
    middles = F.filter(around, lambda m: _segment_counts(m) == F.col("cell"))
    # At most 65 values lie within one bit of another, so these groups stay small.
    near = crowded.select("fp", F.explode(middles).alias("middle")).groupBy("middle").agg(F.collect_set("fp").alias("fps"))
    near = near.filter(F.size("fps") > 1).select(F.explode("fps").alias("a"), F.array_min("fps").alias("b"))
    return near.filter("a != b").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_hash, fp, grp, component_id) for every row; ``grp`` names the group itself."""
    rows = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fp")),
        "simhash",
    )
    firsts = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = connected_components(linked_fingerprints(firsts.select("fp"), max_bits))
    prints = firsts.join(links, firsts.fp == links.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("grp")
    )
    least = prints.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    return rows.join(prints.join(least, "grp").select("fp", "grp", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links lead to, the document itself included.
    Null and empty texts have fingerprint zero and link like any other. Null ids count as
    largest: a component id is null only if all its ids are.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    The row with the group's smallest id stays (of texts with that id, the one with the
    smallest hash; of repeated rows, any one).
    """
    key = fresh(docs, "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.struct("doc_id", "text_hash").alias("id"))
    kept = _grouped(docs, shingle_words, max_bits).groupBy("grp").agg(F.min(order).alias("first"))
    kept = kept.select(F.col("first.id").alias(key))
    tagged = docs.withColumn(key, F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")))
    return tagged.dropDuplicates([key]).join(kept, key, "left_semi").select(*docs.columns)


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the group of near-duplicates it belongs to."""
    near = near_duplicates(read(spark, folder, "documents", "doc_id", "text"))
    return near.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
