"""Bloom filters of the keys that each load stored, so that later loads skip most of them.

A filter is a set of 64-bit words. A key's hash picks one word and a few of its bits, so a
load's filter is an aggregate over its keys and a test is a join on the word. Words without
a key aren't stored. Filters are kept in a table of their own, next to the keyed table, and
are written before the rows they stand for: a load that stops halfway leaves a filter that
promises too much, never too little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words for each key of a load, about, and bits that a key sets in its word.
WORDS_PER_KEY, BITS_PER_KEY = 0.5, 5


class KeyFilters:
    """The filters of a table whose rows carry ``load`` and have the columns ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], load: T.StructField):
        self.spark, self.path, self.key, self.load = spark, path, tuple(key), load.name
        self._schema = T.StructType([load]).add("n_words", "long").add("word", "long").add("bits", "long")

    def _hashed(self, n_words: Column) -> tuple[Column, Column]:
        """A key's word and its bits."""
        places, bits = F.xxhash64(F.lit("bits"), *self.key), F.lit(0).cast("bigint")
        for i in range(BITS_PER_KEY):
            place = F.shiftright(places, 6 * i).bitwiseAND(63).cast("int")
            bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
        return F.pmod(F.xxhash64(*self.key), n_words), bits

    def _read(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self._schema).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return None

    def add(self, rows: DataFrame) -> None:
        """Store the filters of new ``rows``, by their load. Call this before the rows are stored."""
        most = rows.groupBy(self.load).count().agg(F.max("count")).first()[0] or 0
        n_words = F.lit(1 << int(most * WORDS_PER_KEY).bit_length()).cast("bigint")
        word, bits = self._hashed(n_words)
        words = rows.groupBy(self.load, n_words.alias("n_words"), word.alias("word")).agg(F.bit_or(bits).alias("bits"))
        words.write.mode("append").parquet(self.path)

    def without(self, keys: DataFrame) -> list:
        """The loads that surely hold none of ``keys``; one value for each load."""
        filters = self._read()
        if filters is None:
            return []
        sizes = [r["n_words"] for r in filters.select("n_words").distinct().collect()]  # powers of two
        if not sizes:
            return []
        asked = keys.select(*self.key, F.explode(F.array(*[F.lit(s).cast("bigint") for s in sizes])).alias("n_words"))
        word, bits = self._hashed(F.col("n_words"))
        asked = asked.select("n_words", word.alias("word"), bits.alias("asked"))
        held = F.col("bits").bitwiseAND(F.col("asked")) == F.col("asked")
        maybe = filters.join(asked, ["n_words", "word"]).filter(held).select(self.load).distinct()
        rest = filters.select(self.load).distinct().join(maybe, self.load, "left_anti")
        return [r[0] for r in rest.collect()]

    def relevant(self, stored: DataFrame, keys: DataFrame) -> DataFrame:
        """``stored`` rows, partitioned by load, without the loads that hold none of ``keys``."""
        skipped = self.without(keys)
        return stored.filter(~F.col(self.load).isin(skipped)) if skipped else stored
