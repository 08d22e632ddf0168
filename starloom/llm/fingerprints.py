"""128-bit SimHash fingerprints of documents, and search for near ones.

Every pair of neighbouring words votes with its weight on each bit, for or against, by the
bits of its hash. Two fingerprints then differ in about as many bits as the angle between
the texts' weighted word pairs asks for. Near ones are found through tables that each have
another block of the fingerprint in front.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.bits import bit_votes, pack_bits
from starloom.session import ship_package, stored

BITS = 128
CACHE_WORDS = 300_000
#: Bits in which near fingerprints may differ, and fingerprints of one key that are compared in one piece.
RADIUS, PIECE = 3, 1_000


class WordHashes(dict):
    """The place of each word's hash and length in two growing lists; place 0 ends a text."""

    def __init__(self):
        super().__init__()
        self.hashes, self.sizes = np.zeros(1, np.uint64), np.zeros(1)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        place = self[word] = len(self)
        return place

    def places(self, words: list[str]) -> np.ndarray:
        if len(self) > CACHE_WORDS:
            self.__init__()
            self.clear()
        if not self:
            self[""] = 0
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(self) > len(self.hashes):  # doubles, so that words are moved seldom
            self.hashes = np.concatenate([self.hashes, np.zeros(len(self), np.uint64)])
            self.sizes = np.concatenate([self.sizes, np.zeros(len(self))])
        if self.new:
            at = slice(len(self) - len(self.new), len(self))
            self.hashes[at] = [xxh64_intdigest(w.encode("utf-8")) for w in self.new]
            self.sizes[at] = list(map(len, self.new))
            self.new = []
        return found


@functools.lru_cache(maxsize=1)
def _words() -> WordHashes:
    """One table of words for each Python worker."""
    return WordHashes()


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit integers."""
    x = (x ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def simhash(text: str | None) -> str:
    """The fingerprint of a text in 32 hexadecimal digits; all zero for a null or empty text.

    A word pair weighs as many letters as it has, times the square root of how often it
    occurs, so that neither function words nor repeated lines decide alone.
    """
    words = (text or "").lower().split()
    if not words:
        return "0" * (BITS // 4)
    table = _words()
    places = np.append(table.places(words), 0)
    pairs, first, counts = np.unique((places[:-1] << 32) | places[1:], return_index=True, return_counts=True)
    one, two = places[first], places[first + 1]
    weights = (table.sizes[one] + table.sizes[two]) * np.sqrt(counts)
    terms = table.hashes[one] * np.uint64(3) + _mixed(table.hashes[two], 1)
    votes = np.concatenate([bit_votes(_mixed(terms, seed), weights) for seed in (2, 3)])
    return f"{pack_bits(2 * votes > weights.sum()):032x}"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; equal texts have equal ones."""
    ship_package()

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t) for t in texts], dtype=object)

    return hashed(text)


def _quarter(value: Column, i: int) -> Column:
    """A 32-bit part of a hexadecimal fingerprint as an integer."""
    return F.conv(F.substring(value, 8 * i + 1, 8), 16, 10).cast("bigint")


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    parts = [F.bit_count(_quarter(a, i).bitwiseXOR(_quarter(b, i))) for i in range(4)]
    return parts[0] + parts[1] + parts[2] + parts[3]


def likeness(a: Column, b: Column) -> Column:
    """The cosine of the angle that two fingerprints' distance stands for; 0 from a right angle on."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(np.pi / BITS)))


def _block_masks(radius: int) -> list[tuple[int, int]]:
    """``radius + 1`` blocks of a fingerprint, each as the signed masks of its upper and lower half."""
    cuts = np.linspace(0, BITS, radius + 2).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    halves = [(m >> 64, m & (1 << 64) - 1) for m in masks]
    return [tuple(h - (1 << 64) if h >> 63 else h for h in pair) for pair in halves]


def _halves(value: Column) -> tuple[Column, Column]:
    """The upper and lower 64 bits of a hexadecimal fingerprint."""
    one, two, three, four = (_quarter(value, i) for i in range(4))
    return F.shiftleft(one, 32).bitwiseOR(two), F.shiftleft(three, 32).bitwiseOR(four)


def block_tables(prints: DataFrame, radius: int) -> DataFrame:
    """Each row of ``prints`` (high, low, ...) once for every table, with ``block`` and ``key``.

    Fingerprints are cut into ``radius + 1`` blocks, of which one always agrees if at most
    ``radius`` bits differ. Each table has another block in front and that block as its key.
    """
    keys = [
        F.struct(F.lit(i).alias("block"), F.xxhash64(F.col("high").bitwiseAND(a), F.col("low").bitwiseAND(b)).alias("key"))
        for i, (a, b) in enumerate(_block_masks(radius))
    ]
    return prints.select("*", F.inline(F.array(*keys)))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All (query, fp, bits) with ``fp`` of ``prints`` within ``radius`` bits of ``query`` of ``queries`` (fp).

    Rows of the block tables meet on their keys and are then compared in full. Equal
    fingerprints are looked up once, so copies don't multiply; nulls find nothing.
    """

    def tables(df: DataFrame, name: str) -> DataFrame:
        high, low = _halves(F.col("fp"))
        different = df.select("fp").distinct().filter("fp is not null").select(F.col("fp").alias(name), high.alias("high"), low.alias("low"))
        return block_tables(different, radius).drop("high", "low")

    met = tables(queries, "query").join(tables(prints, "fp"), ["block", "key"])
    near = met.select("query", "fp", distance(F.col("query"), F.col("fp")).alias("bits"))
    return near.filter(F.col("bits") <= radius).distinct()


#: Rows that are compared with one another: same table, key and pieces.
MEETING = ["block", "key", "one", "two"]


def _whole_meetings(frames) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of a sorted partition with the number of their meeting; none is split over two frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        values = frame[MEETING].to_numpy()
        number = np.concatenate([[0], (values[1:] != values[:-1]).any(1).cumsum()])
        whole = number != number[-1]
        rest = frame[~whole]
        yield frame[whole], number[whole]
    if rest is not None:
        yield rest, np.zeros(len(rest), int)


def _count_near(frames, radius: int) -> Iterator[pd.DataFrame]:
    """(high, low, near) of the fingerprints with company within ``radius`` bits in a meeting.

    All meetings of a frame are compared at once: every row with the next one, then with the
    one after that, and so on. Two fingerprints meet in each table whose block they share,
    and count in the first.
    """
    masks = np.array(_block_masks(radius)).view(np.uint64)
    for frame, number in _whole_meetings(frames):
        high, low = (frame[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        block, own, copies = (frame[c].to_numpy() for c in ("block", "own", "copies"))
        within = frame["one"].to_numpy() == frame["two"].to_numpy()
        near = np.zeros(len(frame), np.int64)
        a, step = np.arange(len(frame)), 1
        while len(a := a[a + step < len(frame)]) and len(a := a[number[a] == number[a + step]]):
            b = a + step
            upper, lower = high[a] ^ high[b], low[a] ^ low[b]
            close = (np.bitwise_count(upper) + np.bitwise_count(lower) <= radius) & (within[a] | (own[a] != own[b]))
            one, two, upper, lower = a[close], b[close], upper[close], lower[close]
            agree = (upper[:, None] & masks[:, 0] | lower[:, None] & masks[:, 1]) == 0
            first = agree.argmax(1) == block[one]
            one, two = one[first], two[first]
            near[one] += copies[two]
            near[two] += copies[one]
            step += 1
        yield frame[["high", "low"]].assign(near=near)[near > 0]


def near_counts(prints: DataFrame, radius: int = RADIUS, piece: int = PIECE) -> DataFrame:
    """(fp, near) for every different fingerprint of ``prints`` (fp): how many other rows are within ``radius`` bits.

    Equal fingerprints are compared once and counted as often as they occur; nulls are left
    out. What shares a key is compared inside one task, and only sums leave it, so a crowd
    gives no row for each pair. Crowds of over ``piece`` fingerprints are cut into pieces
    that meet two by two.
    """
    ship_package(prints.sparkSession)
    high, low = _halves(F.col("fp"))
    different = prints.filter("fp is not null").groupBy("fp").agg(F.count(F.lit(1)).alias("copies"))
    different = stored(different.select("fp", high.alias("high"), low.alias("low"), "copies"), "fingerprints")
    tables = block_tables(different.drop("fp"), radius)
    crowds = tables.groupBy("block", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    pieces = crowds.select("block", "key", F.ceil(F.col("n") / piece).cast("int").alias("pieces"))
    dealt = tables.join(pieces, ["block", "key"]).withColumn("own", F.pmod(F.xxhash64("high", "low"), "pieces").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    meetings = dealt.select("block", "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "high", "low", "copies")
    meetings = meetings.repartition(*MEETING).sortWithinPartitions(*MEETING)
    sums = meetings.mapInPandas(lambda frames: _count_near(frames, radius), "high bigint, low bigint, near bigint")
    near = sums.groupBy("high", "low").agg(F.sum("near").alias("near"))
    found = different.join(near, ["high", "low"], "left")
    return found.select("fp", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("near"))
