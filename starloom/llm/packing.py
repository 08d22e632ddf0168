"""Packing documents into as few fixed-length training sequences as possible.

Pieces of documents are dealt over groups of bounded size, and each group packs its own
by best-fit decreasing. Dual-feasible functions give a lower bound on the sequences that
any packing needs, and a group that uses no more is certified. Other groups exchange the
documents of their unfilled sequences and pack those again, until the whole corpus meets
its bound or a round saves nothing. Certified groups give only their least filled sequence,
since what is left over in many groups may still fit together.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read, tokenizer_text
from starloom.session import ship_package, stored
from starloom.llm.word_tokens import word_tokens

TOKENIZER = "word_bpe_49k.json"
#: Pieces that one task packs at once.
GROUP_PIECES = 50_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _cut(batches, tokenizer_json: str, end_id: int, capacity: int):
    words = word_tokens(tokenizer_json)
    end = np.array([end_id], "<u4")
    for batch in batches:
        rows = [[], [], [], [], []]
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.concatenate([words.encode(text.as_py()).astype("<u4"), end])
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                for column, value in zip(rows, (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))):
                    column.append(value)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names=list(names))


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) as token pieces of at most ``capacity``.

    ``end_id`` follows every document; a null or empty text is that id alone. Only longer
    documents are cut, and only their last piece may be shorter than ``capacity``.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _cut(batches, tokenizer_json, end_id, capacity), PIECES
    )


def bin_bound(counts: np.ndarray) -> float:
    """A lower bound on the bins of size ``len(counts) - 1`` that hold ``counts[s]`` items of each size s.

    The largest sum over two families of dual-feasible functions: one counts items over
    ``capacity - k`` as whole bins and none below ``k``; the other rounds sizes down to
    multiples of ``1 / k`` of a bin, but keeps exact multiples of ``1 / (k + 1)``.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    best = counts @ sizes / capacity
    above = np.cumsum(counts[::-1])[::-1]  # items of at least each size
    volume = np.concatenate([[0], np.cumsum(counts * sizes)])
    for k in range(1, capacity // 2 + 1):
        whole = above[capacity - k + 1]
        best = max(best, whole + (volume[capacity - k + 1] - volume[k]) / capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        values = np.where(scaled % capacity == 0, sizes / capacity, scaled // capacity / k)
        best = max(best, counts @ values)
    return float(best)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item; every item goes, largest first, where it leaves least room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by what they still hold
    open_rooms, used = 0, 0  # bit r is set if room[r] has bins
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, target = capacity, used
            used += 1
        bins[item], offsets[item] = target, capacity - left
        left -= size
        if left:
            room[left].append(target)
            open_rooms |= 1 << left
    return bins, offsets


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    lengths = rows["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(bins, lengths)
    given = filled < capacity
    if len(filled) <= _whole(bin_bound(np.bincount(lengths, minlength=capacity + 1))):
        given &= np.arange(len(filled)) == filled.argmin()
    return rows.assign(bin=bins, offset=offsets, given=given[bins])


def _whole(bound: float) -> int:
    """The fewest whole bins that a bound allows."""
    return math.ceil(bound - 1e-6)


def _total_bound(pieces: DataFrame, capacity: int) -> int:
    """The lower bound for all pieces together, from their at most ``capacity`` distinct lengths."""
    counts = np.zeros(capacity + 1)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    return _whole(bin_bound(counts))


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence each lies in and its gapless offset there.

    ``pieces`` has the columns of :func:`token_pieces`; repeated rows are packed as often
    as they occur. An empty table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    columns = pieces.columns
    pieces = stored(pieces, "pieces")
    whole = pieces.filter(F.col("length") == capacity)
    done = whole.select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    unfilled = pieces.filter(F.col("length") < capacity)
    bound, fewest, settled, round_no = _total_bound(unfilled, capacity), None, 0, 0
    schema = f"{PIECES}, grp bigint, bin bigint, offset bigint, given boolean"
    while count := unfilled.count():
        groups = math.ceil(count / group_pieces)
        dealt = unfilled.select(*columns, (F.monotonically_increasing_id() % groups).alias("grp"))
        packed = stored(dealt.groupBy("grp").applyInPandas(lambda rows: _pack_group(rows, capacity), schema), "packed")
        packed = packed.withColumn("sequence_id", F.lit(round_no << 56) + F.shiftleft("grp", 24) + F.col("bin"))
        kept = ~F.col("given")
        first = F.col("offset") == 0
        n_kept, n_open = packed.agg(F.count_if(first & kept), F.count_if(first & ~kept)).first()
        if fewest is not None and settled + n_kept + n_open >= fewest:
            break  # the last exchange saved nothing, so what was before it stays
        fewest = settled + n_kept + n_open
        settled, round_no = settled + n_kept, round_no + 1
        done = done.unionByName(packed.filter(kept).select(*columns, "sequence_id", "offset"))
        unfilled = packed.filter(~kept)
        if fewest <= bound or groups == 1:
            break
    return done.unionByName(unfilled.select(*columns, "sequence_id", "offset")) if round_no else done


def pack_corpus(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """All of ``docs`` (doc_id, text) in sequences of at most 2048 tokens, each document ended by id 0."""
    return pack(token_pieces(docs, tokenizer_text(TOKENIZER, tokenizer_dir), end_id=0, capacity=2048), 2048)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` packed into training sequences."""
    return pack_corpus(spark, read(spark, folder, "documents", "doc_id", "text"))
