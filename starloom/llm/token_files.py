"""Token ids of a corpus as flat binary files that are read through memory maps.

A folder of token files holds, for each part of the corpus in ascending document order,

* ``<part>.ids``: the token ids of all its documents in a row, as little-endian unsigned
  integers of 16 bits (of 32 bits for vocabularies over 65,536), and
* ``<part>.offsets``: for each document two little-endian signed 64-bit integers, its id
  and where its tokens end in the part,

and the table ``parts`` that names the files that count. A part's first position in the
whole corpus is the sum of all earlier parts' lengths, so parts are written in any order.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import in_id_order, read, tokenizer_text
from starloom.llm.word_tokens import word_tokens
from starloom.session import new_workspace

TOKENIZER = "word_bpe_49k.json"
#: How a null document id is stored.
NO_ID = -(1 << 63)


def _write_part(batches, folder: str, tokenizer_json: str, end_id: int):
    from pyarrow.fs import FileSystem

    words = word_tokens(tokenizer_json)
    end = np.array([end_id], words.dtype).tobytes()
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    part = TaskContext.get().partitionId()
    # A task that runs again writes files of its own; only those it reports are read.
    name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
    entries, length = [], 0
    with store.open_output_stream(f"{root}/{name}.ids") as out:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py())
                out.write(ids.tobytes() + end)
                length += len(ids) + 1
                entries += (NO_ID if doc_id is None else doc_id, length)
    with store.open_output_stream(f"{root}/{name}.offsets") as out:
        out.write(np.array(entries, "<i8").tobytes())
    if entries:
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "name": [name], "n_tokens": [length], "id_bytes": [words.dtype.itemsize]},
            schema=pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32())]),
        )


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write token files to ``folder``.

    Each document's ids are followed by ``end_id``; a null or empty text is that id alone.
    Null ids come first, and rows with equal ids stand next to each other. The folder must
    be shared storage that Arrow's file systems can open (a mounted path, HDFS or an object
    store).
    """
    parts = in_id_order(docs).mapInArrow(
        lambda batches: _write_part(batches, folder, tokenizer_json, end_id),
        "part int, name string, n_tokens bigint, id_bytes int",
    )
    parts.write.parquet(f"{folder}/parts")


def _mapped(store, path: str, dtype: str) -> np.ndarray:
    """A file's integers, memory-mapped where its storage allows that."""
    from pyarrow.fs import LocalFileSystem

    if isinstance(store, LocalFileSystem):
        source = pa.memory_map(path)
    else:
        source = store.open_input_file(path)
    return np.frombuffer(source.read_buffer(), dtype)


def _read_parts(batches, folder: str):
    from pyarrow.fs import FileSystem

    store, root = FileSystem.from_uri(folder)
    for part in (row for batch in batches for row in batch.to_pylist()):
        ids = _mapped(store, f"{root}/{part['name']}.ids", f"<u{part['id_bytes']}")
        entries = _mapped(store, f"{root}/{part['name']}.offsets", "<i8").reshape(-1, 2)
        ends = entries[:, 1]
        starts = np.concatenate([[0], ends[:-1]])
        for at in range(0, len(ends), 10_000):
            cut = slice(at, at + 10_000)
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts[cut], ends[cut])]
            doc_ids = entries[cut, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(starts[cut] + part["base"]), pa.array(ends[cut] - starts[cut]), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each stored document: its place in the corpus, its length and a checksum of its ids."""
    parts = spark.read.parquet(f"{folder}/parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    parts = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return parts.repartition("part").mapInArrow(
        lambda batches: _read_parts(batches, folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def corpus_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all of ``documents`` as token files, each text ended by id 1, and describe what was stored."""
    out = new_workspace(spark, "token-files")
    docs = read(spark, folder, "documents", "doc_id", "text")
    write_token_files(docs, out, tokenizer_text(TOKENIZER, tokenizer_dir), end_id=1)
    return read_token_files(spark, out)
