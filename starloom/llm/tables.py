"""Small helpers shared by the corpus operators: reading, storing and naming columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import ship_package


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_id_order(docs: DataFrame, descending: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) as range partitions that hold the ids in order.

    Rows with equal ids are ordered by their text and then by their place in the input,
    so that even an id with most of the rows is dealt over several partitions.
    """
    tied = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"), F.monotonically_increasing_id().alias("_row"))
    keys = [F.desc(c) if descending else F.asc(c) for c in ("doc_id", "_tie", "_row")]
    return tied.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read by the driver program so that executors need no copy of it.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON; see :func:`tokenizer_bytes`."""
    return tokenizer_bytes(name, folder).decode("utf-8")
