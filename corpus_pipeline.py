"""From raw documents to training sequences: filter, deduplicate, mask, pack.

Each stage takes all rows that the one before it kept, written as a table in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.packing import pack_corpus
from starloom.llm.pii import mask_personal_data
from starloom.llm.simhash_dedup import drop_near_duplicates
from starloom.llm.tables import read
from starloom.session import stored
from starloom.llm.toxicity import drop_toxic


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, by a classifier learnt from ``labels``."""
    return drop_toxic(docs, read(spark, folder, "labels", "doc_id", "toxic"))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def anonymous(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data masked, and ``n_chars`` of the masked text."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in as few training sequences as possible."""
    return pack_corpus(spark, docs)


STAGES = [("toxicity", clean), ("near-duplicates", distinct), ("personal data", anonymous), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``: one row for each piece of a document that stays, with its place.

    Null and empty texts are packed as their end mark alone, once for each group of equal texts.
    Further columns are ignored, and an empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
