"""Streaming versions of the galaxy load, the roster report, search and vector loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.vectors import is_valid_vector, vector_fault
from starloom.operators import galaxy as G
from starloom.operators.key_filters import KeyFilters
from starloom.operators.keyed import KeyedTable
from starloom.plans.roster import report_lines
from starloom.plans.vectors import batch_search, read_vectors, valid_rows
from starloom.session import new_workspace
from starloom.schemas import (
    EMBEDDING_DIM,
    FEED_SCHEMA,
    REPORT_LINES_SCHEMA,
    ROSTER_PAYLOADS_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
    VECTOR_TABLE_SCHEMA,
    WORD_VECTORS_SCHEMA,
)

BATCH_COL = "batch_id"


@dataclass
class StreamSource:
    """Arriving Parquet files: those of a folder, or of one table in it.

    ``glob`` narrows the files by name. ``table`` names a dataset ``<folder>/<table>.parquet``,
    which may be a single file or a folder of part files.
    """

    folder: str
    glob: str | None = None
    table: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.table:  # a pattern, since a stream can't be given the path of a single file
            return reader.parquet(f"{self.folder.rstrip('/')}/{self.table}.parque[t]")
        return reader.parquet(self.folder)


def _run(writer, name: str) -> None:
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_batch(df: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Append the rows of a micro-batch whose ``key`` isn't stored yet.

    A replayed batch therefore adds nothing, and a stream that starts anew under another
    checkpoint keeps what earlier ones stored. Keys are read only from batches whose filter
    may hold one of the new ones.
    """
    spark, batch = df.sparkSession, T.StructField(BATCH_COL, T.LongType())
    filters = KeyFilters(spark, f"{path}_key_filters", [key], batch)
    df = df.checkpoint(eager=True)
    stored = filters.relevant(read_batches(spark, path, T.StructType([df.schema[key], batch])), df)
    fresh = df.join(stored.select(key).distinct(), key, "left_anti").select(*df.columns)
    fresh = fresh.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint")).checkpoint(eager=True)
    filters.add(fresh)
    fresh.write.mode("append").partitionBy(BATCH_COL).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every written micro-batch; empty when no batch produced a row yet."""
    stored = T.StructType([*[f for f in schema if f.name != BATCH_COL], T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(stored).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- galaxy keyed load


def galaxy_load_batch(table: KeyedTable, threshold: float):
    """The ``foreachBatch`` body of the incremental galaxy load.

    The stored table is the only key state: each micro-batch inserts, as load
    ``batch-<id>``, the first qualifying row (by fetched_at, record_id) of every name
    the table does not hold, so a replayed batch adds nothing.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        qualifying = batch.filter(G.below(float(threshold)) & G.loadable(batch))
        rows = G.to_table_row(qualifying, *G.ARRIVAL_ORDER)
        table.insert_or_ignore(rows, f"batch-{batch_id}", order=G.ARRIVAL_ORDER)

    return load


def incremental_galaxy_load(
    spark: SparkSession,
    source: StreamSource,
    table: KeyedTable,
    checkpoint: str,
    threshold: float = G.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Stream the feed, keep rows below the threshold, insert-or-ignore them; the table."""
    table.create_if_absent()
    feed = source.read(spark, FEED_SCHEMA)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(galaxy_load_batch(table, threshold))
    _run(writer, "incremental_galaxy_load")
    return table.read()


# ---------------------------------------------------------------- roster report


def roster_report_stream(spark: SparkSession, source: StreamSource, out: str, checkpoint: str) -> DataFrame:
    """Report lines of arriving payloads, appended exactly once through the file sink.

    The file sink records committed files in its own log, and readers of ``out``
    see only committed files, so a restart repeats no lines.
    """
    lines = report_lines(source.read(spark, ROSTER_PAYLOADS_SCHEMA))
    writer = lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    _run(writer, "roster_report_stream")
    return spark.read.schema(REPORT_LINES_SCHEMA).parquet(out)


# ---------------------------------------------------------------- search service

SEARCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def search_requests_stream(
    spark: SparkSession, source: StreamSource, valid_vectors: DataFrame, out: str, checkpoint: str, k: int = 3
) -> DataFrame:
    """Answer arriving search requests against a fixed vector table, once per request."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch_search(batch, valid_vectors, k), out, batch_id, "request_id")

    requests = source.read(spark, SEARCH_REQUESTS_SCHEMA)
    _run(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer), "search_requests_stream")
    return read_batches(spark, out, SEARCH_RESULT_SCHEMA)


# ---------------------------------------------------------------- vector loads

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def vector_append_stream(
    spark: SparkSession, source: StreamSource, table: str, quarantine: str, checkpoint: str, dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Validate arriving vectors; append valid rows to the table and the rest to quarantine."""

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.filter(is_valid_vector("vec", dim)).select(
                "vec_id", "text", F.col("vec").cast("array<float>").alias("vec")
            )
            bad = batch.filter(~is_valid_vector("vec", dim)).select(
                "vec_id", "text", vector_fault("vec", dim).alias("reason")
            )
            append_batch(good, table, batch_id, "vec_id")
            append_batch(bad, quarantine, batch_id, "vec_id")
        finally:
            batch.unpersist()

    vectors = source.read(spark, WORD_VECTORS_SCHEMA)
    _run(vectors.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load), "vector_append_stream")
    return read_batches(spark, table, VECTOR_TABLE_SCHEMA)


# ---------------------------------------------------------------- jobs over a table folder


def run_roster_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``roster_payloads`` from ``folder`` into a report-lines folder."""
    work = new_workspace(spark, "roster-report-stream")
    source = StreamSource(folder, table="roster_payloads")
    return roster_report_stream(spark, source, f"{work}/lines", f"{work}/checkpoint")


def run_search_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``search_requests`` from ``folder`` against its stored ``word_vectors``."""
    work = new_workspace(spark, "search-stream")
    valid = valid_rows(read_vectors(spark, folder))
    source = StreamSource(folder, table="search_requests")
    return search_requests_stream(spark, source, valid, f"{work}/answers", f"{work}/checkpoint")


def run_vector_append_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``word_vectors`` from ``folder`` into a validated vector table."""
    work = new_workspace(spark, "vector-stream")
    source = StreamSource(folder, table="word_vectors")
    return vector_append_stream(spark, source, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Once every input row has been read, the streams hold exactly these rows.

SEARCH_REQUESTS_STREAM_SQL = """
with v as (select vec_id, text, vec from word_vectors where vec is not null and len(vec) = 384 and list_count(vec) = 384),
f as (select distinct on (text) text, vec_id as q_vec_id, vec as q_vec from v where text is not null order by text, vec_id),
a as (select r.request_id, f.q_vec from search_requests r join f on r.query_word = f.text
      where coalesce(length(r.query_word) between 1 and 50, false))
select request_id, rank, vec_id, text, distance from (
  select a.request_id, v.vec_id, v.text, list_distance(v.vec::double[], a.q_vec::double[]) as distance,
         cast(row_number() over (partition by a.request_id
                                 order by list_distance(v.vec::double[], a.q_vec::double[]), v.vec_id) as integer) as rank
  from a, v) where rank <= 3
"""

VECTOR_APPEND_STREAM_SQL = """
select vec_id, text, vec::float[] as vec from word_vectors
where vec is not null and len(vec) = 384 and list_count(vec) = 384
"""
