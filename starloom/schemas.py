"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("distance_from_milkyway", T.LongType()),
        T.StructField("distance_from_solarsystem", T.LongType()),
        T.StructField("type_of_galaxy", T.StringType()),
        T.StructField("characteristics", T.StringType()),
    ]
)

# The keyed galaxy table; ``name`` is its primary key.
GALAXY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("distance_from_milkyway", T.IntegerType()),
        T.StructField("distance_from_solarsystem", T.IntegerType()),
        T.StructField("type_of_galaxy", T.StringType()),
        T.StructField("characteristics", T.StringType()),
    ]
)
GALAXY_KEY = ("name",)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("logical_date", T.TimestampNTZType()),
        T.StructField("closeness_threshold", T.DoubleType()),
        T.StructField("num_galaxies", T.LongType()),
        T.StructField("sample_seed", T.LongType()),
    ]
)

WORD_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("vec", T.ArrayType(T.FloatType())),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]
)

# The stored vector table: one row per inserted word.
VECTOR_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("vec", T.ArrayType(T.FloatType())),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("query_word", T.StringType()),
        T.StructField("words", T.ArrayType(T.StringType())),
    ]
)

ROSTER_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

PERSON_TYPE = T.StructType(
    [T.StructField("craft", T.StringType()), T.StructField("name", T.StringType())]
)
PEOPLE_TYPE = T.ArrayType(PERSON_TYPE)

# Vector length of the sentence encoder's output.
EMBEDDING_DIM = 384

# Schema of the report lines the roster job writes.
REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("used_fallback", T.BooleanType()),
    ]
)
