"""Vector table jobs: validation, exact and indexed nearest-neighbour search.

A valid vector is a non-null ``vec`` of exactly 384 elements with no null element;
every distance is Euclidean on the elements widened to double. Invalid rows never
get a distance: they are filtered out before ranking, or reported with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import check_query_word, is_acceptable_query
from starloom.functions.vectors import is_valid_vector, l2_distance, vector_fault, vector_literal
from starloom.operators import kmeans as K
from starloom.operators.copies import distinct_vectors, nearest_rows, neighbours_of_members, ranked, without_itself
from starloom.operators.ivf import DEFAULT_CELLS, DEFAULT_NPROBE, IvfIndex, first_rows_as_centroids
from starloom.operators.knn import nearest_to_vector, top_k_blocked
from starloom.operators.learned_cells import nearest_k_of_all
from starloom.operators.neighbour_graph import neighbour_graph
from starloom.schemas import EMBEDDING_DIM, SEARCH_REQUESTS_SCHEMA, WORD_VECTORS_SCHEMA
from starloom.session import new_workspace, scratch_root
from starloom.sources.tables import read_table, table_path

# Recall is measured at these probe counts of the 16-cell index.
RECALL_PROBES = (4, 8, 12, 16)
DEFAULT_WORD = "star"
INDEX_LIST = "state string, path string, built_at timestamp"
INVALID_QUERY = "invalid_query"
NOT_STORED = "not_stored"


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "word_vectors"), WORD_VECTORS_SCHEMA)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "search_requests"), SEARCH_REQUESTS_SCHEMA)


def valid_rows(vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    return vectors.filter(is_valid_vector("vec", dim)).select("vec_id", "text", F.col("vec").cast("array<float>").alias("vec"))


def query_vector(valid: DataFrame, vec_id: int | None = None) -> tuple[int, list[float]] | None:
    """The id and vector of row ``vec_id`` (default: the smallest valid id); one row."""
    if vec_id is None:
        row = valid.orderBy("vec_id").select("vec_id", "vec").first()
    else:
        row = valid.filter(F.col("vec_id") == vec_id).select("vec_id", "vec").first()
    if row is None:
        return None
    return row["vec_id"], [float(x) for x in row["vec"]]


def first_vector_per_text(valid: DataFrame) -> DataFrame:
    """For each exact text, the vector of its valid row with the smallest id.

    ``min_by`` aggregates partially, so a word stored many times is reduced on the
    map side.
    """
    return (
        valid.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min_by(F.struct("vec_id", "vec"), F.col("vec_id")).alias("_q"))
        .select("text", F.col("_q.vec_id").alias("q_vec_id"), F.col("_q.vec").alias("q_vec"))
    )


def answerable(requests: DataFrame, valid: DataFrame) -> DataFrame:
    """Requests with an acceptable query word that some valid row holds exactly."""
    ok = requests.filter(is_acceptable_query("query_word"))
    return ok.join(first_vector_per_text(valid), ok["query_word"] == F.col("text")).select(
        "request_id", "q_vec_id", "q_vec"
    )


def batch_search(requests: DataFrame, valid: DataFrame, k: int = 3) -> DataFrame:
    """Exact top-k per answerable request, searched once per distinct query vector."""
    asked = answerable(requests, valid)
    queries = asked.select(F.col("q_vec_id").alias("q_id"), "q_vec").dropDuplicates(["q_id"])
    vectors = distinct_vectors(valid, k).vectors
    near = top_k_blocked(queries, vectors, k, c_id="node")
    top = ranked(nearest_rows(near, vectors, k, "q_id"), "q_id").join(valid.select("vec_id", "text"), "vec_id")
    return asked.select("request_id", F.col("q_vec_id").alias("q_id")).join(top, "q_id").select(
        "request_id", "rank", "vec_id", "text", "distance"
    )


# ---------------------------------------------------------------- row-level queries


def cast_fixed_vector(spark: SparkSession, folder: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Each stored embedding checked against ``dim``: ok, the first fault, and the cast vector."""
    v = read_vectors(spark, folder)
    reason = vector_fault("vec", dim)
    return v.select(
        "vec_id",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("vec").cast("array<float>")).alias("vec"),
    )


def l2_distance_query(spark: SparkSession, folder: str, q: int | None = None) -> DataFrame:
    """Distance from every valid stored embedding to row ``q``'s embedding."""
    valid = valid_rows(read_vectors(spark, folder))
    found = query_vector(valid, q)
    if found is None:
        return valid.select("vec_id", F.lit(None).cast("double").alias("distance")).limit(0)
    _, vec = found
    return valid.select("vec_id", l2_distance(F.col("vec"), vector_literal(vec)).alias("distance"))


def nearest_k(spark: SparkSession, folder: str, q: int | None = None, k: int = 3) -> DataFrame:
    """The k valid rows nearest row ``q``'s embedding, ranked, ties by id; ``q`` included."""
    valid = valid_rows(read_vectors(spark, folder))
    found = query_vector(valid, q)
    if found is None:
        return valid.select(
            F.lit(None).cast("int").alias("rank"), "vec_id", "text", F.lit(None).cast("double").alias("distance")
        ).limit(0)
    return nearest_to_vector(valid, found[1], k).select("rank", "vec_id", "text", "distance")


def nearest_k_batch(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every answerable request, the k stored words nearest its query word's vector."""
    return batch_search(read_requests(spark, folder), valid_rows(read_vectors(spark, folder)), k)


def unanswerable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot be answered from the stored vectors, and why."""
    requests = read_requests(spark, folder)
    stored = first_vector_per_text(valid_rows(read_vectors(spark, folder))).select("text")
    bad = requests.filter(~is_acceptable_query("query_word")).select(
        "request_id", "query_word", F.lit(INVALID_QUERY).alias("reason")
    )
    ok = requests.filter(is_acceptable_query("query_word"))
    missing = ok.join(stored, ok["query_word"] == stored["text"], "left_anti").select(
        "request_id", "query_word", F.lit(NOT_STORED).alias("reason")
    )
    return bad.unionByName(missing)


def check_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's query word flagged valid when it has 1 to 50 code points."""
    return read_requests(spark, folder).select("request_id", "query_word", is_acceptable_query("query_word").alias("is_valid"))


def list_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every request's word list, with its 0-based position."""
    r = read_requests(spark, folder)
    return r.select("request_id", F.posexplode("words").alias("pos", "text")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), "text"
    )


def embedding_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each (text, vec) packed into a one-entry map; rows with NULL text or vec have none."""
    v = read_vectors(spark, folder).filter(F.col("text").isNotNull() & F.col("vec").isNotNull())
    return v.select("vec_id", F.create_map("text", "vec").alias("entry"))


def unpack_embedding_map(packed: DataFrame) -> DataFrame:
    """Back from ``entry`` to ``(vec_id, text, vec)``."""
    return packed.select("vec_id", F.explode("entry").alias("text", "vec"))


def project_columns(spark: SparkSession, folder: str, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Only the named columns of the vector table, in the listed order."""
    v = read_vectors(spark, folder)
    unknown = [c for c in columns if c not in v.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return v.select(*columns)


def vector_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more rows repeating the same text and the same vector."""
    return exact_duplicates(read_vectors(spark, folder))


def exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Groups of rows with equal text and identical vectors: first id and size.

    Colliding hashes never merge different vectors: only rows that may repeat each other
    are found by hash, and then grouped by the vector itself.
    """
    groups = _repeat_candidates(vectors).groupBy("text", "vec").agg(
        F.min("vec_id").alias("first_vec_id"), F.count(F.lit(1)).alias("n_rows")
    )
    return groups.filter(F.col("n_rows") >= 2).select("first_vec_id", "text", "n_rows")


def without_repeats(vectors: DataFrame) -> DataFrame:
    """One row for each text and vector, the first by its unique ``vec_id``, with ``n_rows`` it stands for.

    0 equals -0 and NaN equals NaN, as Spark groups them. Vectors that no other row can
    repeat aren't shuffled.
    """
    candidates = _repeat_candidates(vectors)
    groups = candidates.groupBy("text", "vec").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n_rows"))
    marks = candidates.select("vec_id").join(groups.select("vec_id", "n_rows"), "vec_id", "left").fillna(0, ["n_rows"])
    counted = vectors.join(marks, "vec_id", "left").fillna(1, ["n_rows"])
    return counted.filter(F.col("n_rows") > 0)


def _repeat_candidates(vectors: DataFrame) -> DataFrame:
    """Rows that share text, length and hash of the vector with another row.

    Finding them shuffles a few bytes per row instead of the vector.
    """
    v = vectors.filter(F.col("vec").isNotNull()).withColumn("_h", F.xxhash64("vec")).withColumn("_len", F.size("vec"))
    hot = (
        v.groupBy("text", "_len", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .select("text", "_len", "_h")
    )
    return v.join(hot, [v["text"].eqNullSafe(hot["text"]), v["_len"] == hot["_len"], v["_h"] == hot["_h"]], "left_semi")


def knn_graph(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every valid row, its k nearest other valid rows (exact)."""
    distinct = distinct_vectors(valid_rows(read_vectors(spark, folder)), k + 1)
    queries = distinct.vectors.select(F.col("node").alias("q_id"), F.col("vec").alias("q_vec"))
    top = neighbours_of_members(top_k_blocked(queries, distinct.vectors, k + 1, c_id="node"), distinct, k)
    return top.select(F.col("q_id").alias("vec_id"), "rank", F.col("vec_id").alias("neighbor_vec_id"), "distance")


def semantic_search_stored(spark: SparkSession, folder: str, w: str | None = None) -> DataFrame:
    """The 3 stored words nearest the stored vector of word ``w``.

    ``w`` must have 1 to 50 characters; by default it is ``star`` or, when that is not
    stored, the first stored text that has.
    """
    valid = valid_rows(read_vectors(spark, folder))
    word = default_word(valid) if w is None else check_query_word(w)
    q = valid.filter(F.col("text") == word).orderBy("vec_id").select("vec").first()
    if q is None:
        return valid.select(F.lit(None).cast("int").alias("rank"), "text").limit(0)
    top = nearest_to_vector(valid, [float(x) for x in q["vec"]], 3)
    return top.select("rank", "text")


def default_word(rows: DataFrame) -> str:
    """``star`` when it is stored, else the first stored text that can be asked for."""
    usable = rows.filter(is_acceptable_query("text"))
    row = usable.orderBy(F.col("text") != DEFAULT_WORD, "vec_id").select("text").first()
    return row["text"] if row else DEFAULT_WORD


# ---------------------------------------------------------------- index jobs


def build_index(spark: SparkSession, valid: DataFrame, path: str, n_cells: int = DEFAULT_CELLS, build_id: str | None = None) -> IvfIndex:
    return IvfIndex.build(spark, valid, path, first_rows_as_centroids(valid, n_cells), build_id=build_id)


def table_state(spark: SparkSession, path: str) -> str:
    """A mark that changes when a file of the table is added, removed or written anew.

    Only the list of files is read, one row for each.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    n, mark = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{n}:{mark}"


def current_index(spark: SparkSession, folder: str) -> IvfIndex:
    """The stored index of the vector table as it is now; built when there is none yet."""
    state = table_state(spark, table_path(folder, "word_vectors"))
    known = f"{scratch_root(spark)}/starloom/vector-indexes-with-directory"
    try:
        same = spark.read.schema(INDEX_LIST).parquet(known).filter(F.col("state") == state)
        latest = same.orderBy(F.desc("built_at")).first()
        if latest:
            return IvfIndex.open(spark, latest["path"], expect_build=state)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    path = new_workspace(spark, "vector-index", keep=True)
    index = build_index(spark, valid_rows(read_vectors(spark, folder)), path, build_id=state)
    entry = spark.range(1).select(F.lit(state).alias("state"), F.lit(path).alias("path"), F.current_timestamp().alias("built_at"))
    entry.write.mode("append").parquet(known)
    return index


def build_vector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 16-cell index over the valid stored vectors; each row's cell."""
    index = build_index(spark, valid_rows(read_vectors(spark, folder)), new_workspace(spark, "vector-index"))
    return index.vectors().select("vec_id", "cell")


def index_cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How evenly the index spreads vectors and how far members lie from their centroid."""
    index = current_index(spark, folder)
    return index.cell_stats().select("cell", "n_vectors", "mean_distance", "max_distance")


def nearest_k_indexed(spark: SparkSession, folder: str, q: int | None = None, nprobe: int = DEFAULT_NPROBE, k: int = 3) -> DataFrame:
    """Top-k of row ``q``'s vector among the vectors of its ``nprobe`` nearest cells.

    With a current index, neither the row nor its neighbours are looked for in the table itself.
    """
    index = current_index(spark, folder)
    if q is None:
        q = index.entries().agg(F.min("vec_id")).first()[0]
    vector = index.stored_vector(vec_id=q)
    if vector is None:
        return spark.createDataFrame([], "rank int, vec_id bigint, text string, distance double")
    return index.search(vector, k, nprobe).select("rank", "vec_id", "text", "distance")


def nearest_k_indexed_batch(spark: SparkSession, folder: str, nprobe: int = DEFAULT_NPROBE, k: int = 3) -> DataFrame:
    """Every answerable request answered through the index, probing ``nprobe`` cells."""
    index = current_index(spark, folder)
    requests = read_requests(spark, folder).filter(is_acceptable_query("query_word"))
    words = index.words().withColumnRenamed("vec_id", "q_id")
    asked = requests.join(words, F.col("query_word") == F.col("text")).select("request_id", "q_id", "cell")
    wanted = asked.select(F.col("q_id").alias("vec_id"), "cell").distinct()
    queries = index.vectors().join(wanted, ["cell", "vec_id"]).select(F.col("vec_id").alias("q_id"), F.col("vec").alias("q_vec"))
    top = index.search_batch(queries, k, nprobe)
    return asked.select("request_id", "q_id").join(top, "q_id").select(
        "request_id", "rank", "vec_id", "text", "distance"
    )


def semantic_search_indexed(spark: SparkSession, folder: str, w: str | None = None, nprobe: int = DEFAULT_NPROBE) -> DataFrame:
    """Answer word ``w`` from the nearest cells of the index, which is built when out of date."""
    word = None if w is None else check_query_word(w)
    index = current_index(spark, folder)
    vector = index.stored_vector(text=default_word(index.entries()) if word is None else word)
    if vector is None:
        return spark.createDataFrame([], "rank int, text string")
    return index.search(vector, 3, nprobe).select("rank", "text")


def recall_at_probes(index: IvfIndex, valid: DataFrame, probes: Sequence[int] = RECALL_PROBES, k: int = 3) -> DataFrame:
    """Mean share of each row's exact top-k (itself excluded) found at each probe count.

    One exact pass keeps the nearest rows of each different vector within every cell; the
    indexed top-k at probe count p is the best k of its p nearest cells, and the exact
    top-k is the best k of all cells. Rows that share a vector differ only in leaving
    themselves out.
    """
    distinct = distinct_vectors(valid, k + 1)
    queries = distinct.vectors.select(F.col("node").alias("q_id"), F.col("vec").alias("q_vec"))
    positions = index.probes(queries, "q_vec").select("q_id", F.posexplode("cells").alias("pos", "cell"))
    indexed = distinct.vectors.join(index.vectors().select(F.col("vec_id").alias("node"), "cell"), "node")
    per_cell = top_k_blocked(queries, indexed, k + 1, c_id="node", rank_within="cell").drop("rank")
    limits = F.array(*[F.lit(p) for p in {*probes, index.n_cells}])
    scoped = per_cell.join(positions, ["q_id", "cell"]).withColumn("nprobe", F.explode(limits)).filter(F.col("pos") < F.col("nprobe"))
    found = nearest_rows(scoped, distinct.vectors, k + 1, "q_id", "nprobe")
    exact = found.filter(F.col("nprobe") == index.n_cells).select("q_id", F.col("nearest").alias("exact"))
    rows = distinct.members.join(found.join(exact, "q_id"), F.col("node") == F.col("q_id"))
    both = F.array_intersect(without_itself("nearest", "vec_id", k), without_itself("exact", "vec_id", k))
    n_queries = valid.count()
    per_probe = rows.groupBy("nprobe").agg(F.sum(F.size(both)).alias("_hits"))
    all_probes = index.spark.createDataFrame([(int(p),) for p in probes], "nprobe int")
    return all_probes.join(per_probe, "nprobe", "left").select(
        F.col("nprobe").cast("int").alias("nprobe"),
        (F.coalesce(F.col("_hits"), F.lit(0)) / F.lit(float(k * max(n_queries, 1)))).alias("recall"),
    )


def index_recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Recall@3 of the 16-cell index at 4, 8, 12 and 16 probed cells."""
    valid = valid_rows(read_vectors(spark, folder))
    index = current_index(spark, folder)
    return recall_at_probes(index, valid)


def nearest_k_approx_batch(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """k near other rows for every valid row, from the few learned cells nearest to it."""
    top = nearest_k_of_all(valid_rows(read_vectors(spark, folder)), k)
    return top.select(F.col("q_id").alias("vec_id"), "rank", F.col("vec_id").alias("neighbor_vec_id"), "distance")


def vector_graph_index(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbour graph of the valid stored vectors, kept in the shared folder for later searches."""
    path = new_workspace(spark, "vector-graph", keep=True)
    neighbour_graph(valid_rows(read_vectors(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)


def kmeans_centroids(spark: SparkSession, folder: str, c: int = 16) -> DataFrame:
    """c centroids at a fixed point of Lloyd's iteration over the valid vectors."""
    valid = valid_rows(read_vectors(spark, folder))
    cents, _ = K.kmeans(valid, c)
    counts = K.cell_counts(valid, cents)
    table = spark.createDataFrame(
        [(i, [float(x) for x in cents[i]]) for i in range(c)], "cell int, centroid array<double>"
    )
    return table.join(counts, "cell", "left").select(
        "cell", "centroid", F.coalesce("n_vectors", F.lit(0).cast("bigint")).alias("n_vectors")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states, over the input tables registered as views, what the query
# of the same name returns. Tests compare the Spark job with it.

_VALID = "select vec_id, text, vec from word_vectors where vec is not null and len(vec) = 384 and list_count(vec) = 384"
_DIST = "list_distance({a}::double[], {b}::double[])"
_CENTROIDS = f"select cast(row_number() over (order by vec_id) - 1 as integer) as cell, vec from ({_VALID} order by vec_id limit 16)"
_CELLS = f"""
select vec_id, cell, d from (
  select v.vec_id, c.cell, {_DIST.format(a='v.vec', b='c.vec')} as d,
         row_number() over (partition by v.vec_id order by {_DIST.format(a='v.vec', b='c.vec')}, c.cell) as r
  from ({_VALID}) v, ({_CENTROIDS}) c
) where r = 1
"""
_ACCEPTABLE = "coalesce(length(query_word) between 1 and 50, false)"
_FIRST_PER_TEXT = f"select distinct on (text) text, vec_id as q_vec_id, vec as q_vec from ({_VALID}) where text is not null order by text, vec_id"
_ANSWERABLE = f"select r.request_id, f.q_vec_id, f.q_vec from search_requests r join ({_FIRST_PER_TEXT}) f on r.query_word = f.text where {_ACCEPTABLE}"

CAST_FIXED_VECTOR_SQL = """
select vec_id, reason is null as ok, reason, case when reason is null then vec::float[] end as vec from (
  select vec_id, vec,
         case when vec is null then 'null_vector' when len(vec) <> 384 then 'wrong_length'
              when list_count(vec) <> len(vec) then 'null_element' end as reason
  from word_vectors)
"""

L2_DISTANCE_SQL = f"""
with v as ({_VALID}), q as (select vec from v order by vec_id limit 1)
select v.vec_id, {_DIST.format(a='v.vec', b='q.vec')} as distance from v, q
"""

NEAREST_K_SQL = f"""
with v as ({_VALID}), q as (select vec from v order by vec_id limit 1)
select * from (
  select cast(row_number() over (order by {_DIST.format(a='v.vec', b='q.vec')}, v.vec_id) as integer) as rank,
         v.vec_id, v.text, {_DIST.format(a='v.vec', b='q.vec')} as distance
  from v, q) where rank <= 3
"""

NEAREST_K_BATCH_SQL = f"""
with v as ({_VALID}), a as ({_ANSWERABLE})
select request_id, rank, vec_id, text, distance from (
  select a.request_id, v.vec_id, v.text, {_DIST.format(a='v.vec', b='a.q_vec')} as distance,
         cast(row_number() over (partition by a.request_id order by {_DIST.format(a='v.vec', b='a.q_vec')}, v.vec_id) as integer) as rank
  from a, v) where rank <= 3
"""

UNANSWERABLE_REQUESTS_SQL = f"""
select request_id, query_word,
       case when not {_ACCEPTABLE} then 'invalid_query' else 'not_stored' end as reason
from search_requests r
where not {_ACCEPTABLE}
   or not exists (select 1 from ({_VALID}) v where v.text = r.query_word)
"""

CHECK_QUERY_TERMS_SQL = f"select request_id, query_word, {_ACCEPTABLE} as is_valid from search_requests"

LIST_TO_ROWS_SQL = """
select request_id, cast(pos - 1 as integer) as pos, text from (
  select request_id, unnest(words) as text, unnest(generate_series(1, len(words))) as pos
  from search_requests where words is not null and len(words) > 0)
"""

EMBEDDING_MAP_SQL = "select vec_id, map([text], [vec]) as entry from word_vectors where text is not null and vec is not null"

PROJECT_COLUMNS_SQL = "select text from word_vectors"

VECTOR_EXACT_DUPLICATES_SQL = """
select min(vec_id) as first_vec_id, text, count(*) as n_rows
from word_vectors where vec is not null group by text, vec having count(*) >= 2
"""

KNN_GRAPH_SQL = f"""
with v as ({_VALID})
select vec_id, rank, neighbor_vec_id, distance from (
  select a.vec_id, b.vec_id as neighbor_vec_id, {_DIST.format(a='a.vec', b='b.vec')} as distance,
         cast(row_number() over (partition by a.vec_id order by {_DIST.format(a='a.vec', b='b.vec')}, b.vec_id) as integer) as rank
  from v a join v b on a.vec_id <> b.vec_id) where rank <= 3
"""

_DEFAULT_WORD_QUERY = f"""
with v as ({_VALID}),
w as (select text from v where length(text) between 1 and 50 order by text <> 'star', vec_id limit 1),
q as (select vec from v where text = (select text from w) order by vec_id limit 1)
"""

SEMANTIC_SEARCH_STORED_SQL = f"""
{_DEFAULT_WORD_QUERY}
select rank, text from (
  select v.text, cast(row_number() over (order by {_DIST.format(a='v.vec', b='q.vec')}, v.vec_id) as integer) as rank
  from v, q) where rank <= 3
"""

BUILD_VECTOR_INDEX_SQL = f"select vec_id, cell from ({_CELLS})"

INDEX_CELL_STATS_SQL = f"""
select c.cell, count(a.vec_id) as n_vectors, avg(a.d) as mean_distance, max(a.d) as max_distance
from ({_CENTROIDS}) c left join ({_CELLS}) a on a.cell = c.cell group by c.cell
"""

_PROBED = """
select cell from (
  select c.cell, row_number() over (order by {dist}, c.cell) as r from c, q
) where r <= 4
"""

NEAREST_K_INDEXED_SQL = f"""
with v as ({_VALID}), c as ({_CENTROIDS}), a as ({_CELLS}), q as (select vec from v order by vec_id limit 1),
p as ({_PROBED.format(dist=_DIST.format(a='c.vec', b='q.vec'))})
select * from (
  select cast(row_number() over (order by {_DIST.format(a='v.vec', b='q.vec')}, v.vec_id) as integer) as rank,
         v.vec_id, v.text, {_DIST.format(a='v.vec', b='q.vec')} as distance
  from v join a using (vec_id), q where a.cell in (select cell from p)) where rank <= 3
"""

NEAREST_K_INDEXED_BATCH_SQL = f"""
with v as ({_VALID}), c as ({_CENTROIDS}), a as ({_CELLS}), r as ({_ANSWERABLE}),
p as (select request_id, cell from (
        select r.request_id, c.cell,
               row_number() over (partition by r.request_id order by {_DIST.format(a='c.vec', b='r.q_vec')}, c.cell) as n
        from r, c) where n <= 4)
select request_id, rank, vec_id, text, distance from (
  select r.request_id, v.vec_id, v.text, {_DIST.format(a='v.vec', b='r.q_vec')} as distance,
         cast(row_number() over (partition by r.request_id order by {_DIST.format(a='v.vec', b='r.q_vec')}, v.vec_id) as integer) as rank
  from r join p using (request_id) join a on a.cell = p.cell join v on v.vec_id = a.vec_id
) where rank <= 3
"""

SEMANTIC_SEARCH_INDEXED_SQL = f"""
{_DEFAULT_WORD_QUERY},
c as ({_CENTROIDS}), a as ({_CELLS}),
p as ({_PROBED.format(dist=_DIST.format(a='c.vec', b='q.vec'))})
select rank, text from (
  select v.text, cast(row_number() over (order by {_DIST.format(a='v.vec', b='q.vec')}, v.vec_id) as integer) as rank
  from v join a using (vec_id), q where a.cell in (select cell from p)) where rank <= 3
"""

INDEX_RECALL_AT_K_SQL = f"""
with v as ({_VALID}), c as ({_CENTROIDS}), a as ({_CELLS}),
qc as (select v.vec_id as q, c.cell,
              row_number() over (partition by v.vec_id order by {_DIST.format(a='v.vec', b='c.vec')}, c.cell) - 1 as pos
       from v, c),
pairs as (select x.vec_id as q, y.vec_id as n, ay.cell, {_DIST.format(a='x.vec', b='y.vec')} as d
          from v x join v y on x.vec_id <> y.vec_id join a ay on ay.vec_id = y.vec_id),
pp as (select pairs.*, qc.pos from pairs join qc on qc.q = pairs.q and qc.cell = pairs.cell),
probes(p) as (values (4), (8), (12), (16)),
idx as (select p, q, n from (
          select probes.p, pp.q, pp.n, row_number() over (partition by probes.p, pp.q order by pp.d, pp.n) as r
          from pp join probes on pp.pos < probes.p) where r <= 3),
ex as (select q, n from (select q, n, row_number() over (partition by q order by d, n) as r from pairs) where r <= 3)
select cast(idx.p as integer) as nprobe, count(ex.n) / (3.0 * (select count(*) from v)) as recall
from idx left join ex using (q, n) group by idx.p
"""
