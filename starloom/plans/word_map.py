"""The stored words as a whole: groups by meaning, a two-dimensional map, and what is missing."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import is_acceptable_query
from starloom.operators.linkage import linked_groups
from starloom.plans.vectors import _ACCEPTABLE, _DIST, _VALID, read_requests, read_vectors, valid_rows

#: Unit vectors closer than this have a cosine above 0.5.
GROUP_DISTANCE = 1.0
#: Coordinates that never exceed this are rounding errors of vectors without variation.
NO_VARIATION = 1e-9


def word_groups(spark: SparkSession, folder: str, distance: float = GROUP_DISTANCE) -> DataFrame:
    """Each stored word's group: all words reachable over distances below ``distance``."""
    grouped = linked_groups(valid_rows(read_vectors(spark, folder)), distance).select("vec_id", "text", "group_id")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return grouped.join(sizes, "group_id").select("vec_id", "text", "group_id", "n_rows")


def project(valid: DataFrame) -> DataFrame:
    """``valid`` (vec_id, text, vec) as points on its two axes of greatest variance.

    The axes are principal components of the centred vectors; each points so that its
    farthest coordinate is positive. Without variation along an axis, or with fewer than
    two rows, the coordinate is 0.
    """
    rows = valid.select("vec_id", "text", array_to_vector(F.col("vec").cast("array<double>")).alias("_v"))
    if rows.limit(2).count() < 2:
        return rows.select("vec_id", "text", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    mean = rows.agg(Summarizer.mean(F.col("_v"))).first()[0]
    model = PCA(k=2, inputCol="_v", outputCol="_p").fit(rows)
    centre = model.pc.toArray().T @ mean.toArray()
    at = vector_to_array("_p")
    points = model.transform(rows).select(
        "vec_id", "text", *[(at[i] - F.lit(float(centre[i]))).alias(name) for i, name in enumerate("xy")]
    )
    ends = points.agg(*[f(name).alias(f"{name}{i}") for name in "xy" for i, f in enumerate((F.min, F.max))]).first()

    def turned(name: str) -> Column:
        low, high = ends[f"{name}0"], ends[f"{name}1"]
        if max(-low, high) <= NO_VARIATION:
            return F.lit(0.0)
        return F.col(name) if high >= -low else -F.col(name)

    return points.select("vec_id", "text", turned("x").alias("x"), turned("y").alias("y"))


def embedding_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid stored embedding as a point (x, y), to plot the words as a map."""
    return project(valid_rows(read_vectors(spark, folder)))


def embedding_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that valid requests need and no valid stored vector covers, with their demand."""
    valid = read_requests(spark, folder).filter(is_acceptable_query("query_word"))
    listed = F.filter(F.coalesce("words", F.array().cast("array<string>")), lambda w: w.isNotNull())
    needed = F.array_distinct(F.concat(F.array("query_word"), listed))
    demand = (
        valid.select("requested_at", F.explode(needed).alias("text"))
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_requested_at"))
    )
    return demand.join(valid_rows(read_vectors(spark, folder)).select("text").distinct(), "text", "left_anti")


# ---------------------------------------------------------------- reference SQL (DuckDB)

WORD_GROUPS_SQL = f"""
with recursive v as ({_VALID}),
links as (select a.vec_id as a, b.vec_id as b from v a join v b on {_DIST.format(a='a.vec', b='b.vec')} < 1.0),
reach(id, root) as (select vec_id, vec_id from v union select links.b, reach.root from reach join links on links.a = reach.id),
g as (select id as vec_id, min(root) as group_id from reach group by id)
select v.vec_id, v.text, g.group_id, count(*) over (partition by g.group_id) as n_rows from v join g using (vec_id)
"""

EMBEDDING_BACKLOG_SQL = f"""
with r as (select request_id, requested_at, list_distinct(list_append(coalesce(words, []), query_word)) as needed
           from search_requests where {_ACCEPTABLE})
select text, count(*) as n_requests, min(requested_at) as first_requested_at
from (select requested_at, unnest(needed) as text from r)
where text is not null and text not in (select text from ({_VALID}) where text is not null)
group by text
"""
