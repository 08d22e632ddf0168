"""Exact k-nearest-neighbour search.

One query vector: the distance is a JVM expression and ``orderBy(...).limit(k)``
plans a ``TakeOrderedAndProject`` (k rows kept per partition, one small merge).

Many queries: queries and corpus are cut into blocks of about ``block_rows`` rows;
each (query block, corpus block) pair meets in one ``cogroup`` task, which computes
distances tile by tile with matrix products and emits only each query's k nearest
rows. Large blocks keep the copies of each vector few, small tiles the memory low.
Every task is bounded by the block size, however skewed the ids or groups are, and no pair of rows is ever materialised as a row. A final ranking keeps k rows per
query. With a ``group`` column (an index cell), the corpus is blocked within each
group and a query only meets the groups it names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.functions.vectors import l2_distance, vector_literal
from starloom.session import ship_package

DEFAULT_BLOCK_ROWS = 32_768
TILE_ROWS = 2_048
# Pairs of blocks that one task compares when there are many.
PAIRS_PER_TASK = 4


def nearest_to_vector(
    corpus: DataFrame, query: Sequence[float], k: int, id_col: str = "vec_id", vec_col: str = "vec"
) -> DataFrame:
    """The k corpus rows nearest ``query``, with ``rank`` 1..k and ``distance``; ties by id."""
    scored = corpus.withColumn("distance", l2_distance(F.col(vec_col), vector_literal(query)))
    top = scored.orderBy(F.col("distance"), F.col(id_col)).limit(k)
    w = Window.orderBy(F.col("distance"), F.col(id_col))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


_CHUNK_VALUES = 2_000_000  # doubles per difference array (16 MB)


def _matrix(column: pd.Series | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a pandas or Arrow column as rows of one array."""
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy())
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distances of the rows ``i`` of ``a`` to the rows ``j`` of ``b``, element by element in double precision."""
    out = np.empty(len(i))
    step = max(1, _CHUNK_VALUES // a.shape[1])
    for s in range(0, len(i), step):
        diff = b[j[s : s + step]].astype(np.float64) - a[i[s : s + step]]
        out[s : s + step] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return out


def _nearest_pairs(
    qv: np.ndarray, qids: np.ndarray, cv: np.ndarray, cids: np.ndarray, k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, corpus positions and distances of each query's ``k`` nearest, ties by corpus id.

    A single-precision matrix product gives a lower bound for every squared distance of
    a tile. Only pairs whose bound is within the query's k-th distance so far are measured.
    Vectors whose squares aren't finite have no neighbours.
    """
    qn, cn = (np.einsum("ij,ij->i", v, v, dtype=np.float64) for v in (qv, cv))
    qs, cs = np.flatnonzero(np.isfinite(qn)), np.flatnonzero(np.isfinite(cn))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(qs) or not len(cs):
        return found[0]
    top = max(qn[qs].max(), cn[cs].max()) or 1.0  # scaled by it, no square leaves the range of single precision
    error = 2.0 * (qv.shape[1] + 8) * 2.0**-24  # of the product, relative to the sum of both squared lengths
    m = k + 1 if exclude_self else k
    for s in range(0, len(qs), TILE_ROWS):
        q = qs[s : s + TILE_ROWS]
        left = (qv[q] * (-2.0 / np.sqrt(top))).astype(np.float32)
        own = qn[q] / top
        limit = np.full(len(q), np.inf)
        row, pos, dist = found[0]
        for t in range(0, len(cs), TILE_ROWS):
            c = cs[t : t + TILE_ROWS]
            other = cn[c] / top
            bound = left @ (cv[c] / np.sqrt(top)).astype(np.float32).T
            bound += ((1.0 - error) * other).astype(np.float32)
            if len(c) >= m and np.isinf(limit).any():
                kth = np.partition(bound, m - 1, axis=1)[:, m - 1]
                limit = np.minimum(limit, kth + own + error * (own + 2.0 * other.max()))
            reach = limit * (1.0 + 1e-6) - (1.0 - error) * own + 1e-30
            i, j = np.nonzero(bound <= reach.astype(np.float32)[:, None])
            if exclude_self:
                others = qids[q[i]] != cids[c[j]]
                i, j = i[others], j[others]
            if not len(i):
                continue
            row, pos = np.concatenate([row, i]), np.concatenate([pos, c[j]])
            dist = np.concatenate([dist, _distances(qv, cv, q[i], c[j])])
            order = np.lexsort((cids[pos], dist, row))
            row, pos, dist = row[order], pos[order], dist[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            keep = place < k
            full = place == k - 1
            limit[row[full]] = np.minimum(limit[row[full]], dist[full] ** 2 / top)
            row, pos, dist = row[keep], pos[keep], dist[keep]
        found.append((q[row], pos, dist))
    return tuple(np.concatenate(part) for part in zip(*found))


def _block_search(
    k: int,
    exclude_self: bool,
    q_id: str,
    q_vec: str,
    c_id: str,
    c_vec: str,
    payload: Sequence[str],
    out_cols: Sequence[str],
):
    def search(key, queries: pd.DataFrame | pa.Table, corpus: pd.DataFrame | pa.Table) -> pd.DataFrame:
        if not len(queries) or not len(corpus):
            types = {q_id: "int64", "_g": "int32", c_id: "int64", "distance": "float64"}
            return pd.DataFrame({c: pd.Series([], dtype=types.get(c, "object")) for c in out_cols})
        qids, cids = np.asarray(queries[q_id]), np.asarray(corpus[c_id])
        qi, ci, dist = _nearest_pairs(_matrix(queries[q_vec]), qids, _matrix(corpus[c_vec]), cids, k, exclude_self)
        out = {q_id: qids[qi], "_g": np.full(len(qi), key[0], dtype=np.int32), c_id: cids[ci], "distance": dist}
        for p in payload:
            out[p] = corpus[p].take(ci).to_numpy()
        return pd.DataFrame(out)[list(out_cols)]

    return search


def _block_plan(spark, qs: DataFrame, cs: DataFrame, block_rows: int) -> tuple[list[tuple[int, int, int]], int]:
    """Blocks per group for both sides, and the partition count of the block shuffle.

    Blocks hold at most ``block_rows`` rows. When that gives fewer block pairs than
    twice the cluster's parallelism, blocks are made smaller so that every core has
    work. The per-group counts are small: one row per group.
    """
    sides = (
        qs.groupBy("_g").agg(F.count(F.lit(1)).alias("n")).withColumn("_side", F.lit("q"))
        .unionByName(cs.groupBy("_g").agg(F.count(F.lit(1)).alias("n")).withColumn("_side", F.lit("c")))
        .collect()
    )
    nq = {r["_g"]: r["n"] for r in sides if r["_side"] == "q"}
    nc = {r["_g"]: r["n"] for r in sides if r["_side"] == "c"}
    groups = sorted(set(nq) & set(nc))
    blocks = {g: [math.ceil(nq[g] / block_rows), math.ceil(nc[g] / block_rows)] for g in groups}
    target = 2 * spark.sparkContext.defaultParallelism
    pairs = sum(a * b for a, b in blocks.values())
    if groups and pairs < target:
        grow = math.sqrt(target / pairs)
        for g in groups:
            a, b = blocks[g]
            blocks[g] = [min(nq[g], math.ceil(a * grow)), min(nc[g], math.ceil(b * grow))]
        pairs = sum(a * b for a, b in blocks.values())
    plan = [(int(g), int(a), int(b)) for g, (a, b) in blocks.items()]
    # One task for each pair of blocks at first, then up to PAIRS_PER_TASK, however many there are.
    return plan, max(1, min(pairs, 4 * target), pairs // PAIRS_PER_TASK)


def top_k_blocked(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    q_id: str = "q_id",
    q_vec: str = "q_vec",
    c_id: str = "vec_id",
    c_vec: str = "vec",
    payload: Sequence[str] = (),
    group: str | None = None,
    per_group: bool = False,
    exclude_self: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    neighbor_col: str | None = None,
    rank_within: str | None = None,
) -> DataFrame:
    """Exact top-k of ``corpus`` for every query row, ranked by (distance, corpus id).

    ``queries`` has ``q_id`` and ``q_vec``; ``corpus`` has ``c_id``, ``c_vec`` and the
    ``payload`` columns carried into the result. Vectors must be valid and of one
    length. With ``group``, both sides carry that column and a query is only compared
    with corpus rows of the same group; ``per_group`` then ranks within each
    (query, group) instead of across groups. ``exclude_self`` skips corpus rows whose
    id equals the query id. The result has ``q_id``, ``rank``, ``c_id`` (or
    ``neighbor_col``), ``distance``, the group column and the payload.

    ``rank_within`` names an int corpus column (such as a vector's index cell):
    every query then meets all values, and results are the top-k of each (query, value)
    pair. It takes the place of ``group``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if q_id == c_id:
        raise ValueError("query and corpus id columns need different names")
    if rank_within:
        values = sorted(r[0] for r in corpus.select(F.col(rank_within).cast("int")).distinct().collect())
        all_values = F.array(*[F.lit(v) for v in values]).cast("array<int>")
        queries = queries.select(q_id, q_vec, F.explode(all_values).alias(rank_within))
        group, per_group = rank_within, True
    g = F.col(group) if group else F.lit(0)
    qs = queries.select(F.col(q_id), F.col(q_vec), g.cast("int").alias("_g"))
    cs = corpus.select(F.col(c_id), F.col(c_vec), *[F.col(p) for p in payload], g.cast("int").alias("_g"))

    spark = queries.sparkSession
    plan, n_parts = _block_plan(spark, qs, cs, block_rows)
    # Block counts per group as literal maps: groups are few (one, or one per index
    # cell), so no join is needed. A group missing from a map has no partner rows,
    # and its rows explode to nothing.
    if not plan:
        plan = [(0, 0, 0)]
    nbq = F.element_at(F.expr(f"map({', '.join(f'{g}, {a}' for g, a, _ in plan)})"), F.col("_g"))
    nbc = F.element_at(F.expr(f"map({', '.join(f'{g}, {b}' for g, _, b in plan)})"), F.col("_g"))
    q_rep = (
        qs.withColumn("_qb", F.pmod(F.xxhash64(F.col(q_id)), nbq).cast("int"))
        .withColumn("_cb", F.explode(F.sequence(F.lit(0), nbc - 1)))
        .repartition(n_parts, "_g", "_qb", "_cb")
    )
    c_rep = (
        cs.withColumn("_cb", F.pmod(F.xxhash64(F.col(c_id)), nbc).cast("int"))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), nbq - 1)))
        .repartition(n_parts, "_g", "_qb", "_cb")
    )
    fields = {f.name: f for f in queries.schema.fields}
    cfields = {f.name: f for f in corpus.schema.fields}
    out_schema = T.StructType(
        [
            T.StructField(q_id, fields[q_id].dataType),
            T.StructField("_g", T.IntegerType()),
            T.StructField(c_id, cfields[c_id].dataType),
            T.StructField("distance", T.DoubleType()),
            *[T.StructField(p, cfields[p].dataType) for p in payload],
        ]
    )
    ship_package(queries.sparkSession)
    search = _block_search(k, exclude_self, q_id, q_vec, c_id, c_vec, payload, out_schema.fieldNames())
    arrow_schema = to_arrow_schema(out_schema)

    def search_blocks(key: tuple[pa.Scalar, ...], q: pa.Table, c: pa.Table) -> pa.Table:
        found = search(tuple(part.as_py() for part in key), q, c)
        return pa.Table.from_pandas(found, arrow_schema, preserve_index=False)

    partial = (
        q_rep.groupBy("_g", "_qb", "_cb")
        .cogroup(c_rep.groupBy("_g", "_qb", "_cb"))
        .applyInArrow(search_blocks, out_schema)
    )
    keys = [q_id, "_g"] if per_group else [q_id]
    w = Window.partitionBy(*keys).orderBy(F.col("distance"), F.col(c_id))
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    if group:
        ranked = ranked.withColumnRenamed("_g", group)
    else:
        ranked = ranked.drop("_g")
    if neighbor_col:
        ranked = ranked.withColumnRenamed(c_id, neighbor_col)
    return ranked


def lower_bound(distance_to_centroid: Column, radius: Column) -> Column:
    """Smallest possible distance from a query to any member of a cell (triangle inequality)."""
    return F.greatest(distance_to_centroid - radius, F.lit(0.0))
