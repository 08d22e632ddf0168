"""Single-linkage groups of vectors: everything reachable over short distances.

Every pair of blocks meets in one task, which compares them tile by tile. A tile
reports, for each vector that has a link, the smallest id it reaches within the tile:
at most one row per vector, however many pairs are close. The groups are the connected
components of those rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.session import ship_package, stored

BLOCK_ROWS = 32_768
TILE_ROWS = 2_048


def _near(a: np.ndarray, b: np.ndarray, limit: float) -> np.ndarray:
    """Which rows of ``a`` lie strictly closer than ``limit`` to which rows of ``b``."""
    na, nb = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    squared = na[:, None] + nb[None, :] - 2.0 * (a @ b.T)
    near = squared < limit * limit
    # The matrix product rounds: pairs at the very limit are measured element by element.
    slack = 1e-12 * (1.0 + na.max() + nb.max())
    for i, j in zip(*np.nonzero(np.abs(squared - limit * limit) <= slack)):
        near[i, j] = np.sqrt(((a[i] - b[j]) ** 2).sum()) < limit
    return near


def _reached(near: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches over the links of a tile."""
    far = np.iinfo(np.int64).max
    a, b = a_ids.copy(), b_ids.copy()
    while True:
        b_new = np.minimum(b, np.where(near, a[:, None], far).min(axis=0))
        a_new = np.minimum(a, np.where(near, b_new[None, :], far).min(axis=1))
        if np.array_equal(a_new, a) and np.array_equal(b_new, b):
            return a, b
        a, b = a_new, b_new


def _block_links(limit: float):
    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for block in key:
            side = rows[rows["_block"] == block]
            sides.append([side.iloc[i : i + TILE_ROWS] for i in range(0, len(side), TILE_ROWS)])
        found = []
        for i, left in enumerate(sides[0]):
            a_ids, a = left["node"].to_numpy(), np.stack(left["vec"].to_numpy()).astype(np.float64)
            for right in sides[1][i if key[0] == key[1] else 0 :]:
                b_ids, b = right["node"].to_numpy(), np.stack(right["vec"].to_numpy()).astype(np.float64)
                near = _near(a, b, limit)
                if near.any():
                    for ids, least in zip((a_ids, b_ids), _reached(near, a_ids, b_ids)):
                        linked = ids != least
                        found.append(pd.DataFrame({"a": ids[linked], "b": least[linked]}))
        return pd.concat(found) if found else pd.DataFrame({"a": pd.Series([], dtype="int64"), "b": pd.Series([], dtype="int64")})

    return link


def linked_groups(rows: DataFrame, limit: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (vec_id, vec, ...) with ``group_id``, the smallest id reachable over links.

    Two rows are linked when their Euclidean distance is strictly below ``limit``, which
    must be above 0. Copies of a vector, told by a 128-bit hash, are compared once.
    Vectors must be valid and of one length. An empty table gives an empty result.
    """
    if not limit > 0:
        raise ValueError("the distance limit must be above 0")
    spark = rows.sparkSession
    ship_package(spark)
    hashed = rows.withColumn("_h1", F.xxhash64("vec")).withColumn("_h2", F.xxhash64(F.lit(1), "vec"))
    distinct = stored(
        hashed.groupBy("_h1", "_h2").agg(F.min("vec_id").alias("node"), F.min_by("vec", "vec_id").alias("vec")), "linkage"
    )
    # Enough blocks to bound each one, and to give every core a pair of them.
    n = distinct.count()
    blocks = max(math.ceil(n / block_rows), min(n, math.ceil(math.sqrt(4 * spark.sparkContext.defaultParallelism))), 1)
    own = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    pairs = (
        distinct.select("node", "vec", own.alias("_block"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("node", "vec", "_block", F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"))
        .repartition(blocks * (blocks + 1) // 2, "_lo", "_hi")
    )
    links = pairs.groupBy("_lo", "_hi").applyInPandas(_block_links(limit), "a bigint, b bigint")
    groups = connected_components(links)
    named = distinct.join(groups, "node", "left").select("_h1", "_h2", F.coalesce("component", "node").alias("group_id"))
    return hashed.join(named, ["_h1", "_h2"]).drop("_h1", "_h2")
