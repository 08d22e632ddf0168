"""Lloyd's k-means over a vector column, as an alternative to fixed index centroids.

Each iteration is one distributed pass: assign every row to its nearest centroid (a
pandas UDF holding the c x dim centroids), then average per cell with
``Summarizer.mean``, a partial aggregate. Only the c new centroids come back to the
driver. Iteration stops at a fixed point: when no centroid moves.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ivf import assign_column


def _initial(valid: DataFrame, c: int, id_col: str, vec_col: str) -> np.ndarray:
    """The first c distinct vectors by id: distinct starts keep every cell non-empty.

    Copies are merged before the top-n, so c rows are collected however many there are.
    """
    firsts = valid.groupBy(vec_col).agg(F.min(id_col).alias("_first")).orderBy("_first").limit(c)
    rows = firsts.collect()
    if len(rows) < c:
        raise ValueError(f"only {len(rows)} distinct vectors for {c} cells")
    return np.array([r[vec_col] for r in rows], dtype=np.float64)


class NotSettled(RuntimeError):
    """K-means still moved its centroids after the allowed iterations."""


def _means(assigned: DataFrame, vec_col: str) -> dict[int, tuple[np.ndarray, int]]:
    stats = assigned.groupBy("cell").agg(
        Summarizer.mean(array_to_vector(F.col(vec_col))).alias("_mean"), F.count(F.lit(1)).alias("_n")
    )
    return {r["cell"]: (r["_mean"].toArray(), r["_n"]) for r in stats.collect()}


def kmeans(
    valid: DataFrame,
    c: int = 16,
    id_col: str = "vec_id",
    vec_col: str = "vec",
    max_iter: int = 300,
    tol: float = 1e-12,
) -> tuple[np.ndarray, int]:
    """Centroids at a fixed point of Lloyd's iteration, and the iterations used.

    A cell that empties is re-seeded with the row farthest from its centroid. Raises
    ``NotSettled`` when ``max_iter`` iterations don't reach a fixed point.
    """
    data = valid.select(id_col, vec_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cents = _initial(data, c, id_col, vec_col)
        for it in range(1, max_iter + 1):
            assigned = data.withColumn("_a", assign_column(cents)(F.col(vec_col))).select(
                id_col, vec_col, F.col("_a.cell").alias("cell"), F.col("_a.centroid_distance").alias("_d")
            )
            means = _means(assigned, vec_col)
            new = cents.copy()
            for cell, (mean, _) in means.items():
                new[cell] = mean
            empty = [cell for cell in range(c) if cell not in means]
            for cell in empty:
                far = assigned.orderBy(F.col("_d").desc(), F.col(id_col)).limit(1).collect()[0]
                new[cell] = np.asarray(far[vec_col], dtype=np.float64)
            moved = float(np.max(np.abs(new - cents)))
            cents = new
            if not empty and moved <= tol:
                return cents, it
        raise NotSettled(f"centroids still moved by {moved:.3g} after {max_iter} iterations")
    finally:
        data.unpersist()


def cell_counts(valid: DataFrame, centroids: np.ndarray, vec_col: str = "vec") -> DataFrame:
    assigned = valid.withColumn("_a", assign_column(centroids)(F.col(vec_col)))
    return assigned.groupBy(F.col("_a.cell").alias("cell")).agg(F.count(F.lit(1)).alias("n_vectors"))
