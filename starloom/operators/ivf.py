"""Inverted-file (IVF) vector index on partitioned Parquet.

The index is two tables: a centroid table (one row per cell, small and bounded by
the number of cells) and the indexed vectors partitioned by ``cell``. A search picks
the ``nprobe`` cells whose centroids lie nearest the query and reads only those
partitions (partition pruning), then ranks their vectors exactly.

Beside them lies a directory that names each row's cell, kept once by id and once by
text, so that the vector of a stored row or word is found without reading the others.

A vector's cell is its nearest centroid, ties to the lower cell; distances to the
centroids are computed element by element in double precision so that ties are
decided exactly. Centroids are either supplied or taken from the first rows by id.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.vectors import l2_distance, vector_literal
from starloom.operators.knn import lower_bound, top_k_blocked
from starloom.session import ship_package

DEFAULT_CELLS = 16
DEFAULT_NPROBE = 4
_CHUNK_VALUES = 2_000_000  # doubles per difference array (16 MB)

CENTROIDS_SCHEMA = T.StructType(
    [
        T.StructField("cell", T.IntegerType()),
        T.StructField("centroid_vec_id", T.LongType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("build_id", T.StringType()),
        T.StructField("directory_parts", T.IntegerType()),
    ]
)
DIRECTORY_SCHEMA = T.StructType().add("vec_id", "long").add("text", "string").add("cell", "integer").add("part", "integer")
#: Rows of the directory that share a folder, about: a lookup reads one of them.
DIRECTORY_ROWS = 1_000_000


class StaleIndex(RuntimeError):
    """The index was built on an earlier version of its vector table."""


def centroid_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact Euclidean distances of every row of ``x`` to every centroid.

    Rows are taken in chunks so that the difference array stays near
    ``_CHUNK_VALUES`` doubles whatever the number of cells.
    """
    out = np.empty((x.shape[0], centroids.shape[0]))
    step = max(1, _CHUNK_VALUES // max(1, centroids.shape[0] * centroids.shape[1]))
    for start in range(0, x.shape[0], step):
        block = x[start : start + step]
        diff = block[:, None, :] - centroids[None, :, :]
        out[start : start + step] = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    return out


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def assign_column(centroids: np.ndarray):
    """A pandas UDF: ``vec -> struct<cell, centroid_distance>`` (nearest centroid, ties low)."""
    ship_package()
    cents = np.asarray(centroids, dtype=np.float64)

    @F.pandas_udf("struct<cell:int,centroid_distance:double>")
    def assign(vecs: pd.Series) -> pd.DataFrame:
        if len(vecs) == 0:
            return pd.DataFrame({"cell": pd.Series([], dtype="int32"), "centroid_distance": pd.Series([], dtype="float64")})
        d = centroid_distances(_stack(vecs), cents)
        cell = np.argmin(d, axis=1)
        return pd.DataFrame({"cell": cell.astype(np.int32), "centroid_distance": d[np.arange(len(cell)), cell]})

    return assign


def probe_column(centroids: np.ndarray):
    """A pandas UDF: ``vec -> struct<cells, distances>``, all cells nearest first, ties low."""
    ship_package()
    cents = np.asarray(centroids, dtype=np.float64)

    @F.pandas_udf("struct<cells:array<int>,distances:array<double>>")
    def probe(vecs: pd.Series) -> pd.DataFrame:
        if len(vecs) == 0:
            return pd.DataFrame({"cells": [], "distances": []})
        d = centroid_distances(_stack(vecs), cents)
        order = np.argsort(d, axis=1, kind="stable")
        dist = np.take_along_axis(d, order, axis=1)
        return pd.DataFrame({"cells": list(order.astype(np.int32)), "distances": list(dist)})

    return probe


def first_rows_as_centroids(valid: DataFrame, n_cells: int, id_col: str = "vec_id", vec_col: str = "vec") -> DataFrame:
    """The ``n_cells`` valid rows with the smallest ids, numbered 0.. in id order."""
    top = valid.orderBy(id_col).limit(n_cells).select(id_col, vec_col)
    w = Window.orderBy(id_col)
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("cell"),
        F.col(id_col).alias("centroid_vec_id"),
        F.col(vec_col).cast("array<double>").alias("centroid"),
    )


@dataclass
class IvfIndex:
    spark: SparkSession
    path: str
    centroids: np.ndarray  # (cells, dim), small: bounded by the number of cells
    build_id: str | None
    directory_parts: int = 1

    @property
    def vectors_path(self) -> str:
        return f"{self.path}/vectors"

    @property
    def n_cells(self) -> int:
        return int(self.centroids.shape[0])

    # ---------------------------------------------------------------- build and open

    @staticmethod
    def build(
        spark: SparkSession,
        valid: DataFrame,
        path: str,
        centroids: DataFrame | None = None,
        n_cells: int = DEFAULT_CELLS,
        build_id: str | None = None,
        payload: tuple[str, ...] = ("text",),
    ) -> "IvfIndex":
        """Write the centroid table and the vectors partitioned by their cell.

        ``valid`` holds ``vec_id``, ``vec`` and the payload, with valid vectors only.
        ``build_id`` ties the index to one build of its vector table.
        """
        path = path.rstrip("/")
        parts = 1 + valid.count() // DIRECTORY_ROWS
        if centroids is None:
            centroids = first_rows_as_centroids(valid, n_cells)
        rows = centroids.orderBy("cell").collect()
        if not rows:
            raise ValueError("no valid vectors to index")
        table = spark.createDataFrame(
            [(r["cell"], r["centroid_vec_id"], [float(x) for x in r["centroid"]], build_id, parts) for r in rows],
            CENTROIDS_SCHEMA,
        )
        table.coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")
        index = IvfIndex(spark, path, np.array([r["centroid"] for r in rows], dtype=np.float64), build_id, parts)
        assigned = index.assign(valid).select("vec_id", *payload, "vec", "cell", "centroid_distance")
        # One file or a few per cell, instead of one per cell and task.
        assigned.hint("rebalance", "cell").write.mode("overwrite").partitionBy("cell").parquet(index.vectors_path)
        if "text" in payload:
            index._list(index.vectors(), "overwrite")
        return index

    @staticmethod
    def open(spark: SparkSession, path: str, expect_build: str | None = None) -> "IvfIndex":
        path = path.rstrip("/")
        rows = spark.read.schema(CENTROIDS_SCHEMA).parquet(f"{path}/centroids").orderBy("cell").collect()
        build_id = rows[0]["build_id"] if rows else None
        if expect_build is not None and build_id != expect_build:
            raise StaleIndex(f"index at {path} was built on table build {build_id}, table is now {expect_build}")
        return IvfIndex(spark, path, np.array([r["centroid"] for r in rows], dtype=np.float64), build_id, rows[0]["directory_parts"] if rows else 1)

    # ---------------------------------------------------------------- directory

    def _part(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.directory_parts)).cast("int")

    def _list(self, rows: DataFrame, mode: str) -> None:
        """Enter ``rows`` (vec_id, text, cell) in the directory; of rows with equal texts the first by id finds the text."""
        entries = rows.select("vec_id", "text", F.col("cell").cast("int").alias("cell"))
        first = entries.filter(F.col("text").isNotNull()).groupBy("text").agg(F.min(F.struct("vec_id", "cell")).alias("_first"))
        words = first.select("_first.vec_id", "text", "_first.cell")
        for name, listed, key in (("ids", entries, "vec_id"), ("words", words, "text")):
            placed = listed.withColumn("part", self._part(key)).hint("rebalance", "part")
            placed.write.mode(mode).partitionBy("part").parquet(f"{self.path}/{name}")

    def _directory(self, name: str) -> DataFrame:
        return self.spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{self.path}/{name}")

    def entries(self) -> DataFrame:
        """Every indexed row's ``vec_id``, ``text`` and ``cell``."""
        return self._directory("ids").drop("part")

    def words(self) -> DataFrame:
        """Every indexed text with the smallest ``vec_id`` that has it, and that row's ``cell``."""
        first = self._directory("words").groupBy("text").agg(F.min(F.struct("vec_id", "cell")).alias("_first"))
        return first.select("text", "_first.vec_id", "_first.cell")

    def located(self, vec_id: int | None = None, text: str | None = None) -> DataFrame:
        """The directory's entries for one id or one text, read from the part that may hold them."""
        name, key, value = ("words", "text", text) if vec_id is None else ("ids", "vec_id", vec_id)
        wanted = F.lit(value).cast(DIRECTORY_SCHEMA[key].dataType)
        part = self.spark.range(1).select(self._part(wanted)).first()[0]
        return self._directory(name).filter((F.col("part") == part) & (F.col(key) == wanted)).drop("part")

    def stored_vector(self, vec_id: int | None = None, text: str | None = None) -> list[float] | None:
        """The vector of row ``vec_id``, or of the first row by id with ``text``; None if there is none."""
        entry = self.located(vec_id, text).orderBy("vec_id").first()
        if entry is None:
            return None
        row = self.vectors().filter((F.col("cell") == entry["cell"]) & (F.col("vec_id") == entry["vec_id"])).select("vec").first()
        return [float(x) for x in row["vec"]]

    # ---------------------------------------------------------------- row operations

    def assign(self, df: DataFrame, vec_col: str = "vec") -> DataFrame:
        """Add ``cell`` and ``centroid_distance`` (to the nearest centroid, ties to the lower cell)."""
        a = assign_column(self.centroids)(F.col(vec_col))
        return df.withColumn("_a", a).select("*", "_a.cell", "_a.centroid_distance").drop("_a")

    def probes(self, df: DataFrame, vec_col: str) -> DataFrame:
        """Add ``cells`` and ``cell_distances``: every cell in probe order, nearest first."""
        p = probe_column(self.centroids)(F.col(vec_col))
        return df.withColumn("_p", p).select(
            "*", F.col("_p.cells").alias("cells"), F.col("_p.distances").alias("cell_distances")
        ).drop("_p")

    def vectors(self) -> DataFrame:
        return self.spark.read.parquet(self.vectors_path)

    def append(self, new_valid: DataFrame, payload: tuple[str, ...] = ("text",)) -> DataFrame:
        """Place vectors appended after the build into their nearest existing cell.

        Centroids are not recomputed. Ids already indexed are skipped, so a retried
        append adds nothing. Returns the appended ``(vec_id, cell)`` rows.
        """
        fresh = new_valid.join(self.vectors().select("vec_id"), "vec_id", "left_anti")
        assigned = self.assign(fresh).select("vec_id", *payload, "vec", "cell", "centroid_distance")
        assigned = assigned.checkpoint(eager=True)
        assigned.write.mode("append").partitionBy("cell").parquet(self.vectors_path)
        if "text" in payload:
            self._list(assigned, "append")
        return assigned.select("vec_id", "cell")

    def cell_stats(self) -> DataFrame:
        """Per cell: member count and mean and largest distance to the centroid.

        Every cell gets a row. A cell can be empty when its centroid repeats an
        earlier centroid's vector: ties go to the lower cell.
        """
        stats = self.vectors().groupBy("cell").agg(
            F.count(F.lit(1)).alias("n_vectors"),
            F.avg("centroid_distance").alias("mean_distance"),
            F.max("centroid_distance").alias("max_distance"),
        )
        cells = self.spark.range(self.n_cells).select(F.col("id").cast("int").alias("cell"))
        return cells.join(stats, "cell", "left").select(
            "cell",
            F.coalesce("n_vectors", F.lit(0).cast("bigint")).alias("n_vectors"),
            "mean_distance",
            "max_distance",
        )

    # ---------------------------------------------------------------- search

    def probed_cells(self, query: np.ndarray, nprobe: int) -> list[int]:
        d = centroid_distances(np.asarray(query, dtype=np.float64)[None, :], self.centroids)[0]
        return [int(c) for c in np.argsort(d, kind="stable")[:nprobe]]

    def search(self, query, k: int = 3, nprobe: int = DEFAULT_NPROBE) -> DataFrame:
        """Top-k of one query vector among the vectors of its ``nprobe`` nearest cells."""
        if not 1 <= nprobe <= self.n_cells:
            raise ValueError(f"nprobe must be 1..{self.n_cells}")
        cells = self.probed_cells(np.asarray(query), nprobe)
        members = self.vectors().filter(F.col("cell").isin(cells)).select("vec_id", "text", "vec", "cell")
        scored = members.withColumn("distance", l2_distance(F.col("vec"), vector_literal(list(query))))
        top = scored.orderBy("distance", "vec_id").limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy("distance", "vec_id")).cast("int"))

    def search_batch(
        self, queries: DataFrame, k: int = 3, nprobe: int = DEFAULT_NPROBE, exclude_self: bool = False,
        payload: tuple[str, ...] = ("text",),
    ) -> DataFrame:
        """Top-k for every ``(q_id, q_vec)`` row among the vectors of its nearest cells."""
        if not 1 <= nprobe <= self.n_cells:
            raise ValueError(f"nprobe must be 1..{self.n_cells}")
        # The block search reads the probed cells twice (sizes, then rows): fix them once.
        probed = self.probes(queries, "q_vec").select(
            "q_id", "q_vec", F.explode(F.slice("cells", 1, nprobe)).alias("cell")
        ).checkpoint(eager=True)
        return top_k_blocked(
            probed, self.vectors(), k, payload=payload, group="cell", exclude_self=exclude_self
        ).drop("cell")

    def search_batch_exact(self, queries: DataFrame, k: int = 3, first_probe: int = 2, exclude_self: bool = False) -> DataFrame:
        """Exact top-k for every query, visiting only cells that can still hold a winner.

        Round one searches each query's ``first_probe`` nearest cells and finds its
        k-th distance d_k. A cell whose lower bound ``max(0, d(q, centroid) - radius)``
        exceeds d_k cannot hold a closer vector, so round two searches only the other
        cells whose bound is at most d_k. The result equals exhaustive search; how much
        it saves depends on how well the cells separate the data.
        """
        first_probe = max(1, min(first_probe, self.n_cells))
        radius = self.cell_stats().select("cell", F.col("max_distance").alias("_radius"))
        # Both rounds read each query's probe order: compute it once.
        probed = self.probes(queries, "q_vec").checkpoint(eager=True)
        cells = probed.select(
            "q_id", "q_vec", F.posexplode(F.arrays_zip("cells", "cell_distances")).alias("_pos", "_c")
        ).select("q_id", "q_vec", "_pos", F.col("_c.cells").alias("cell"), F.col("_c.cell_distances").alias("_dc"))
        vectors = self.vectors()
        first = top_k_blocked(
            cells.filter(F.col("_pos") < first_probe), vectors, k, payload=(), group="cell", exclude_self=exclude_self
        )
        kth = first.groupBy("q_id").agg(
            F.max("distance").alias("_dk"), F.count(F.lit(1)).alias("_found")
        )
        rest = (
            cells.filter(F.col("_pos") >= first_probe)
            .join(F.broadcast(radius), "cell")
            .join(kth, "q_id", "left")
            .filter(
                (F.coalesce(F.col("_found"), F.lit(0)) < k)
                | (lower_bound(F.col("_dc"), F.col("_radius")) <= F.col("_dk") + F.lit(1e-9))
            )
        )
        second = top_k_blocked(
            rest.select("q_id", "q_vec", "cell"), vectors, k, payload=(), group="cell", exclude_self=exclude_self
        )
        both = first.unionByName(second)
        w = Window.partitionBy("q_id").orderBy("distance", "vec_id")
        return both.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).drop("cell")


def new_build_id() -> str:
    return uuid.uuid4().hex
