"""The stored vector table: rebuilt or cleaned in one step, and idempotent bulk appends.

Each build of the table is a Parquet folder of ``(vec_id, text, vec)`` partitioned by
``batch_id``. A small list of finished builds says which one counts: the last. A build
enters the list once it is written whole, so readers see the old table or the new one
and never a part, even if the writing job stops halfway. An index belongs to one build,
so none built on an old table passes as current. An append adds only ids that the
table doesn't hold, so retrying a batch adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.vectors import is_valid_vector, vector_fault
from starloom.operators.ivf import IvfIndex, new_build_id
from starloom.plans.vectors import without_repeats
from starloom.schemas import EMBEDDING_DIM, VECTOR_TABLE_SCHEMA
from starloom.session import stored

BATCH_COL = "batch_id"
REBUILD_BATCH = "build"
BUILDS_SCHEMA = T.StructType().add("number", "long").add("build_id", "string")
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class VectorTable:
    """A vector table with one writer at a time. Earlier builds stay until :meth:`superseded` ones are removed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def builds_path(self) -> str:
        return f"{self.path}_builds"

    def _builds(self) -> list[T.Row]:
        """Finished builds, the current one last; one small row for each."""
        try:
            return self.spark.read.schema(BUILDS_SCHEMA).parquet(self.builds_path).orderBy("number").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise

    def build_id(self) -> str | None:
        """The current build; None before the first."""
        builds = self._builds()
        return builds[-1]["build_id"] if builds else None

    def superseded(self) -> list[str]:
        """Folders of builds that no new reader uses."""
        return [f"{self.path}/{b['build_id']}" for b in self._builds()[:-1]]

    def _publish(self, build: str) -> None:
        """Make a build the current one, by adding one file to the list."""
        row = self.spark.createDataFrame([(len(self._builds()), build)], BUILDS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.builds_path)

    def _write(self, rows: DataFrame, build: str, batch_id: str) -> None:
        typed = rows.select("vec_id", "text", F.col("vec").cast("array<float>").alias("vec"), F.lit(batch_id).alias(BATCH_COL))
        typed.write.mode("append").partitionBy(BATCH_COL).parquet(f"{self.path}/{build}")

    def read(self) -> DataFrame:
        """Every row of the current build; the frame keeps to it when the table is replaced."""
        build = self.build_id()
        if build is None:
            return self.spark.createDataFrame([], VECTOR_TABLE_SCHEMA)
        schema = T.StructType([*VECTOR_TABLE_SCHEMA, T.StructField(BATCH_COL, T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{build}").select(*VECTOR_TABLE_SCHEMA.fieldNames())

    def rebuild(self, source: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
        """Replace the table with the valid rows of ``source``, appended batches included; quarantine the others."""
        build = new_build_id()
        self._write(source.filter(is_valid_vector("vec", dim)), build, REBUILD_BATCH)
        bad = source.filter(~is_valid_vector("vec", dim)).select("vec_id", "text", vector_fault("vec", dim).alias("reason"))
        bad.write.parquet(f"{self.path}_quarantine/{build}")
        self._publish(build)
        return self.read()

    def remove_repeats(self) -> DataFrame:
        """Replace the table with one row for each text and vector, the first by id.

        Returns the rows that stay, with ``n_rows``, the number of rows that each stands for.
        """
        kept = stored(without_repeats(self.read()), "vectors-without-repeats")
        build = new_build_id()
        self._write(kept, build, REBUILD_BATCH)
        self._publish(build)
        return kept

    def read_quarantine(self) -> DataFrame:
        """What the last rebuild left out, and why."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{self.path}_quarantine/{self.build_id()}")

    def append(self, batch: DataFrame, batch_id: str, dim: int = EMBEDDING_DIM) -> DataFrame:
        """Append a batch of valid ``(vec_id, text, vec)`` rows in one write.

        Ids that are stored already are left out, so a retry adds nothing and another
        batch under the same ``batch_id`` replaces nothing.
        """
        if batch_id == REBUILD_BATCH:
            raise ValueError(f"batch id {REBUILD_BATCH!r} is reserved for rebuilds")
        invalid = batch.filter(~is_valid_vector("vec", dim)).limit(1).count()
        if invalid:
            raise ValueError("batch holds invalid vectors; check them with cast_fixed_vector first")
        build = self.build_id()
        if build is None:
            build = new_build_id()
            self._write(batch, build, batch_id)
            self._publish(build)
        else:
            self._write(batch.join(self.read().select("vec_id").distinct(), "vec_id", "left_anti"), build, batch_id)
        return self.read()

    def open_index(self, path: str) -> IvfIndex:
        """An index built on this table's current build; raises when it is stale."""
        return IvfIndex.open(self.spark, path, expect_build=self.build_id())
