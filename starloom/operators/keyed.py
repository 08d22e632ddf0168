"""Keyed tables on plain Parquet: create-if-absent, align-by-name and insert-or-ignore.

A keyed table is a Parquet folder partitioned by ``load_id``, to which loads only
append. Stored rows are never updated or replaced: a load adds the keys that are not
stored yet, found with an anti join on the key columns, so a rerun never doubles
anything. Only those columns are scanned, and only of loads whose key filter may hold
one of the new keys. A table has one writer at a time, like the daily job that feeds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.key_filters import KeyFilters

LOAD_COL = "load_id"
REASON_COL = "reason"
OUT_OF_RANGE = "out_of_range"


class UnknownColumn(ValueError):
    """A source frame has a column the target table does not know."""


def fits(c: Column, data_type: T.DataType) -> Column:
    """True when ``c`` is NULL or converts to ``data_type`` without loss."""
    return c.isNull() | c.try_cast(data_type).isNotNull()


def align_by_name(
    source: DataFrame,
    target: T.StructType,
    key: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Match ``source`` columns to ``target`` by name and cast them to its types.

    Returns ``(aligned, rejected)``. ``aligned`` has the target's columns in target
    order (plus ``carry`` columns, passed through for later ordering); a target column
    the source lacks is a typed NULL. A row whose key is NULL, or whose value does not
    fit its target type, goes to ``rejected`` with a ``reason`` instead. A source
    column unknown to the target (and not carried) raises :class:`UnknownColumn`.
    """
    known = {f.name for f in target.fields} | set(carry)
    unknown = [c for c in source.columns if c not in known]
    if unknown:
        raise UnknownColumn(f"source columns not in the target table: {unknown}")
    present = set(source.columns)
    casts = []
    reason = None
    for name in key:
        if name in present:
            test = F.col(name).isNull()
        else:
            test = F.lit(True)
        reason = (reason if reason is not None else F).when(test, F.lit(f"null_{name}"))
    for field in target.fields:
        if field.name in present:
            src = F.col(field.name)
            casts.append(src.try_cast(field.dataType).alias(field.name))
            bad = ~fits(src, field.dataType)
            reason = (reason if reason is not None else F).when(bad, F.lit(OUT_OF_RANGE))
        else:
            casts.append(F.lit(None).cast(field.dataType).alias(field.name))
    tagged = source.withColumn(REASON_COL, reason if reason is not None else F.lit(None).cast("string"))
    aligned = tagged.filter(F.col(REASON_COL).isNull()).select(*casts, *[F.col(c) for c in carry])
    rejected = tagged.filter(F.col(REASON_COL).isNotNull())
    return aligned, rejected


class KeyedTable:
    """A Parquet table with a primary key, written one load partition at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = tuple(key)
        load = T.StructField(LOAD_COL, T.StringType())
        self._stored = T.StructType([*schema.fields, load])
        self.key_filters = KeyFilters(spark, f"{self.path}_key_filters", self.key, load)

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}_quarantine"

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(self.path)

    def exists(self) -> bool:
        try:
            self._scan()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return False
            raise
        return True

    def create_if_absent(self) -> bool:
        """Create the empty table when absent; an existing table is left untouched."""
        if self.exists():
            return False
        empty = self.spark.createDataFrame([], self._stored)
        empty.write.mode("ignore").partitionBy(LOAD_COL).parquet(self.path)
        return True

    def read(self) -> DataFrame:
        """Every stored row, table columns only."""
        return self._scan().select(*self.schema.fieldNames())

    def read_loads(self) -> DataFrame:
        """Every stored row with the ``load_id`` that inserted it."""
        return self._scan()

    def stored_keys(self, among: DataFrame) -> DataFrame:
        """Stored keys, of all loads that may hold one of the keys in ``among``."""
        return self.key_filters.relevant(self._scan(), among).select(*self.key)

    def append_loads(self, rows: DataFrame) -> None:
        """Append rows carrying a ``load_id`` column; nothing stored before is touched.

        ``rows`` are read more than once, so they must not depend on the table itself.
        """
        self.key_filters.add(rows)
        rows.write.mode("append").partitionBy(LOAD_COL).parquet(self.path)

    def quarantine(self, rejected: DataFrame) -> None:
        """Keep rejected rows (with their ``load_id``) aside; a row that a load has there already is not doubled."""
        schema = T.StructType([f for f in rejected.schema.fields if f.name != LOAD_COL])
        try:
            old = self.read_quarantine(schema)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        else:
            old = old.distinct().alias("old")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rejected.columns]
            rejected = rejected.alias("new").join(old, same, "left_anti")
        rejected.write.mode("append").partitionBy(LOAD_COL).parquet(self.quarantine_path)

    def read_quarantine(self, schema: T.StructType) -> DataFrame:
        stored = T.StructType(list(schema.fields) + [T.StructField(LOAD_COL, T.StringType())])
        return self.spark.read.schema(stored).parquet(self.quarantine_path)

    def first_rows(self, source: DataFrame, order: Sequence[str]) -> DataFrame:
        """The first row of each key in ``order``.

        ``min_by`` is a partial aggregate, so a key holding a large share of the rows is
        reduced on the map side before the shuffle.
        """
        cols = self.schema.fieldNames()
        first = source.groupBy(*self.key).agg(
            F.min_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("_row")
        )
        return first.select("_row.*")

    def insert_or_ignore(self, source: DataFrame, load_id: str, order: Sequence[str]) -> DataFrame:
        """Append the first row of every new key as load ``load_id``; stored rows win.

        ``source`` must be aligned to the table (no NULL keys). Keys are compared with the
        whole table, this load's earlier rows included, so running a load again keeps
        what it stored and adds only what is new.
        """
        first = self.first_rows(source, order).checkpoint(eager=True)  # read by the filters, then by the join
        # The new rows are computed from the table itself; a checkpoint fixes them
        # before the table changes.
        fresh = first.join(self.stored_keys(first), list(self.key), "left_anti").checkpoint(eager=True)
        self.append_loads(fresh.withColumn(LOAD_COL, F.lit(load_id)))
        return fresh

    def seed_from(self, rows: DataFrame, load_id: str = "seed") -> None:
        """Store existing rows as one load, e.g. a table moved from another system."""
        self.append_loads(rows.select(*self.schema.fieldNames(), F.lit(load_id).alias(LOAD_COL)))
