"""Neighbouring rows and unbroken runs in long ordered histories.

Rows carry a global position from ``with_row_number``. Work is cut into slices of
positions rather than by key, so a key that holds a third of all rows is spread over
many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 100_000


def _slice(position: Column, slice_rows: int) -> Column:
    return F.floor(position / F.lit(slice_rows))


def with_neighbour(
    df: DataFrame, position: str, columns: Sequence[str], name: str, after: bool = False, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add ``name``: ``columns`` of the row one position before (or ``after``), as a struct.

    ``position`` is unique and has no gaps. The row on either side of a slice's border
    is copied into the slice that needs it. The first (or last) row gets NULL.
    """
    at = F.col(position)
    needed_by = at - 1 if after else at + 1
    homes = F.array_distinct(F.array(_slice(at, slice_rows), _slice(needed_by, slice_rows)))
    copied = df.withColumn("_slice", F.explode(homes))
    beside = F.lead if after else F.lag
    w = Window.partitionBy("_slice").orderBy(position)
    found = copied.withColumn(name, beside(F.struct(*columns)).over(w))
    return found.filter(F.col("_slice") == _slice(at, slice_rows)).drop("_slice")


def unbroken_runs(
    df: DataFrame, keys: Sequence[str], position: str, columns: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Per key, the longest runs of rows whose positions follow one another.

    ``df`` has at most one row per key and position. Returns the keys, ``first`` and
    ``last`` (structs of the position and ``columns``) and ``n_rows``. Runs are found
    within slices; only those that touch a slice's border are then joined up.
    """
    at = F.col(position)
    ends = F.struct(position, *columns)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(position)
    pieces = (
        df.withColumn("_slice", _slice(at, slice_rows))
        .withColumn("_run", at - F.row_number().over(in_slice))
        .groupBy(*keys, "_slice", "_run")
        .agg(F.min(ends).alias("first"), F.max(ends).alias("last"), F.count(F.lit(1)).alias("n_rows"))
        .select(*keys, "first", "last", "n_rows")
    )
    first_at, last_at = F.col(f"first.{position}"), F.col(f"last.{position}")
    at_border = (F.pmod(first_at, F.lit(slice_rows)) == 0) | (F.pmod(last_at, F.lit(slice_rows)) == slice_rows - 1)
    in_order = Window.partitionBy(*keys).orderBy(first_at)
    gap = F.coalesce(F.lag(last_at).over(in_order) != first_at - 1, F.lit(True))
    joined = (
        pieces.filter(at_border)
        .withColumn("_gap", gap.cast("int"))
        .withColumn("_run", F.sum("_gap").over(in_order))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows"))
        .drop("_run")
    )
    return pieces.filter(~at_border).unionByName(joined)
