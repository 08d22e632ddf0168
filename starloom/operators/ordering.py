"""Global row numbers and exact-size samples without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.sampling import sample_key

#: Hexadecimal digits by which sample keys are counted: at most 65,536 counts.
KEY_DIGITS = 4
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no", number_type: str = "int") -> DataFrame:
    """Number rows 1..n in ``order``, which must be a total order.

    The frame is range-partitioned and sorted (one shuffle), each row gets its
    partition and in-partition position, and per-partition counts (one row per
    partition) give each partition's offset. The tagged frame is checkpointed so that
    both branches see the same partition contents, even after a lost executor.
    """
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted frame: a size bound known before the join.
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast(number_type)).drop(
        "_rid", "_part", "_offset"
    )


def sample_exact_n(
    df: DataFrame, n: int, seed: int, id_col: str = "record_id", rank_col: str = "sample_rank"
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with the smallest seeded keys, ranked from 1.

    ``df`` must hold one row per ``id_col``. Counts of the keys' first digits tell which
    rows can be among the n smallest, so only the ids of those are sorted, and a filter on
    the id keeps all others out of what is computed after.
    """
    if n < 0:
        raise ValueError(f"sample size must be at least 0, got {n}")
    key = sample_key(seed, id_col)
    digits = F.substring(key, 1, KEY_DIGITS)
    counts = df.groupBy(digits.alias("_digits")).agg(F.count(F.lit(1)).alias("_n")).orderBy("_digits").collect()
    reached = accumulate(row["_n"] for row in counts)
    last = next((row["_digits"] for row, total in zip(counts, reached) if total >= n), None)
    near = df if last is None else df.filter(digits <= last)
    keys = near.select(id_col, key.alias("_key"))
    ranked = with_row_number(keys, [F.col("_key"), F.col(id_col)], rank_col).filter(F.col(rank_col) <= n)
    return near.join(ranked.drop("_key"), id_col)


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "row_no",
    number_type: str = "int",
    size_name: str | None = None,
) -> DataFrame:
    """Number rows 1..n within each group in ``order`` (a total order within groups).

    With ``size_name``, a column of that name holds n. No group column may be null.

    Like :func:`with_row_number`, but a group may span many range partitions: each
    (partition, group) pair contributes its row count, and a group's offset in a
    partition is the sum of its counts in earlier partitions. No group is ever
    gathered into one task, however large.
    """
    keys = [F.col(c) for c in group_cols]
    tagged = df.orderBy(*keys, *order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS).alias("_part")
    local = F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    stats = tagged.groupBy(part, *keys).agg(F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if size_name:
        stats = stats.withColumn(size_name, F.sum("_n").over(Window.partitionBy(*keys)))
    stats = stats.drop("_n")
    numbered = tagged.withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS)).join(
        stats, ["_part", *group_cols]
    )
    row_no = F.col("_offset") + local - F.col("_first") + 1
    return numbered.withColumn(name, row_no.cast(number_type)).drop("_rid", "_part", "_offset", "_first")


def sample_exact_n_per_group(
    df: DataFrame, group_col: str, n_col: str, seed_col: str, id_col: str = "record_id", rank_col: str = "sample_rank"
) -> DataFrame:
    """Per group, the ``n_col`` rows with the smallest keys under the group's own seed.

    ``df`` holds one row per id. Ids are numbered across range partitions, so no task
    holds a whole group, and the other columns are joined to the sampled ids.
    """
    keys = df.select(group_col, id_col, F.col(n_col).alias("_size"), sample_key(F.col(seed_col), id_col).alias("_key"))
    ranked = with_group_row_number(keys, [group_col], [F.col("_key"), F.col(id_col)], rank_col)
    return df.join(ranked.filter(F.col(rank_col) <= F.col("_size")).select(id_col, rank_col), id_col)
