"""Feed-side transforms of the threshold load: dedupe, key checks, quarantine, run plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.keyed import OUT_OF_RANGE, REASON_COL, fits
from starloom.operators.ordering import sample_exact_n_per_group, with_row_number
from starloom.operators.periods import with_neighbour
from starloom.schemas import GALAXY_SCHEMA

# Threshold, in light years, used when a run does not set one.
DEFAULT_THRESHOLD = 500000

NULL_NAME = "null_name"
DUPLICATE = "duplicate"
NULL_KEY = "null_key"

DISTANCES = ("distance_from_milkyway", "distance_from_solarsystem")
# Order in which a name's first row is chosen within one batch.
ARRIVAL_ORDER = ("fetched_at", "record_id")


def dedupe_records(feed: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id. Redeliveries are identical copies, so any copy will do.

    ``dropDuplicates`` plans a partial aggregate, so even a record copied many times
    is reduced before the shuffle.
    """
    return feed.dropDuplicates([key])


def fits_int(c: str | Column) -> Column:
    return fits(F.col(c) if isinstance(c, str) else c, T.IntegerType())


def record_fault() -> Column:
    """Why a feed record cannot enter the galaxy table, or NULL when it can."""
    out = F.when(F.col("name").isNull(), F.lit(NULL_NAME))
    return out.when(~fits_int(DISTANCES[0]) | ~fits_int(DISTANCES[1]), F.lit(OUT_OF_RANGE))


def quarantine_records(feed: DataFrame) -> DataFrame:
    """Distinct records with a fault and its reason; clean records do not appear."""
    tagged = dedupe_records(feed).withColumn(REASON_COL, record_fault())
    return tagged.filter(F.col(REASON_COL).isNotNull()).select("record_id", "run_id", "name", REASON_COL)


def below(threshold: float | int | Column, column: str = "distance_from_milkyway") -> Column:
    """Strictly below the threshold; NULL values and equal values fail.

    Kept as a plain comparison so that Catalyst pushes it into the Parquet scan.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.col(column).isNotNull() & (F.col(column) < t)


def filter_below(feed: DataFrame, threshold: float | int = DEFAULT_THRESHOLD) -> DataFrame:
    return feed.filter(below(threshold))


def key_violations(feed: DataFrame) -> DataFrame:
    """Per run: names delivered more than once, and the count of null names."""
    records = dedupe_records(feed)
    dups = (
        records.filter(F.col("name").isNotNull())
        .groupBy("run_id", "name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select("run_id", "name", F.lit(DUPLICATE).alias("violation"), "n_rows")
    )
    nulls = (
        records.filter(F.col("name").isNull())
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("run_id", F.lit(None).cast("string").alias("name"), F.lit(NULL_KEY).alias("violation"), "n_rows")
    )
    return dups.unionByName(nulls)


def loadable(rows: DataFrame) -> Column:
    """Named rows whose distances fit the table's int columns."""
    return F.col("name").isNotNull() & fits_int(DISTANCES[0]) & fits_int(DISTANCES[1])


def to_table_row(rows: DataFrame, *extra: str) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in GALAXY_SCHEMA.fields]
    return rows.select(*cols, *[F.col(c) for c in extra])


@dataclass
class RunPlan:
    """What every threshold run reads, samples, keeps, rejects and inserts."""

    batch_counts: DataFrame  # one row per run: its distinct records
    sampled: DataFrame  # the run's exact-size sample
    kept: DataFrame  # sampled rows below the run's threshold that fit the table
    rejected: DataFrame  # sampled rows below the threshold that do not fit
    inserted: DataFrame  # the rows each run adds, with their run_id


def plan_runs(feed: DataFrame, runs: DataFrame, stored_names: DataFrame) -> RunPlan:
    """Apply every run in (logical_date, run_id) order, computed in one parallel plan.

    Run r inserts name n exactly when n is not stored and r is the first run whose
    kept rows hold n; the row inserted is that run's earliest arrival of n. So the
    sequential result is a per-name minimum over (logical_date, run_id, fetched_at,
    record_id), a partial aggregate, followed by one anti join with the stored names.
    """
    run_cols = runs.select("run_id", "logical_date", "closeness_threshold", "num_galaxies", "sample_seed")
    batch = dedupe_records(feed).join(run_cols, "run_id")
    batch_counts = batch.groupBy("run_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    # The samples are at most the runs' sizes summed; fixing them once keeps the
    # ranking from being recomputed by every step that reads them.
    sampled = sample_exact_n_per_group(batch, "run_id", "num_galaxies", "sample_seed").checkpoint(eager=True)
    threshold = F.coalesce(F.col("closeness_threshold"), F.lit(float(DEFAULT_THRESHOLD)))
    candidates = sampled.filter(F.col("name").isNotNull() & below(threshold))
    kept = candidates.filter(loadable(candidates))
    rejected = candidates.filter(~loadable(candidates)).withColumn(REASON_COL, record_fault())
    order = F.struct(*[F.col(c) for c in ("logical_date", "run_id", *ARRIVAL_ORDER)])
    cols = [f.name for f in GALAXY_SCHEMA.fields]
    first = kept.groupBy("name").agg(F.min_by(F.struct(*cols, "run_id"), order).alias("_row")).select("_row.*")
    inserted = to_table_row(first.join(stored_names.select("name"), "name", "left_anti"), "run_id")
    return RunPlan(
        batch_counts=batch_counts, sampled=sampled, kept=kept, rejected=rejected, inserted=inserted
    )


def audit_runs(runs: DataFrame, plan: RunPlan) -> DataFrame:
    """Per run: rows in the batch, sampled, kept, inserted as new names and ignored."""

    def per_run(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    counts = runs.select("run_id", "logical_date").join(plan.batch_counts, "run_id", "left")
    for df, name in (
        (plan.sampled, "sampled_rows"),
        (plan.kept, "kept_rows"),
        (plan.inserted, "inserted_rows"),
    ):
        counts = counts.join(per_run(df, name), "run_id", "left")
    zero = F.lit(0).cast("bigint")
    filled = counts.select(
        "run_id",
        "logical_date",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("batch_rows", "sampled_rows", "kept_rows", "inserted_rows")],
    )
    return filled.withColumn("ignored_rows", F.col("kept_rows") - F.col("inserted_rows"))


def revisions(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed records of stored names whose values differ from the stored row.

    NULL equals NULL and differs from any value; ``changed`` lists the differing
    columns in table order.
    """
    f = dedupe_records(feed).alias("f")
    s = stored.alias("s")
    joined = f.join(s, F.col("f.name") == F.col("s.name"))
    compared = [c for c in GALAXY_SCHEMA.fieldNames() if c != "name"]
    flags = [F.when(~F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in compared]
    out = joined.select(
        F.col("f.record_id").alias("record_id"),
        F.col("f.name").alias("name"),
        F.col("s.distance_from_milkyway").alias("stored_distance_from_milkyway"),
        F.col("f.distance_from_milkyway").alias("feed_distance_from_milkyway"),
        F.array_compact(F.array(*flags)).alias("changed"),
    )
    return out.filter(F.size("changed") > 0)


def version_history(feed: DataFrame) -> DataFrame:
    """Per name, one row for each period in which its values stayed the same.

    Records are taken by arrival, one per record id; null names are left out. A version
    starts with the name's first record and wherever a value differs from the record
    before (NULL equals NULL), and ends where the next one starts. Records are compared
    by their global position, so no task holds all records of one name.
    """
    values = [c for c in GALAXY_SCHEMA.fieldNames() if c != "name"]
    records = dedupe_records(feed.filter(F.col("name").isNotNull())).select("name", *values, *ARRIVAL_ORDER)
    placed = with_row_number(records, [F.col(c) for c in ("name", *ARRIVAL_ORDER)], "_at", "bigint")
    compared = with_neighbour(placed, "_at", ["name", *values], "_before")
    starts = compared.filter(~F.struct("name", *values).eqNullSafe(F.col("_before"))).drop("_before")
    starts = with_row_number(starts, [F.col("_at")], "_start", "bigint")
    bounded = with_neighbour(starts, "_start", ["name", "_at", "fetched_at"], "_next", after=True)
    first = starts.groupBy("name").agg(F.min("_start").alias("_first"))
    n_records = F.coalesce(F.col("_next._at"), F.lit(placed.count() + 1)) - F.col("_at")
    return bounded.join(first, "name").select(
        "name",
        (F.col("_start") - F.col("_first") + 1).cast("int").alias("version"),
        *values,
        F.col("fetched_at").alias("valid_from"),
        F.when(F.col("_next.name") == F.col("name"), F.col("_next.fetched_at")).alias("valid_to"),
        n_records.alias("n_records"),
    )


def sequence_sizes(feed: DataFrame, thresholds: list[float]) -> DataFrame:
    """Table size after loading the whole feed under each threshold in turn.

    Loads never delete, so after step i the table holds every name with some row
    below the largest threshold so far: one aggregation of each name's smallest
    distance answers all steps.
    """
    if not thresholds:
        raise ValueError("at least one threshold is needed")
    per_name = (
        feed.filter(F.col("name").isNotNull() & F.col("distance_from_milkyway").isNotNull())
        .groupBy("name")
        .agg(F.min("distance_from_milkyway").alias("_min"))
    )
    running, ceilings = float("-inf"), []
    for t in thresholds:
        running = max(running, float(t))
        ceilings.append(running)
    counts = per_name.agg(
        *[F.count(F.when(F.col("_min") < F.lit(c), 1)).alias(f"_s{i}") for i, c in enumerate(ceilings)]
    )
    steps = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(float(t)).alias("threshold"),
                F.col(f"_s{i}").cast("bigint").alias("rows_after"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return counts.select(F.inline(steps))
