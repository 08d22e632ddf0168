"""Threshold ETL of the galaxy catalogue.

The daily job samples a run's feed batch, keeps galaxies strictly nearer than the
run's threshold, inserts only names the keyed table does not hold yet, and prints
the whole table sorted by distance. The functions below are that job and the audits
and reports around it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import fold_name
from starloom.operators import galaxy as G
from starloom.operators.keyed import LOAD_COL, KeyedTable, align_by_name
from starloom.operators.ordering import sample_exact_n as _sample_exact_n
from starloom.operators.ordering import sample_exact_n_per_group, with_row_number
from starloom.schemas import FEED_SCHEMA, GALAXY_KEY, GALAXY_SCHEMA, RUNS_SCHEMA
from starloom.sources.tables import check_every_file, read_table, table_path

# Thresholds of the sequence load: strict comparison, a reload, a lower and a higher one.
SEQUENCE_THRESHOLDS = (200000, 500000, 100000, 1000000)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "galaxy_feed"), FEED_SCHEMA)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "etl_runs"), RUNS_SCHEMA)


def read_galaxies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "galaxy_data"), GALAXY_SCHEMA)


def galaxy_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed galaxy table stored at ``path``."""
    return KeyedTable(spark, path, GALAXY_SCHEMA, GALAXY_KEY)


# ---------------------------------------------------------------- reports over tables


def report(table: DataFrame) -> DataFrame:
    """The run report: every row, numbered by distance (NULLs last), ties by name."""
    order = [F.col("distance_from_milkyway").asc_nulls_last(), F.col("name").asc()]
    numbered = with_row_number(table, order, "row_no")
    return numbered.select("row_no", *GALAXY_SCHEMA.fieldNames())


def extract_galaxy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalogue records under the declared feed schema, repeats included.

    Every file of the feed must hold every declared column.
    """
    feed = read_feed(spark, folder)
    check_every_file(feed, feed.columns)
    return feed


def dedupe_feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id, collapsing redelivered copies."""
    return G.dedupe_records(read_feed(spark, folder))


def quarantine_galaxy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that cannot enter the keyed table, with the first reason."""
    return G.quarantine_records(read_feed(spark, folder))


def filter_below(spark: SparkSession, folder: str, threshold: float = G.DEFAULT_THRESHOLD) -> DataFrame:
    """Feed rows strictly nearer than ``threshold``; equal and NULL distances are dropped."""
    return G.filter_below(read_feed(spark, folder), threshold)


def sample_exact_n(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, records)`` distinct feed records by seeded MD5 order."""
    records = G.dedupe_records(read_feed(spark, folder))
    sampled = _sample_exact_n(records, n, seed)
    return sampled.select("sample_rank", *FEED_SCHEMA.fieldNames())


def sample_exact_n_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's exact-size sample of its own batch, under the run's count and seed."""
    batch = G.dedupe_records(read_feed(spark, folder)).join(
        read_runs(spark, folder).select("run_id", "num_galaxies", "sample_seed"), "run_id"
    )
    sampled = sample_exact_n_per_group(batch, "run_id", "num_galaxies", "sample_seed")
    return sampled.select("run_id", "record_id", "sample_rank")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, names delivered more than once and the number of null names."""
    return G.key_violations(read_feed(spark, folder))


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the stored galaxy table."""
    return read_galaxies(spark, folder)


def galaxy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored galaxy table in report order, with ``row_no`` from 1."""
    return report(read_galaxies(spark, folder))


def load_audit_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run of the backfill from the stored table: batch, sampled, kept, inserted, ignored."""
    runs = read_runs(spark, folder)
    plan = G.plan_runs(read_feed(spark, folder), runs, read_galaxies(spark, folder).select("name"))
    return G.audit_runs(runs, plan)


def threshold_sequence_load(
    spark: SparkSession, folder: str, thresholds: Sequence[float] = SEQUENCE_THRESHOLDS
) -> DataFrame:
    """Table size after loading the whole feed, from empty, under each threshold in turn."""
    return G.sequence_sizes(read_feed(spark, folder), list(thresholds))


def ignored_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records of stored names with other values, which insert-or-ignore discards."""
    return G.revisions(read_feed(spark, folder), read_galaxies(spark, folder))


def name_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact names that differ only in case, white space or Unicode form."""
    feed_names = (
        G.dedupe_records(read_feed(spark, folder))
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_feed_rows"))
    )
    stored = read_galaxies(spark, folder).filter(F.col("name").isNotNull()).select(
        "name", F.lit(True).alias("in_table")
    )
    names = feed_names.join(stored, "name", "full_outer").select(
        "name",
        F.coalesce("n_feed_rows", F.lit(0).cast("bigint")).alias("n_feed_rows"),
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
    )
    folded = names.withColumn("folded_name", fold_name("name"))
    spelled = folded.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("folded_name")))
    return spelled.filter(F.col("_n") >= 2).select("folded_name", "name", "n_feed_rows", "in_table")


def late_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: distinct records, those that arrived after the run's day, and the worst delay.

    A record is late when it was fetched on or after midnight following the run's
    logical date; a run that sampled before its late records arrived loaded from an
    incomplete batch.
    """
    records = G.dedupe_records(read_feed(spark, folder)).select("record_id", "run_id", "fetched_at")
    runs = read_runs(spark, folder).select("run_id", "logical_date")
    joined = records.join(runs, "run_id")
    day_end = F.col("logical_date") + F.expr("INTERVAL 1 DAY")
    late = F.col("fetched_at") >= day_end
    delay = F.when(late, F.datediff(F.col("fetched_at"), F.col("logical_date")))
    per_run = joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return runs.join(per_run, "run_id").select("run_id", "logical_date", "n_records", "n_late", "max_delay_days")


def galaxy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every galaxy's versions: its values from one change to the next, to look up any date."""
    return G.version_history(read_feed(spark, folder))


def align_feed_columns(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align a feed-shaped frame to the galaxy table by name: ``(aligned, rejected)``.

    Rows with a value that does not fit its table type are rejected; keys are not
    checked here (loads check them).
    """
    return align_by_name(source, GALAXY_SCHEMA)


# ---------------------------------------------------------------- jobs that write


def load_feed_rows(table: KeyedTable, rows: DataFrame, load_id: str) -> DataFrame:
    """Quarantine unloadable rows, then insert-or-ignore the rest as one load."""
    carry = ("record_id", "run_id", "fetched_at")
    source = rows.select(*GALAXY_SCHEMA.fieldNames(), *carry)
    aligned, rejected = align_by_name(source, GALAXY_SCHEMA, key=GALAXY_KEY, carry=carry)
    table.quarantine(rejected.select("record_id", "run_id", "name", "reason", F.lit(load_id).alias("load_id")))
    return table.insert_or_ignore(aligned, load_id, order=G.ARRIVAL_ORDER)


def bootstrap(table: KeyedTable) -> DataFrame:
    """Create the typed keyed table when absent; an existing table keeps its rows."""
    table.create_if_absent()
    return table.read()


def insert_feed(table: KeyedTable, feed: DataFrame, load_id: str = "feed") -> DataFrame:
    """Insert-or-ignore the whole feed (one row per record) and return the table."""
    table.create_if_absent()
    load_feed_rows(table, G.dedupe_records(feed), load_id)
    return table.read()


@dataclass
class RunOutcome:
    table: DataFrame  # the keyed table after the run
    report: DataFrame  # the sorted read-back printed by the run


def run_threshold_load(
    table: KeyedTable, feed: DataFrame, runs: DataFrame, run_id: int | None = None, report_path: str | None = None
) -> RunOutcome:
    """One daily run: sample the run's batch, keep rows below its threshold, load new names.

    The run ends with the sorted read-back of the whole table; with ``report_path``
    that report is also written there.
    """
    table.create_if_absent()
    if run_id is None:
        run_id = runs.agg(F.min("run_id")).first()[0]
    run = runs.filter(F.col("run_id") == run_id).first()
    if run is None:
        raise ValueError(f"no run {run_id}")
    threshold = run["closeness_threshold"]
    if threshold is None:
        threshold = float(G.DEFAULT_THRESHOLD)
    batch = G.dedupe_records(feed.filter(F.col("run_id") == run_id))
    sampled = _sample_exact_n(batch, int(run["num_galaxies"]), int(run["sample_seed"]))
    kept = sampled.filter(F.col("name").isNotNull() & G.below(F.lit(float(threshold))))
    load_feed_rows(table, kept, f"run-{run_id}")
    final = table.read()
    printed = report(final)
    if report_path is not None:
        printed.write.mode("overwrite").parquet(report_path)
    return RunOutcome(table=final, report=printed)


def backfill(table: KeyedTable, feed: DataFrame, runs: DataFrame, label: str = "run") -> DataFrame:
    """Apply every run in run order and return the final table.

    All runs' inserts are appended together in one job, each under the load id
    ``<label>-<run_id>``. Names that the table holds are left alone, so a rerun adds
    only what arrived since.
    """
    table.create_if_absent()
    plan = G.plan_runs(feed, runs, table.read().select("name"))
    load = F.concat(F.lit(f"{label}-"), F.col("run_id").cast("string"))
    rejected = plan.rejected.select("record_id", "run_id", "name", "reason")
    table.quarantine(rejected.withColumn("load_id", load))
    inserted = plan.inserted.withColumn("load_id", load).drop("run_id").checkpoint(eager=True)
    table.append_loads(inserted)
    return table.read()


CATCH_UP_LABELS = ("on-time", "catch-up")


def catch_up(table: KeyedTable, feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply every run to what had arrived on its day, then again to all its records.

    Returns the final table with ``load_pass``: 1 or 2 for rows that these passes
    inserted, NULL for rows stored before. Late records can change a run's sample, but
    stored rows stay, and doing the second pass again adds nothing.
    """
    days = runs.select("run_id", "logical_date")
    on_time = feed.join(days, "run_id").filter(F.col("fetched_at") < F.col("logical_date") + F.expr("INTERVAL 1 DAY"))
    for label, batch in zip(CATCH_UP_LABELS, (on_time.select(*feed.columns), feed)):
        backfill(table, batch, runs, label)
    load_pass = F.lit(None).cast("int")
    for number, label in enumerate(CATCH_UP_LABELS, 1):
        load_pass = F.when(F.col(LOAD_COL).startswith(f"{label}-"), F.lit(number)).otherwise(load_pass)
    return table.read_loads().select(*GALAXY_SCHEMA.fieldNames(), load_pass.alias("load_pass"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states, over the input tables registered as views, what the query
# of the same name returns. Tests compare the Spark job with it.

_RECORDS = "select distinct on (record_id) * from galaxy_feed order by record_id"
_FITS_INT = (
    "(distance_from_milkyway is null or distance_from_milkyway between -2147483648 and 2147483647) "
    "and (distance_from_solarsystem is null or distance_from_solarsystem between -2147483648 and 2147483647)"
)
_TABLE_COLS = (
    "name, cast(distance_from_milkyway as integer) as distance_from_milkyway, "
    "cast(distance_from_solarsystem as integer) as distance_from_solarsystem, type_of_galaxy, characteristics"
)

EXTRACT_GALAXY_RECORDS_SQL = """
select record_id, run_id, fetched_at, name, distance_from_milkyway, distance_from_solarsystem,
       type_of_galaxy, characteristics
from galaxy_feed
"""

DEDUPE_FEED_REDELIVERIES_SQL = _RECORDS

QUARANTINE_GALAXY_RECORDS_SQL = f"""
select * from (
  select record_id, run_id, name,
         case when name is null then 'null_name'
              when not ({_FITS_INT}) then 'out_of_range' end as reason
  from ({_RECORDS})
) where reason is not null
"""

FILTER_BELOW_SQL = "select * from galaxy_feed where distance_from_milkyway < 500000"

SAMPLE_EXACT_N_SQL = f"""
select cast(row_number() over (order by md5('42:' || record_id::varchar), record_id) as integer) as sample_rank, *
from ({_RECORDS})
qualify sample_rank <= 20
"""

_PER_RUN_SAMPLE = f"""
select r.*, e.logical_date, e.closeness_threshold, e.num_galaxies,
       row_number() over (partition by r.run_id
                          order by md5(e.sample_seed::varchar || ':' || r.record_id::varchar), r.record_id) as rn
from ({_RECORDS}) r join etl_runs e using (run_id)
"""

SAMPLE_EXACT_N_PER_RUN_SQL = f"""
select run_id, record_id, cast(rn as integer) as sample_rank
from ({_PER_RUN_SAMPLE}) where rn <= num_galaxies
"""

CHECK_PRIMARY_KEY_SQL = f"""
with r as ({_RECORDS})
select run_id, name, 'duplicate' as violation, count(*) as n_rows
from r where name is not null group by run_id, name having count(*) > 1
union all
select run_id, null as name, 'null_key' as violation, count(*) as n_rows
from r where name is null group by run_id
"""

SCAN_TABLE_SQL = "select * from galaxy_data"

GALAXY_REPORT_SQL = """
select cast(row_number() over (order by distance_from_milkyway asc nulls last, name) as integer) as row_no, *
from galaxy_data
"""

# Rows every run inserts when all runs are applied in order to galaxy_data.
_BACKFILL_INSERTS = f"""
with s as (select * from ({_PER_RUN_SAMPLE}) where rn <= num_galaxies),
k as (select * from s where name is not null
        and distance_from_milkyway < coalesce(closeness_threshold, 500000) and {_FITS_INT}),
f as (select * from k qualify row_number() over (partition by name order by logical_date, run_id, fetched_at, record_id) = 1)
select * from f where not exists (select 1 from galaxy_data g where g.name = f.name)
"""

THRESHOLD_ETL_BACKFILL_SQL = f"""
select * from galaxy_data
union all
select {_TABLE_COLS} from ({_BACKFILL_INSERTS})
"""

LOAD_AUDIT_PER_RUN_SQL = f"""
with b as ({_PER_RUN_SAMPLE}),
s as (select * from b where rn <= num_galaxies),
k as (select * from s where name is not null
        and distance_from_milkyway < coalesce(closeness_threshold, 500000) and {_FITS_INT}),
i as ({_BACKFILL_INSERTS})
select e.run_id, e.logical_date,
       coalesce(bc.n, 0) as batch_rows, coalesce(sc.n, 0) as sampled_rows, coalesce(kc.n, 0) as kept_rows,
       coalesce(ic.n, 0) as inserted_rows, coalesce(kc.n, 0) - coalesce(ic.n, 0) as ignored_rows
from etl_runs e
left join (select run_id, count(*) as n from b group by run_id) bc using (run_id)
left join (select run_id, count(*) as n from s group by run_id) sc using (run_id)
left join (select run_id, count(*) as n from k group by run_id) kc using (run_id)
left join (select run_id, count(*) as n from i group by run_id) ic using (run_id)
"""

THRESHOLD_SEQUENCE_LOAD_SQL = """
with m as (select name, min(distance_from_milkyway) as d from galaxy_feed
           where name is not null and distance_from_milkyway is not null group by name),
t(step, threshold) as (values (1, 200000.0), (2, 500000.0), (3, 100000.0), (4, 1000000.0)),
c as (select step, threshold, max(threshold) over (order by step) as ceiling from t)
select cast(step as integer) as step, cast(threshold as double) as threshold,
       (select count(*) from m where m.d < c.ceiling) as rows_after
from c
"""

IGNORED_REVISIONS_SQL = f"""
select * from (
  select r.record_id, r.name, g.distance_from_milkyway as stored_distance_from_milkyway,
         r.distance_from_milkyway as feed_distance_from_milkyway,
         list_filter([
           case when r.distance_from_milkyway is distinct from g.distance_from_milkyway then 'distance_from_milkyway' end,
           case when r.distance_from_solarsystem is distinct from g.distance_from_solarsystem then 'distance_from_solarsystem' end,
           case when r.type_of_galaxy is distinct from g.type_of_galaxy then 'type_of_galaxy' end,
           case when r.characteristics is distinct from g.characteristics then 'characteristics' end
         ], lambda x: x is not null) as changed
  from ({_RECORDS}) r join galaxy_data g on r.name = g.name
) where len(changed) > 0
"""

NAME_VARIANT_REPORT_SQL = f"""
with f as (select name, count(*) as n from ({_RECORDS}) where name is not null group by name),
n as (select coalesce(f.name, g.name) as name, coalesce(f.n, 0) as n_feed_rows, g.name is not null as in_table
      from f full outer join (select name from galaxy_data where name is not null) g on f.name = g.name),
x as (select regexp_replace(regexp_replace(lower(nfc_normalize(name)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') as folded_name,
             name, n_feed_rows, in_table from n)
select folded_name, name, n_feed_rows, in_table from x
qualify count(*) over (partition by folded_name) >= 2
"""

LATE_FEED_RECORDS_SQL = f"""
select e.run_id, e.logical_date, count(*) as n_records,
       count(*) filter (where r.fetched_at >= e.logical_date + interval 1 day) as n_late,
       cast(max(case when r.fetched_at >= e.logical_date + interval 1 day
                     then datediff('day', e.logical_date, r.fetched_at) end) as integer) as max_delay_days
from ({_RECORDS}) r join etl_runs e using (run_id)
group by e.run_id, e.logical_date
"""

GALAXY_HISTORY_SQL = f"""
with r as (select *, struct_pack(a := distance_from_milkyway, b := distance_from_solarsystem,
                                 c := type_of_galaxy, d := characteristics) as vals
           from ({_RECORDS}) where name is not null),
m as (select *, case when row_number() over w = 1 or vals is distinct from lag(vals) over w then 1 else 0 end as starts
      from r window w as (partition by name order by fetched_at, record_id)),
n as (select *, sum(starts) over (partition by name order by fetched_at, record_id rows unbounded preceding) as version from m),
g as (select name, version, any_value(vals) as vals, min(fetched_at) as valid_from, count(*) as n_records from n group by name, version)
select name, cast(version as integer) as version, vals.a as distance_from_milkyway, vals.b as distance_from_solarsystem,
       vals.c as type_of_galaxy, vals.d as characteristics, valid_from,
       lead(valid_from) over (partition by name order by version) as valid_to, n_records
from g
"""
