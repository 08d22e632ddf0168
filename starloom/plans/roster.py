"""The crew-roster report over fetched JSON responses.

Each fetched body is parsed once. A payload is usable when the request got a status
below 400 and its body is a JSON object whose ``number`` is a JSON integer in int
range and whose ``people`` is an array; otherwise the fixed fallback payload takes
its place. The report prints one line per listed person, then the headcount line
with the number the payload reports (never a count of the list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import roster as R
from starloom.operators.ordering import with_row_number
from starloom.operators.periods import unbroken_runs
from starloom.schemas import REPORT_LINES_SCHEMA, ROSTER_PAYLOADS_SCHEMA
from starloom.session import new_workspace
from starloom.sources.http import TransportFactory, fetch_and_store
from starloom.sources.tables import read_table, table_path


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "roster_payloads"), ROSTER_PAYLOADS_SCHEMA)


def parse(payloads: DataFrame) -> DataFrame:
    """Add ``parsed``, ``number`` and ``people`` read from one parse of ``body``.

    Of a key that an object repeats, the last value counts. Spark rejects such objects
    unless its session allows them, so this turns that setting on.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    with_v = payloads.withColumn("_v", R.parse_body("body"))
    return with_v.withColumn("parsed", R.is_object(F.col("_v"))).withColumn(
        "number", R.int_field(F.col("_v"), "$.number")
    ).withColumn("people", R.people_field(F.col("_v"))).drop("_v")


def failure_reason() -> F.Column:
    """The first reason a parsed payload falls back, or ``ok``."""
    return (
        F.when(F.col("status").isNull(), F.lit(R.TRANSPORT_ERROR))
        .when(F.col("status") >= 400, F.lit(R.HTTP_STATUS))
        .when(~F.col("parsed"), F.lit(R.MALFORMED_BODY))
        .when(F.col("number").isNull() | F.col("people").isNull(), F.lit(R.MISSING_FIELD))
        .otherwise(F.lit(R.OK))
    )


def is_usable() -> F.Column:
    """Whether a parsed payload can be used as fetched; never NULL."""
    return (
        F.col("status").isNotNull()
        & (F.col("status") < 400)
        & F.col("parsed")
        & F.col("number").isNotNull()
        & F.col("people").isNotNull()
    )


def with_fallback(payloads: DataFrame) -> DataFrame:
    """Parse, then replace unusable payloads by the fallback; adds ``used_fallback``."""
    parsed = parse(payloads)
    usable = is_usable()
    return parsed.withColumn("used_fallback", ~usable).select(
        *[c for c in parsed.columns if c not in ("number", "people")],
        "used_fallback",
        F.when(usable, F.col("number")).otherwise(F.lit(R.FALLBACK_NUMBER)).alias("number"),
        F.when(usable, F.col("people")).otherwise(R.fallback_people()).alias("people"),
    )


def report_lines(payloads: DataFrame) -> DataFrame:
    """One row per report line: person lines in list order, then the headcount line.

    All of a payload's lines come from one ``inline`` over an array built in the same
    projection, so there is no union or second scan.
    """
    fb = with_fallback(payloads)
    persons = F.transform(
        "people",
        lambda p, i: F.struct((i + 1).cast("int").alias("line_no"), R.person_line(p).alias("message")),
    )
    count = F.struct((F.size("people") + 1).cast("int").alias("line_no"), R.count_line(F.col("number")).alias("message"))
    # The outer form keeps Spark from adding a size() filter below the generator,
    # which would repeat the whole parse; the array is never empty anyway.
    lines = fb.select("fetch_id", "used_fallback", F.inline_outer(F.concat(persons, F.array(count))))
    return lines.select("fetch_id", "line_no", "message", "used_fallback")


def person_rows(fb: DataFrame) -> DataFrame:
    """One row per listed person: ``fetch_id``, 0-based ``pos`` and the struct ``p``.

    ``posexplode_outer`` plus a filter on the position, rather than ``posexplode``:
    the plain generator makes Spark add a ``size(people) > 0`` filter below it, which
    would evaluate the parse a second time.
    """
    rows = fb.select("fetch_id", F.posexplode_outer("people").alias("pos", "p"))
    return rows.filter(F.col("pos").isNotNull()).select("fetch_id", F.col("pos").cast("int").alias("pos"), "p")


# ---------------------------------------------------------------- queries


def parse_json_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each body parsed once: whether it is an object, and its number and people."""
    return parse(read_payloads(spark, folder)).select("fetch_id", "parsed", "number", "people")


def fallback_on_error(spark: SparkSession, folder: str) -> DataFrame:
    """Number and people of each usable payload, or of the fallback, with ``used_fallback``."""
    return with_fallback(read_payloads(spark, folder)).select("fetch_id", "used_fallback", "number", "people")


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed person (after fallback), with its 0-based position."""
    return person_rows(with_fallback(read_payloads(spark, folder))).select(
        "fetch_id", "pos", F.col("p.craft").alias("craft"), F.col("p.name").alias("name")
    )


def format_row_message(spark: SparkSession, folder: str) -> DataFrame:
    """The greeting line of every listed person; NULL when name or craft is missing."""
    return person_rows(with_fallback(read_payloads(spark, folder))).select(
        "fetch_id", "pos", R.person_line(F.col("p")).alias("message")
    )


def format_count_message(spark: SparkSession, folder: str) -> DataFrame:
    """The headcount line of every payload, from its reported number."""
    fb = with_fallback(read_payloads(spark, folder))
    return fb.select("fetch_id", R.count_line(F.col("number")).alias("message"))


def stays(payloads: DataFrame) -> DataFrame:
    """From when to when each URL listed each person without a break.

    Unusable payloads are skipped: they neither end nor extend a stay. Names that are
    not strings are left out, and repeats within a payload count once.
    """
    names = F.array_distinct(F.filter(F.transform("people", lambda p: p.getField("name")), lambda n: n.isNotNull()))
    usable = parse(payloads).filter(is_usable()).select("url", "fetched_at", "fetch_id", names.alias("names"))
    # Payloads of one URL have consecutive positions, so a break in a name's is a break in its stay.
    placed = with_row_number(usable, [F.col(c) for c in ("url", "fetched_at", "fetch_id")], "_at", "bigint")
    listed = placed.select("url", F.explode("names").alias("name"), "_at", "fetch_id", "fetched_at")
    return unbroken_runs(listed, ["url", "name"], "_at", ["fetch_id", "fetched_at"]).select(
        "url",
        "name",
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("last.fetch_id").alias("last_fetch_id"),
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        F.col("n_rows").alias("n_payloads"),
    )


def crew_stays(spark: SparkSession, folder: str) -> DataFrame:
    """One row per unbroken stay of a person on a URL's list, with its first and last fetch."""
    return stays(read_payloads(spark, folder))


def fetch_rosters(spark: SparkSession, folder: str, transport: TransportFactory | None = None) -> DataFrame:
    """Fetch every roster URL once and store the responses, failed ones with their error.

    The result has the columns of ``roster_payloads``, ready for the report; a URL keeps
    the smallest ``fetch_id`` it is listed under.
    """
    urls = read_payloads(spark, folder).groupBy("url").agg(F.min("fetch_id").alias("fetch_id"))
    return fetch_and_store(urls, f"{new_workspace(spark, 'fetch-rosters')}/responses", transport)


def write_report(lines: DataFrame, path: str) -> DataFrame:
    """Write report lines to a Parquet folder (replacing it) and read them back."""
    lines.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(REPORT_LINES_SCHEMA).parquet(path)


def roster_report(spark: SparkSession, folder: str) -> DataFrame:
    """The roster job: fallback, person lines, headcount line; written to an output folder."""
    lines = report_lines(read_payloads(spark, folder))
    return write_report(lines, new_workspace(spark, "roster-report"))


def roster_report_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The report lines of the most recent fetch of each endpoint."""
    payloads = read_payloads(spark, folder)
    latest = payloads.groupBy("url").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )
    chosen = payloads.join(latest.select("fetch_id", "url"), ["fetch_id", "url"], "left_semi")
    lines = report_lines(chosen)
    return lines.join(latest, "fetch_id").select("url", "fetch_id", "line_no", "message", "used_fallback")


def roster_fallback_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint and first failure reason (or ``ok``), the number of payloads."""
    parsed = parse(read_payloads(spark, folder))
    return parsed.groupBy("url", failure_reason().alias("reason")).agg(F.count(F.lit(1)).alias("n_payloads"))


def roster_headcount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads (after fallback) whose reported number differs from the list length."""
    fb = with_fallback(read_payloads(spark, folder)).withColumn("n_listed", F.size("people").cast("int"))
    return fb.filter(F.col("number") != F.col("n_listed")).select("fetch_id", "number", "n_listed", "used_fallback")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states, over the input tables registered as views, what the query
# of the same name returns. Tests compare the Spark job with it.

_PARSED = """
select fetch_id, url, fetched_at, status,
       coalesce(json_type(j) = 'OBJECT', false) as parsed,
       case when json_type(j) = 'OBJECT' and json_type(j, '$.number') in ('BIGINT', 'UBIGINT')
                 and json_extract(j, '$.number')::hugeint between -2147483648 and 2147483647
            then json_extract(j, '$.number')::integer end as number,
       case when json_type(j) = 'OBJECT' and json_type(j, '$.people') = 'ARRAY'
            then list_transform(coalesce(json_extract(j, '$.people[*]'), []::json[]), lambda e: {
                   'craft': case when json_type(e, '$.craft') = 'VARCHAR' then json_extract_string(e, '$.craft') end,
                   'name': case when json_type(e, '$.name') = 'VARCHAR' then json_extract_string(e, '$.name') end})
       end as people
from (select *, case when json_valid(body) then body::json end as j from roster_payloads)
"""

_FALLBACK = f"""
select fetch_id, url, fetched_at, status, parsed, not usable as used_fallback,
       case when usable then number else 12 end as number,
       case when usable then people
            else [{{'craft': 'ISS', 'name': 'Marco Alain Sieber'}}, {{'craft': 'ISS', 'name': 'Claude Nicollier'}}] end as people
from (select *, coalesce(status < 400 and parsed and number is not null and people is not null, false) as usable
      from ({_PARSED}))
"""

_PERSONS = f"""
select fetch_id, cast(i - 1 as integer) as pos, people[i] as p, used_fallback from (
  select fetch_id, people, used_fallback, unnest(generate_series(1, len(people))) as i
  from ({_FALLBACK}) where len(people) > 0)
"""

_LINE = "p.name || ' is in space flying on the ' || p.craft || '! Hello! :)'"

PARSE_JSON_PAYLOAD_SQL = f"select fetch_id, parsed, number, people from ({_PARSED})"

FALLBACK_ON_ERROR_SQL = f"select fetch_id, used_fallback, number, people from ({_FALLBACK})"

EXPLODE_RECORDS_SQL = f"select fetch_id, pos, p.craft as craft, p.name as name from ({_PERSONS})"

FORMAT_ROW_MESSAGE_SQL = f"select fetch_id, pos, {_LINE} as message from ({_PERSONS})"

FORMAT_COUNT_MESSAGE_SQL = f"select fetch_id, number::varchar || ' people are in space!' as message from ({_FALLBACK})"

ROSTER_REPORT_SQL = f"""
select fetch_id, cast(pos + 1 as integer) as line_no, {_LINE} as message, used_fallback from ({_PERSONS})
union all
select fetch_id, cast(len(people) + 1 as integer) as line_no, number::varchar || ' people are in space!' as message,
       used_fallback
from ({_FALLBACK})
"""

ROSTER_REPORT_LATEST_SQL = f"""
with latest as (select url, fetch_id from roster_payloads
                qualify row_number() over (partition by url order by fetched_at desc, fetch_id desc) = 1)
select latest.url, r.fetch_id, r.line_no, r.message, r.used_fallback
from ({ROSTER_REPORT_SQL}) r join latest using (fetch_id)
"""

ROSTER_FALLBACK_AUDIT_SQL = f"""
select url, reason, count(*) as n_payloads from (
  select url, case when status is null then 'transport_error'
                   when status >= 400 then 'http_status'
                   when not parsed then 'malformed_body'
                   when number is null or people is null then 'missing_field'
                   else 'ok' end as reason
  from ({_PARSED})) group by url, reason
"""

ROSTER_HEADCOUNT_CHECK_SQL = f"""
select fetch_id, number, cast(len(people) as integer) as n_listed, used_fallback
from ({_FALLBACK}) where number <> len(people)
"""

ROSTER_REPORT_STREAM_SQL = ROSTER_REPORT_SQL

CREW_STAYS_SQL = f"""
with u as (select f.url, f.fetch_id, r.fetched_at, f.people,
                  row_number() over (partition by f.url order by r.fetched_at, f.fetch_id) as n
           from ({_PARSED}) f join roster_payloads r using (fetch_id)
           where f.status < 400 and f.parsed and f.number is not null and f.people is not null),
l as (select distinct url, fetch_id, fetched_at, n, p.name as name
      from (select url, fetch_id, fetched_at, n, unnest(people) as p from u) where p.name is not null),
i as (select *, n - row_number() over (partition by url, name order by n) as run from l)
select url, name, arg_min(fetch_id, n) as first_fetch_id, arg_max(fetch_id, n) as last_fetch_id,
       min(fetched_at) as first_seen, max(fetched_at) as last_seen, count(*) as n_payloads
from i group by url, name, run
"""
