"""Physical plan checks: pushdown, pruning, top-k operators, no row-at-a-time Python."""

import tempfile

from pyspark.sql import functions as F

from starloom.operators.ivf import IvfIndex, first_rows_as_centroids
from starloom.plans import galaxy, roster, vectors
from tests.conftest import data


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_threshold_filter_reaches_the_scan(spark):
    text = formatted(galaxy.filter_below(spark, data("sf0.001"), 500000))
    assert "PushedFilters: [IsNotNull(distance_from_milkyway), LessThan(distance_from_milkyway," in text


def test_projection_prunes_the_scan(spark):
    text = formatted(vectors.project_columns(spark, data("sf0.001")))
    assert "ReadSchema: struct<text:string>" in text


def test_single_query_search_is_a_top_k(spark):
    text = formatted(vectors.nearest_k(spark, data("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_index_search_reads_only_probed_cells(spark):
    valid = vectors.valid_rows(vectors.read_vectors(spark, data("sf0.001")))
    index = IvfIndex.build(spark, valid, tempfile.mkdtemp(prefix="ivf-") + "/i", first_rows_as_centroids(valid, 16))
    q = valid.orderBy("vec_id").first()["vec"]
    text = formatted(index.search([float(x) for x in q], 3, nprobe=2))
    scan = text[text.index("Scan parquet"):]
    assert "PartitionFilters: [cell#" in scan and " IN (" in scan
    assert "ReadSchema: struct<vec_id:bigint,text:string,vec:array<float>>" in scan


def test_no_row_at_a_time_python(spark):
    for df in (
        galaxy.load_audit_per_run(spark, data("sf0.001")),
        roster.roster_report(spark, data("sf0.001")),
        vectors.nearest_k_batch(spark, data("sf0.001")),
        galaxy.name_variant_report(spark, data("sf0.001")),
    ):
        assert "BatchEvalPython" not in plan_of(df)


def test_per_name_winner_aggregates_partially(spark):
    feed = galaxy.read_feed(spark, data("sf0.001"))
    table = galaxy.galaxy_table(spark, tempfile.mkdtemp(prefix="t-") + "/t")
    table.create_if_absent()
    from starloom.operators.galaxy import to_table_row

    rows = to_table_row(feed.filter(F.col("name").isNotNull()), "fetched_at", "record_id")
    text = formatted(table.first_rows(rows, ("fetched_at", "record_id")))
    assert "partial_min_by" in text


def test_each_body_is_parsed_once(spark):
    payloads = roster.read_payloads(spark, data("sf0.001"))
    for df in (roster.report_lines(payloads), roster.format_row_message(spark, data("sf0.001"))):
        assert plan_of(df).count("parseJson") == 1


def test_batch_ranking_keeps_k_rows_per_query_before_the_shuffle(spark):
    text = plan_of(vectors.knn_graph(spark, data("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
