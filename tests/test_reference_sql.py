"""Every query with a reference statement returns exactly what the statement states."""

import pytest

from starloom.plans import galaxy, roster, vectors, word_map
from tests.conftest import data

CASES = [
    (galaxy.extract_galaxy_records, galaxy.EXTRACT_GALAXY_RECORDS_SQL),
    (galaxy.dedupe_feed_redeliveries, galaxy.DEDUPE_FEED_REDELIVERIES_SQL),
    (galaxy.quarantine_galaxy_records, galaxy.QUARANTINE_GALAXY_RECORDS_SQL),
    (galaxy.filter_below, galaxy.FILTER_BELOW_SQL),
    (galaxy.sample_exact_n, galaxy.SAMPLE_EXACT_N_SQL),
    (galaxy.sample_exact_n_per_run, galaxy.SAMPLE_EXACT_N_PER_RUN_SQL),
    (galaxy.check_primary_key, galaxy.CHECK_PRIMARY_KEY_SQL),
    (galaxy.scan_table, galaxy.SCAN_TABLE_SQL),
    (galaxy.galaxy_report, galaxy.GALAXY_REPORT_SQL),
    (galaxy.load_audit_per_run, galaxy.LOAD_AUDIT_PER_RUN_SQL),
    (galaxy.threshold_sequence_load, galaxy.THRESHOLD_SEQUENCE_LOAD_SQL),
    (galaxy.ignored_revisions, galaxy.IGNORED_REVISIONS_SQL),
    (galaxy.name_variant_report, galaxy.NAME_VARIANT_REPORT_SQL),
    (galaxy.late_feed_records, galaxy.LATE_FEED_RECORDS_SQL),
    (vectors.cast_fixed_vector, vectors.CAST_FIXED_VECTOR_SQL),
    (vectors.l2_distance_query, vectors.L2_DISTANCE_SQL),
    (vectors.nearest_k, vectors.NEAREST_K_SQL),
    (vectors.nearest_k_batch, vectors.NEAREST_K_BATCH_SQL),
    (vectors.unanswerable_requests, vectors.UNANSWERABLE_REQUESTS_SQL),
    (vectors.check_query_terms, vectors.CHECK_QUERY_TERMS_SQL),
    (vectors.list_to_rows, vectors.LIST_TO_ROWS_SQL),
    (vectors.embedding_map, vectors.EMBEDDING_MAP_SQL),
    (vectors.project_columns, vectors.PROJECT_COLUMNS_SQL),
    (vectors.vector_exact_duplicates, vectors.VECTOR_EXACT_DUPLICATES_SQL),
    (vectors.knn_graph, vectors.KNN_GRAPH_SQL),
    (vectors.semantic_search_stored, vectors.SEMANTIC_SEARCH_STORED_SQL),
    (vectors.build_vector_index, vectors.BUILD_VECTOR_INDEX_SQL),
    (vectors.index_cell_stats, vectors.INDEX_CELL_STATS_SQL),
    (vectors.nearest_k_indexed, vectors.NEAREST_K_INDEXED_SQL),
    (vectors.nearest_k_indexed_batch, vectors.NEAREST_K_INDEXED_BATCH_SQL),
    (vectors.semantic_search_indexed, vectors.SEMANTIC_SEARCH_INDEXED_SQL),
    (vectors.index_recall_at_k, vectors.INDEX_RECALL_AT_K_SQL),
    (roster.parse_json_payload, roster.PARSE_JSON_PAYLOAD_SQL),
    (roster.fallback_on_error, roster.FALLBACK_ON_ERROR_SQL),
    (roster.explode_records, roster.EXPLODE_RECORDS_SQL),
    (roster.format_row_message, roster.FORMAT_ROW_MESSAGE_SQL),
    (roster.format_count_message, roster.FORMAT_COUNT_MESSAGE_SQL),
    (roster.roster_report, roster.ROSTER_REPORT_SQL),
    (roster.roster_report_latest, roster.ROSTER_REPORT_LATEST_SQL),
    (roster.roster_fallback_audit, roster.ROSTER_FALLBACK_AUDIT_SQL),
    (roster.roster_headcount_check, roster.ROSTER_HEADCOUNT_CHECK_SQL),
    (roster.crew_stays, roster.CREW_STAYS_SQL),
    (galaxy.galaxy_history, galaxy.GALAXY_HISTORY_SQL),
    (word_map.word_groups, word_map.WORD_GROUPS_SQL),
    (word_map.embedding_backlog, word_map.EMBEDDING_BACKLOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_small_tables(spark, duck_small, query, sql):
    from tests.helpers import assert_matches_sql

    assert_matches_sql(query(spark, data("sf0.001")), duck_small, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, duck_odd, query, sql):
    from tests.helpers import assert_matches_sql

    assert_matches_sql(query(spark, data("odd")), duck_odd, sql)
