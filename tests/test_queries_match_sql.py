"""Tests that every named query expressible in SQL exactly matches its reference SQL result."""

import pytest

from playtide.plans.catalog import get_named_queries
from playtide.plans.sql import load_sql
from tests.rows import assert_same_rows, run_sql

# Tested elsewhere, against brute force, error bounds or held-out rows.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_games",
    "approx_player_quantiles",
    "breakout_prediction",
    "discover_themes",
    "forecast_next_day",
    "growth_phases",
    "launch_curve_clusters",
    "scheduled_cycle",
    "similar_launches",
    "smoothed_trend",
    "stream_movers_reports",
    "suggest_categories",
}
SQL_NAME_OVERRIDES = {
    "approx_frequent_terms": "frequent_terms",
    "stream_category_windows": "category_windows",
    "stream_game_metrics": "dashboard_game_metrics",
    "stream_ingest": "ingest_snapshots",
    "stream_latest_upsert": "latest_snapshots",
    "stream_presence_sessions": "presence_sessions",
    "stream_surge_alerts": "surge_alerts",
}
parametrize_sql_queries = pytest.mark.parametrize(
    "name", sorted(get_named_queries().keys() - QUERIES_WITHOUT_SQL)
)


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(load_sql(SQL_NAME_OVERRIDES.get(name, name)), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(get_named_queries()[name](spark, str(data_dir)), expected)


@parametrize_sql_queries
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert_query_matches_sql(spark, name, data_root / "sf0.01")


@parametrize_sql_queries
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, awkward, as_if_huge, name
):
    assert_query_matches_sql(spark, name, awkward.data_dir)
