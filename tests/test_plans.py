"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from playtide.jobs.ingest import load_history
from playtide.operators.metrics import compute_game_metrics
from playtide.plans.catalog import get_named_queries
from playtide.scale.limits import BROADCAST_BYTES
from playtide.session import session_setting
from tests.rows import make_daily_series


@pytest.fixture(autouse=True)
def plans_for_large_inputs(spark):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(spark, awkward):
    return lambda name: get_physical_plan(
        get_named_queries()[name](spark, awkward.data_dir)
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_top_movers_push_down_time_filter_and_shuffle_only_aggregates(plan_of):
    plan = plan_of("top_movers_daily")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
    )
    assert not get_scanned_columns(plan) & {"universe_id", "visits", "favorites"}
    assert count_shuffles(plan) == 2 and "partial_max_by" in plan


@pytest.mark.parametrize(
    "name", ["top_movers_weekly", "recent_history", "rising_title_terms"]
)
def test_window_group_limit_applies_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_top_candidates_parse_json_once_with_one_shuffle_and_no_join(plan_of):
    plan = plan_of("top_candidates")
    assert count_shuffles(plan) == 1 and "Join" not in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_metrics_from_the_store_skip_deduplication(make_tables, warehouse):
    history_df = make_tables(snapshots=make_daily_series(1, [1, 2])).snapshots
    load_history(history_df, warehouse)
    assert count_shuffles(get_physical_plan(compute_game_metrics(history_df))) == 3
    assert (
        count_shuffles(
            get_physical_plan(compute_game_metrics(warehouse.store.samples()))
        )
        == 2
    )


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("feed_health", "body"),
        ("recent_history", "name"),
        ("metrics_backfill", "name"),
        ("all_time_peaks", "name"),
        ("calendar_growth", "name"),
        ("category_totals", "name"),
        ("known_game_comparison", "name"),
        ("surge_alerts", "visits"),
        ("rename_lift", "favorites"),
    ],
)
@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_unused_wide_columns_are_pruned(spark, plan_of, name, unused, broadcast_bytes):
    with session_setting(spark, BROADCAST_BYTES.key, broadcast_bytes):
        plan = plan_of(name)
    assert get_scanned_columns(plan) and unused not in get_scanned_columns(plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
