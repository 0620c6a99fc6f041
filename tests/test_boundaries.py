"""Hand-computed boundary cases for the analysis queries. All responses are synthetic."""

from datetime import date, timedelta

import pytest

from playtide.operators.rule_tuning import classify_dropouts
from playtide.plans.catalog import get_named_queries
from playtide.sources.feeds import get_listed_places, parse_polls
from tests.rows import (
    at,
    make_daily_series,
    make_lookup,
    make_poll,
    rule,
    make_snapshot,
    collect_tuples,
)

MONDAY = at("2026-03-02")


def hours_after_monday(hours, microseconds=0):
    return MONDAY + timedelta(hours=hours, microseconds=microseconds)


@pytest.fixture
def query(spark, make_tables):
    return lambda name, **rows: get_named_queries()[name](
        spark, make_tables(**rows).data_dir
    )


def test_emerging_games_require_growth_from_under_5000_to_over_10000_within_120_hours(
    query,
):
    cases = {
        1: (4999, hours_after_monday(120), 10_001),
        2: (5000, hours_after_monday(1), 10_001),
        3: (4999, hours_after_monday(1), 10_000),
        4: (4999, hours_after_monday(120, 1), 10_001),
        5: (0, hours_after_monday(1), 10_001),
    }
    rows = [
        make_snapshot(place_id, hours_after_monday(0), low)
        for place_id, (low, _, _) in cases.items()
    ]
    rows += [
        make_snapshot(place_id, ts, high) for place_id, (_, ts, high) in cases.items()
    ]
    result_df = query("emerging_games", snapshots=rows)
    assert collect_tuples(result_df, "place_id", "low_players", "players", "hours") == [
        (1, 4999, 10_001, 120)
    ]


def test_rename_lift_72_hour_windows_include_start_and_exclude_end(query):
    before = [
        (hours_after_monday(-72, -1), 9000),
        (hours_after_monday(-72), 100),
        (hours_after_monday(0, -1), 200),
    ]
    after = [
        (hours_after_monday(0), 400),
        (hours_after_monday(1), 0),
        (hours_after_monday(72, -1), 800),
        (hours_after_monday(72), 9000),
    ]
    rows = [
        make_snapshot(1, ts, players, name="Old", visits=1) for ts, players in before
    ]
    rows += [
        make_snapshot(1, ts, players, name="old", visits=1) for ts, players in after
    ]
    rows.append(make_snapshot(1, hours_after_monday(2), 9000, name="From the catalog"))
    assert collect_tuples(query("rename_lift", snapshots=rows)) == [
        ("idle", 1, hours_after_monday(0), "Old", "old", 150.0, 600.0, 4.0)
    ]


def test_engagement_correlation_uses_average_rank_for_ties(query):
    pairs = [(1, 10), (2, 10), (2, 30), (7, 50), (9, None)]
    rows = [
        make_snapshot(p, hours_after_monday(0), x, visits=y, favorites=3)
        for p, (x, y) in enumerate(pairs)
    ]
    # Player counts rank 1, 2.5, 2.5, 4 and visits rank 1.5, 1.5, 3, 4.
    assert collect_tuples(query("engagement_correlation", snapshots=rows)) == [
        ("idle", "favorites", 5, None, None),
        (
            "idle",
            "visits",
            4,
            pytest.approx(140 / (22 * 1100) ** 0.5),
            pytest.approx(3.75 / 4.5),
        ),
    ]


def test_classify_dropouts_distinguishes_each_reason(make_tables):
    before = {place_id: ["Idle", 900] for place_id in range(1, 6)}
    after = {2: ["Idle", None], 3: ["Busy", 900], 4: ["Idle", 499], 5: ["Idle", 500]}
    after |= {place_id: ["Idle", 900] for place_id in range(11, 16)}
    tables = make_tables(
        rules=[rule("idle", ["idle"], 500)],
        polls=[
            make_poll(hours_after_monday(0), before),
            make_poll(hours_after_monday(3), after),
        ],
    )
    dropouts_df = classify_dropouts(
        get_listed_places(parse_polls(tables.polls)), tables.rules, cap=5
    )
    assert dict(collect_tuples(dropouts_df, "place_id", "reason")) == {
        1: "not_listed",
        2: "malformed_entry",
        3: "no_keyword",
        4: "below_threshold",
        5: "over_cap",
    }


def test_minutes_per_visit_ignores_visit_delta_across_universe_change(query):
    samples = [
        (0, 7, 1000),
        (2, 7, 1400),
        (4, 8, 900_000),
        (6, 8, 900_400),
        (55, 8, 990_000),
    ]
    rows = [
        make_snapshot(1, hours_after_monday(h), 100, universe_id=u, visits=v)
        for h, u, v in samples
    ]
    assert collect_tuples(query("minutes_per_visit", snapshots=rows)) == [
        ("idle", 1, MONDAY.date(), 400.0, 800, 30.0)
    ]


def test_nightly_cache_serves_lookups_only_from_next_day(query):
    responses = [(0, 10), (23, 10), (24, 10), (25, 11), (26, "{}"), (48, 11)]
    result_df = query(
        "lookup_reuse",
        lookups=[make_lookup(hours_after_monday(h), 1, body) for h, body in responses],
    )
    assert collect_tuples(result_df) == [
        (date(2026, 3, 2), 2, 0, 0, 0),
        (date(2026, 3, 3), 3, 3, 1, 1),
        (date(2026, 3, 4), 1, 1, 0, 0),
    ]


def test_surge_is_held_above_50_percent_growth_and_faded_at_baseline(query):
    daily_closes = {0: 1000, 1: 1600, 2: 1501, 4: 1500, 8: 1000}
    rows = [
        make_snapshot(1, hours_after_monday(24 * day), players)
        for day, players in daily_closes.items()
    ]
    result_df = query("surge_follow_through", snapshots=rows)
    assert collect_tuples(result_df, "days_later", "followed", "held", "faded") == [
        (1, 1, 1, 0),
        (3, 1, 0, 0),
        (7, 1, 0, 1),
    ]


def test_tracking_streak_ends_only_on_missed_run(query):
    rows = [make_snapshot(1, hours_after_monday(h), h + 1) for h in (0, 100, 103)]
    rows += [make_snapshot(2, hours_after_monday(h), 5) for h in (101, 102)]
    result_df = query("tracking_spells", snapshots=rows)
    columns = ("place_id", "spell", "runs", "peak_players", "missed_before", "ongoing")
    assert collect_tuples(result_df, *columns) == [
        (1, 1, 2, 101, None, False),
        (1, 2, 1, 104, 2, True),
        (2, 1, 2, 5, None, False),
    ]


def test_store_audit_separates_duplicates_from_conflicts_and_detects_late_rows_across_days(
    query,
):
    rows = [make_snapshot(1, hours_after_monday(1), 5, visits=1) for _ in range(2)]
    rows += [
        make_snapshot(1, hours_after_monday(24), 0, universe_id=7),
        make_snapshot(1, hours_after_monday(2), 5, visits=1),
    ]
    rows.append(make_snapshot(1, hours_after_monday(2), 5))
    assert collect_tuples(query("store_audit", snapshots=rows)) == [
        ("idle", date(2026, 3, 2), False, 4, 2, 1, 2, 0, 4, 1),
        ("idle", date(2026, 3, 3), False, 1, 1, 0, 0, 1, 0, 1),
    ]


def test_anomaly_requires_14_prior_samples_and_absolute_score_above_10(query):
    baseline = [98, 102] * 7
    series = {
        1: [*baseline, 120],
        2: [*baseline, 121],
        3: [*baseline[1:], 9000],
        4: [11] * 14 + [0],
    }
    rows = [
        row
        for place_id, counts in series.items()
        for row in make_daily_series(place_id, counts)
    ]
    result_df = query("player_anomalies", snapshots=rows)
    assert collect_tuples(
        result_df, "place_id", "median_players", "spread", "score"
    ) == [
        (2, 100.0, 2.0, 10.5),
        (4, 11.0, 0.0, -11.0),
    ]


def test_catalog_changes_skip_empty_polls_and_other_feeds(query):
    polls = [
        make_poll(
            hours_after_monday(0), {1: ["Same", 1], 2: ["Old", 1], 3: ["Breaks", 1]}
        ),
        make_poll(hours_after_monday(1), {}),
        make_poll(hours_after_monday(2), {9: ["Elsewhere", 1]}, feed_id=2),
        make_poll(
            hours_after_monday(3),
            {1: ["Same", 2], 2: ["Old ", 1], 3: None, 4: ["New", 1]},
        ),
    ]
    result_df = query("catalog_changes", polls=polls)
    assert collect_tuples(result_df, "place_id", "change", "previous_run_ts") == [
        (2, "renamed", hours_after_monday(0)),
        (3, "vanished", hours_after_monday(0)),
        (4, "appeared", hours_after_monday(0)),
    ]


def test_audience_flows_compare_against_previous_day_with_closes(query):
    daily_closes = {
        1: {0: 5, 1: 5, 5: 9},
        2: {0: 20, 5: 30},
        3: {1: 7, 5: 6},
        4: {1: 100, 5: 0},
    }
    rows = [
        make_snapshot(p, hours_after_monday(24 * d), n)
        for p, days in daily_closes.items()
        for d, n in days.items()
    ]
    result_df = query("audience_flows", snapshots=rows)
    assert collect_tuples(
        result_df, "previous_day", "flow", "previous_players", "players"
    ) == [
        (date(2026, 3, 2), "dropped", 20, 0),
        (date(2026, 3, 2), "new", 0, 107),
        (date(2026, 3, 2), "steady", 5, 5),
        (date(2026, 3, 3), "dropped", 100, 0),
        (date(2026, 3, 3), "grew", 5, 9),
        (date(2026, 3, 3), "returned", 0, 30),
        (date(2026, 3, 3), "shrank", 7, 6),
    ]
