"""Tests for smoothing, change points and sketches against brute-force results and error bounds."""

import math
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from playtide.operators.trends import growth_phases, smoothed_trend
from playtide.plans.history import approx_distinct_games
from playtide.plans.rules import approx_player_quantiles
from playtide.sources.tables import Tables
from tests.brute_force import closes_of, group_by_series
from tests.rows import make_daily_series, collect_records, collect_tuples


@pytest.fixture(params=["awkward", "sample"])
def tables(request, spark, awkward, data_root):
    if request.param == "sample":
        return Tables(spark, str(data_root / "sf0.01"))
    request.getfixturevalue("as_if_huge")
    return awkward


def get_week_start(row):
    return row["ts"].date() - timedelta(days=row["ts"].weekday())


def test_smoothing_matches_sequential_reference(tables):
    expected = {}
    for key, samples in group_by_series(tables.snapshots).items():
        level, trend = None, 0
        for row in (row for row in samples if row["player_count"] > 0):
            previous_level = row["player_count"] if level is None else level
            level = 0.5 * row["player_count"] + 0.5 * (previous_level + trend)
            trend = 0.25 * (level - previous_level) + 0.75 * trend
            expected[*key, row["ts"]] = (level, level + trend)

    rows = collect_tuples(smoothed_trend(tables.snapshots))
    assert sorted(row[:3] for row in rows) == sorted(expected)
    expected_values = [expected[row[:3]] for row in rows]
    np.testing.assert_allclose(
        [row[4:] for row in rows], expected_values, rtol=1e-11, atol=1e-8
    )


def test_growth_phases_have_minimum_segmentation_cost(tables):
    closes = {
        key: closes_of(samples)
        for key, samples in group_by_series(tables.snapshots).items()
    }
    rows = collect_records(growth_phases(tables.snapshots))
    assert len(rows) == sum(map(bool, closes.values()))
    for row in rows:
        days, counts = zip(*closes[row["category"], row["place_id"]].items())
        log_counts = [math.log(count) for count in counts]

        def compute_phase_cost(start, end):
            mean = sum(log_counts[start:end]) / (end - start)
            return 0.5 + sum((value - mean) ** 2 for value in log_counts[start:end])

        @cache
        def compute_min_cost(end):
            split_costs = (
                compute_min_cost(start) + compute_phase_cost(start, end)
                for start in range(end)
            )
            return min(split_costs, default=0)

        starts = [
            days.index(date.fromisoformat(day))
            for day in row["phase_starts"].split(",")
        ]
        reported_cost = sum(
            compute_phase_cost(*phase) for phase in pairwise([*starts, len(days)])
        )
        assert (row["closes"], row["phases"], starts[0]) == (len(days), len(starts), 0)
        assert row["cost"] == pytest.approx(compute_min_cost(len(days)), abs=1e-9)
        assert row["cost"] == pytest.approx(reported_cost, abs=1e-9)


def test_level_shift_starts_new_phase_but_noise_does_not(make_tables):
    rows = make_daily_series(1, [100, 110, 0, 95, 400, 420, 390], last="2026-03-07")
    phases_df = growth_phases(make_tables(snapshots=rows).snapshots)
    assert collect_tuples(phases_df, "closes", "phase_starts") == [
        (6, "2026-03-01,2026-03-05")
    ]


def test_approx_distinct_games_are_within_five_percent_for_all_grouping_sets(tables):
    groups = defaultdict(list)
    for row in collect_records(tables.snapshots):
        for category in (row["category"], None):
            for week in (get_week_start(row), None):
                groups[category, week].append(row["place_id"])

    estimates_df = approx_distinct_games(tables.spark, tables.data_dir)
    for category, week, row_count, estimated_games in collect_tuples(estimates_df):
        place_ids = groups.pop((category, week))
        assert row_count == len(place_ids)
        assert estimated_games == pytest.approx(len(set(place_ids)), rel=0.05, abs=2)
    assert not groups


def test_approx_quantile_rank_error_is_within_half_a_percent(tables):
    groups = defaultdict(list)
    for (category, _), samples in group_by_series(tables.snapshots).items():
        for row in samples:
            groups[category, get_week_start(row)].append(row["player_count"])

    for row in collect_records(approx_player_quantiles(tables.spark, tables.data_dir)):
        counts = sorted(groups.pop((row["category"], row["week_start"])))
        size = len(counts)
        assert row["samples"] == size
        assert (row["min_players"], row["max_players"]) == (counts[0], counts[-1])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((quantile - 0.005) * size)
            max_rank = math.ceil((quantile + 0.005) * size)
            assert row[column] in counts[max(min_rank - 1, 0) : max_rank]
    assert not groups
