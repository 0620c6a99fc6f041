"""Tests for the ML models on held-out data, and for nearest-neighbour search against brute force."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtide.models import categories, launches, neighbours, outlook, themes
from playtide.models.registry import load_model
from playtide.operators.rule_tuning import find_uncategorized_games
from playtide.plans import models
from playtide.session import create_literal_df
from playtide.sources.feeds import scan_catalog
from playtide.sources.tables import Tables
from tests.brute_force import closes_of, group_by_series
from tests.rows import (
    assert_same_rows,
    at,
    make_daily_series,
    make_poll,
    collect_records,
    rule,
    make_snapshot,
    collect_tuples,
)

DAY = timedelta(days=1)
CURVES_SCHEMA = "place_id BIGINT, curve ARRAY<DOUBLE>"


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Tables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def series(sample):
    return group_by_series(sample.snapshots)


@pytest.fixture(scope="module")
def curves(series):
    peaks_by_place = {}
    for (_, place_id), samples in series.items():
        for row in (row for row in samples if row["player_count"] > 0):
            daily_peaks = peaks_by_place.setdefault(place_id, {})
            daily_peaks[row["ts"].date()] = max(
                daily_peaks.get(row["ts"].date(), 0), row["player_count"]
            )
    launch_peaks = {
        place_id: [daily_peaks.get(min(daily_peaks) + n * DAY) for n in range(14)]
        for place_id, daily_peaks in peaks_by_place.items()
    }
    return {
        place_id: np.log(np.divide(peaks, peaks[0]))
        for place_id, peaks in launch_peaks.items()
        if all(peaks)
    }


def read_model_quality(warehouse):
    (entry,) = collect_records(warehouse.models.read())
    return dict(entry["quality"])


def compute_exact_recall(neighbours_df, curves):
    place_ids = list(curves)
    points = np.array(list(curves.values()))
    neighbours_by_place = (
        pd.DataFrame(collect_records(neighbours_df))
        .sort_values("rank")
        .groupby("place_id")
    )
    assert sorted(neighbours_by_place.groups) == sorted(place_ids)
    hits = 0
    for place_id, group_pdf in neighbours_by_place:
        distances = [
            np.linalg.norm(curves[place_id] - curves[p])
            for p in group_pdf.similar_place_id
        ]
        assert (
            list(group_pdf["rank"]) == [1, 2, 3, 4, 5]
            and group_pdf.distance.is_monotonic_increasing
        )
        assert len({place_id, *group_pdf.similar_place_id}) == 6
        np.testing.assert_allclose(group_pdf.distance, distances, atol=1e-12)
        kth_distance = np.sort(np.linalg.norm(points - curves[place_id], axis=1))[5]
        hits += (group_pdf.distance <= kth_distance + 1e-9).sum()
    return hits / (5 * len(place_ids))


def test_forecast_beats_last_close_baseline(spark, sample, series, warehouse):
    forecast_df = models.forecast_next_day(spark, sample.data_dir, warehouse.root)
    assert sorted(collect_tuples(forecast_df.drop("predicted"))) == sorted(
        (*key, day, players, daily_closes.get(day + DAY))
        for key, daily_closes in zip(series, map(closes_of, series.values()))
        for day, players in daily_closes.items()
        if day >= date(2026, 4, 6)
    )
    forecast_pdf = pd.DataFrame(collect_records(forecast_df))
    model_error, baseline_error = (
        np.log(forecast_pdf[["predicted", "players"]].div(forecast_pdf.actual, axis=0))
        .abs()
        .mean()
    )
    assert forecast_pdf.predicted.between(0, np.inf, inclusive="neither").all()
    assert model_error < 0.9 * baseline_error
    assert read_model_quality(warehouse) == pytest.approx(
        {"log_error": model_error, "last_close_log_error": baseline_error}
    )

    # The saved model must produce the same forecasts without access to later samples.
    truncated_features_df = outlook.build_close_features(
        sample.snapshots.where(F.col("ts") < at("2026-04-11"))
    )
    rescored_df = outlook.forecast(
        load_model(warehouse, "forecast"), truncated_features_df
    )
    assert_same_rows(
        *(
            df.where("day = '2026-04-10'").drop("actual")
            for df in (rescored_df, forecast_df)
        )
    )


def test_breakouts_score_higher_than_non_breakouts(spark, sample, series, warehouse):
    predictions_df = models.breakout_prediction(spark, sample.data_dir, warehouse.root)
    assert sorted(collect_tuples(predictions_df.drop("score"))) == sorted(
        (
            *key,
            day,
            players,
            any(daily_closes.get(day + n * DAY, 0) > 1.5 * players for n in (1, 2, 3)),
        )
        for key, daily_closes in zip(series, map(closes_of, series.values()))
        for day, players in daily_closes.items()
        if date(2026, 4, 6) <= day <= date(2026, 4, 23)
    )
    predictions_pdf = pd.DataFrame(collect_records(predictions_df))
    scores = predictions_pdf.score.to_numpy()
    margins = np.subtract.outer(
        scores[predictions_pdf.broke_out], scores[~predictions_pdf.broke_out]
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert predictions_pdf.score.between(0, 1).all() and auc > 0.8
    assert read_model_quality(warehouse)["auc"] == pytest.approx(auc)


@pytest.mark.parametrize("train", [outlook.train_forecast, outlook.train_breakouts])
def test_training_does_not_leak_data_on_or_after_cutoff(awkward, train):
    pre_cutoff_df = awkward.snapshots.where(F.col("ts") < at("2026-04-20"))
    full_model, pre_cutoff_model = (
        train(outlook.build_close_features(df).checkpoint(), date(2026, 4, 20)).stages[
            0
        ]
        for df in (awkward.snapshots, pre_cutoff_df)
    )
    assert full_model.coefficients.norm(2) > 0
    np.testing.assert_allclose(
        full_model.coefficients, pre_cutoff_model.coefficients, atol=1e-6
    )


def test_category_suggestions_exceed_80_percent_accuracy(
    spark, sample, series, warehouse
):
    suggestions = collect_records(
        models.suggest_categories(spark, sample.data_dir, warehouse.root)
    )
    first_samples = sorted(
        (s[0] for s in series.values()), key=lambda r: (r["ts"], r["snapshot_id"])
    )
    earliest_by_place = {row["place_id"]: row for row in reversed(first_samples)}
    assert {row["place_id"]: row["name"] for row in suggestions} == {
        place_id: row["name"]
        for place_id, row in earliest_by_place.items()
        if row["ts"] >= at("2026-03-23")
    }
    assert all(
        row["correct"] == ((row["suggested"], row["place_id"]) in series)
        for row in suggestions
    )
    assert np.mean([row["correct"] for row in suggestions]) > 0.8

    names_df = create_literal_df(spark, [("",), ("Unheard-of KARTS",)], "name STRING")
    category_by_name = dict(
        collect_tuples(
            categories.suggest_categories(load_model(warehouse, "categories"), names_df)
        )
    )
    assert category_by_name["Unheard-of KARTS"] == "driving" and category_by_name[
        ""
    ] in {key[0] for key in series}


def test_single_training_category_is_always_suggested(spark, make_tables):
    tables = make_tables(
        snapshots=[
            make_snapshot(1, "2026-01-05", 5, name=""),
            make_snapshot(2, "2026-04-01", 5, "pets"),
        ]
    )
    suggestions_df = models.suggest_categories(spark, tables.data_dir)
    assert collect_tuples(suggestions_df) == [(2, "Game 2", "idle", False)]


def test_launch_clusters_have_low_within_cluster_variance(
    spark, sample, curves, warehouse
):
    clustered_df = models.launch_curve_clusters(spark, sample.data_dir, warehouse.root)
    clustered_pdf = pd.DataFrame(collect_records(clustered_df))
    assert sorted(clustered_pdf.place_id) == sorted(curves)
    points = np.array([curves[place_id] for place_id in clustered_pdf.place_id])
    centroids = np.array(
        [points[clustered_pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered_pdf.distance,
        distances[clustered_pdf.index, clustered_pdf.cluster],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.95
    assert (clustered_pdf.distance**2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    shapes_pdf = pd.DataFrame(
        collect_records(warehouse.launch_shapes.read())
    ).sort_values("cluster")
    assert list(shapes_pdf.games) == list(np.bincount(clustered_pdf.cluster))
    np.testing.assert_allclose(list(shapes_pdf.mean_curve), centroids, atol=1e-9)


@pytest.mark.parametrize("distinct", [1, 3, 6])
@pytest.mark.parametrize("copies", [1, 20])
def test_cluster_count_is_capped_by_distinct_curve_count(
    spark, make_tables, copies, distinct
):
    last_peaks = [100] * copies + [10**6 + step for step in range(distinct - 1)]
    rows = [
        r
        for p, peak in enumerate(last_peaks)
        for r in make_daily_series(p, [*range(1, 14), peak])
    ]
    clustered_df = models.launch_curve_clusters(
        spark, make_tables(snapshots=rows).data_dir
    )
    assert len(set(collect_tuples(clustered_df, "cluster"))) == min(
        distinct, launches.NUM_LAUNCH_CLUSTERS
    )


def test_neighbour_search_is_exact_on_small_input(spark, sample, curves):
    assert (
        compute_exact_recall(models.similar_launches(spark, sample.data_dir), curves)
        == 1
    )


def test_multi_block_search_meets_target_recall_with_duplicate_and_near_duplicate_curves(
    spark, curves
):
    rng = np.random.default_rng(4)
    points = rng.choice(list(curves.values()), 3000) + rng.normal(0, 0.15, (3000, 14))
    points[::3] = 0
    points[1::3] *= 1e-4
    curves_df = create_literal_df(
        spark, list(enumerate(points.tolist())), CURVES_SCHEMA
    )
    neighbours_df = neighbours.similar_launches(curves_df, block_size=200)
    assert compute_exact_recall(neighbours_df, dict(enumerate(points))) >= 0.93


def test_neighbour_search_reaches_full_recall_with_small_blocks(spark):
    points = np.random.default_rng(5).normal(size=(120, 14))
    curves_df = create_literal_df(
        spark, list(enumerate(points.tolist())), CURVES_SCHEMA
    )
    neighbours_df = neighbours.similar_launches(curves_df, recall=1, block_size=14)
    assert compute_exact_recall(neighbours_df, dict(enumerate(points))) == 1


def test_neighbour_search_returns_all_other_curves_when_fewer_than_six(spark):
    curves_df = create_literal_df(
        spark, [(place_id, [0.0] * 14) for place_id in (3, 1, 2)], CURVES_SCHEMA
    )
    neighbour_rows = collect_tuples(
        neighbours.similar_launches(curves_df), "place_id", "rank", "similar_place_id"
    )
    assert neighbour_rows == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 1),
        (3, 2, 2),
    ]


def test_discover_themes_proposes_rules_covering_synthetic_themes(make_tables):
    titles = ["Super Idle"] * 30 + [
        "Super Fishing Lagoon",
        "Fishing Lagoon",
        "Super Karaoke",
    ] * 6
    games = {
        place_id: [f"{title} {place_id}", 1200 + place_id]
        for place_id, title in enumerate(titles)
    }
    games |= {100 + n: ["Knitting", 3] for n in range(9)}
    tables = make_tables(
        polls=[make_poll(at("2026-04-27"), games)], rules=[rule("idle", ["idle"])]
    )
    catalog_df = scan_catalog(tables.polls)

    proposed_rules_df = themes.discover_themes(catalog_df, tables.rules)
    assert collect_tuples(
        proposed_rules_df, "keywords", "min_players", "new_games", "already_caught"
    ) == [
        (["fishing", "lagoon"], 1200, 12, 0),
        (["karaoke"], 1200, 6, 0),
    ]
    extended_rules_df = tables.rules.unionByName(
        proposed_rules_df, allowMissingColumns=True
    )
    assert find_uncategorized_games(
        catalog_df, extended_rules_df, min_players=500
    ).isEmpty()


def test_discovered_theme_retains_all_keywords(make_tables):
    keywords = [f"word{letter}" for letter in "abcdefghijklmno"]
    games = {
        place_id: ["Idle" if place_id < 30 else " ".join(keywords), 900]
        for place_id in range(36)
    }
    tables = make_tables(
        polls=[make_poll(at("2026-04-27"), games)], rules=[rule("idle", ["idle"])]
    )
    proposed_rules_df = themes.discover_themes(scan_catalog(tables.polls), tables.rules)
    assert collect_tuples(proposed_rules_df, "keywords") == [(keywords,)]
