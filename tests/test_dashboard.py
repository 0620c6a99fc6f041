"""Tests for dashboard metrics against hand-computed values, and for the exported JSON."""

import json
import re
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playtide.jobs.dashboard import (
    export_dashboard,
    export_games_jsonl,
    refresh_metrics,
)
from playtide.operators.metrics import (
    METRIC_COLUMNS,
    TREND_COLUMNS,
    category_totals,
    compute_game_metrics,
    compute_point_in_time_metrics,
)
from playtide.session import session_setting
from playtide.sources.document import read_dashboard
from playtide.sources.files import StagingFolder
from playtide.sources.game_lines import RECORD_FIELDS, read_game_lines
from playtide.sources.warehouse import Warehouse
from tests.rows import (
    assert_same_rows,
    at,
    make_daily_series,
    collect_records,
    rule,
    collect_tuples,
)

UPDATED_AT = at("2026-05-16 10:00:00.25")


def build_expected_export(metrics_df):
    """Return the expected JSON record for each game, grouped by category and in rank order."""
    games_by_category = {}
    for row in sorted(
        collect_records(metrics_df), key=lambda row: (-row["players"], row["place_id"])
    ):
        record_json = json.dumps(
            {name: row[name] for name in RECORD_FIELDS}, default=datetime.isoformat
        )
        games_by_category.setdefault(row["category"], []).append(
            json.loads(record_json)
        )
    return games_by_category


def test_game_metrics_match_hand_computed_values(make_tables):
    player_counts = {
        1: [1000, 1100, 1200, 1000, 1500, 2000, 2000, 1600, 1800],
        2: [700],
        3: [800, 801],
        4: [1000, 1200, 900],
        5: [9999] + [1000] * 60,
        6: [0, 0, 0],
        7: [10, 0, 5],
    }
    rows = [
        row
        for place_id, series in player_counts.items()
        for row in make_daily_series(place_id, series)
    ]
    metrics_df = compute_game_metrics(make_tables(snapshots=rows).snapshots)
    assert collect_tuples(metrics_df, "place_id", *TREND_COLUMNS[:-1]) == [
        (1, 12.5, 63.64, 32.5, 9.86, 2000, at("2026-05-13 09:00"), -10.0, 9),
        (2, None, None, None, None, 700, at("2026-05-16 09:00"), 0.0, 1),
        (3, 0.12, 0.12, None, None, 801, at("2026-05-16 09:00"), 0.0, 2),
        (4, -25.0, -10.0, -45.0, -2.5, 1200, at("2026-05-15 09:00"), -25.0, 3),
        (5, 0.0, 0.0, 0.0, 0.0, 1000, at("2026-03-18 09:00"), 0.0, 60),
        (6, None, None, None, None, 0, at("2026-05-14 09:00"), None, 3),
        (7, None, -50.0, None, -100.0, 10, at("2026-05-14 09:00"), -50.0, 3),
    ]


def test_details_use_latest_sample_even_when_null(make_tables):
    rows = []
    for place_id, latest_details in enumerate([{}, {"visits": 0, "favorites": 0}]):
        rows += make_daily_series(
            place_id, [5], "2026-05-15", visits=5, favorites=5, universe_id=5
        )
        rows += make_daily_series(place_id, [5], "2026-05-16", **latest_details)
    metrics_df = compute_game_metrics(
        make_tables(snapshots=rows).snapshots, url_prefix="/g/"
    )
    assert collect_tuples(metrics_df, "url", "universe_id", "visits", "favorites") == [
        ("/g/0", None, None, None),
        ("/g/1", None, None, 0),
    ]


@pytest.mark.parametrize("max_points", [8, 13, 60])
def test_latest_backfill_rows_match_current_metrics(awkward, max_points):
    columns = ("category", "place_id", "players", *TREND_COLUMNS)
    backfill_df = compute_point_in_time_metrics(awkward.snapshots, max_points)
    latest_ts_df = backfill_df.groupBy("category", "place_id").agg(
        F.max("ts").alias("ts")
    )
    assert_same_rows(
        backfill_df.join(latest_ts_df, latest_ts_df.columns).select(*columns),
        compute_game_metrics(awkward.snapshots, max_points).select(*columns),
    )


def test_backfill_rejects_history_window_shorter_than_one_week(awkward):
    with pytest.raises(ValueError):
        compute_point_in_time_metrics(awkward.snapshots, max_points=7)


def test_distributed_export_writes_single_minified_document(
    awkward, as_if_huge, warehouse
):
    export_dashboard(
        awkward.snapshots.limit(5), awkward.rules, warehouse, at("2026-01-01")
    )
    summary = export_dashboard(awkward.snapshots, awkward.rules, warehouse, UPDATED_AT)

    games_by_category = build_expected_export(compute_game_metrics(awkward.snapshots))
    expected_categories = {
        row["category"]: {
            "label": row["label"],
            "total_games": len(games_by_category.get(row["category"], [])),
            "games": games_by_category.get(row["category"], []),
        }
        for row in collect_records(awkward.rules.orderBy("ordinal", "category"))
    }
    exported_bytes = Path(warehouse.dashboard_path).read_bytes()
    expected_document = {
        "updated_at": "2026-05-16T10:00:00.250000+00:00",
        "categories": expected_categories,
    }
    assert json.dumps(json.loads(exported_bytes)) == json.dumps(expected_document)
    assert not re.search(rb"\s", re.sub(rb'"(?:[^"\\]|\\.)*"', b"", exported_bytes))
    assert summary.bytes_written == len(exported_bytes)
    assert summary.games_per_category == {
        key: len(games_by_category.get(key, [])) for key in expected_categories
    }
    assert summary.total_games == sum(summary.games_per_category.values())
    assert [path.name for path in Path(warehouse.root).glob("[!.]*")] == [
        "dashboard.json"
    ]


def test_export_is_identical_on_filesystem_with_concat_support(
    spark, awkward, as_if_huge, warehouse
):
    export_dashboard(awkward.snapshots, awkward.rules, warehouse, UPDATED_AT)
    concat_warehouse = Warehouse(spark, warehouse.path("other"))
    with (
        session_setting(
            spark, "fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem"
        ),
        session_setting(spark, "fs.file.impl.disable.cache", "true"),
    ):
        export_dashboard(awkward.snapshots, awkward.rules, concat_warehouse, UPDATED_AT)
    assert (
        Path(concat_warehouse.dashboard_path).read_bytes()
        == Path(warehouse.dashboard_path).read_bytes()
    )
    assert [path.name for path in Path(concat_warehouse.root).iterdir()] == [
        "dashboard.json"
    ]


def test_read_dashboard_is_independent_of_split_size(spark, awkward, warehouse):
    export_dashboard(awkward.snapshots, awkward.rules, warehouse, UPDATED_AT)
    games = collect_records(read_dashboard(spark, warehouse.dashboard_path))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 101):
        assert_same_rows(read_dashboard(spark, warehouse.dashboard_path), games)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 9001):
        top_games_df = read_dashboard(spark, warehouse.dashboard_path, top=2)
    assert_same_rows(top_games_df, [game for game in games if game["game_pos"] <= 2])


def test_failed_export_preserves_previous_document(awkward, warehouse, monkeypatch):
    export_dashboard(awkward.snapshots.limit(1), awkward.rules, warehouse, UPDATED_AT)
    files_before = {path: path.read_bytes() for path in Path(warehouse.root).iterdir()}
    monkeypatch.setattr(StagingFolder, "publish_file", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        export_dashboard(awkward.snapshots, awkward.rules, warehouse, UPDATED_AT)
    assert {
        path: path.read_bytes() for path in Path(warehouse.root).iterdir()
    } == files_before


def test_export_without_games_or_rules_writes_valid_document(
    spark, make_tables, warehouse
):
    tables = make_tables(rules=[rule("b"), rule("a")])
    export_dashboard(warehouse.store.samples(), tables.rules, warehouse, UPDATED_AT)
    dashboard_df = read_dashboard(spark, warehouse.dashboard_path)
    assert collect_tuples(
        dashboard_df, "category", "category_pos", "total_games", "game_pos", "place_id"
    ) == [
        ("a", 1, 0, 0, None),
        ("b", 2, 0, 0, None),
    ]
    empty_rules_df = make_tables().rules
    export_dashboard(tables.snapshots, empty_rules_df, warehouse, UPDATED_AT)
    assert json.loads(Path(warehouse.dashboard_path).read_text())["categories"] == {}
    assert read_dashboard(spark, warehouse.dashboard_path).isEmpty()
    assert collect_tuples(
        category_totals(compute_game_metrics(tables.snapshots), empty_rules_df)
    ) == [(None, None, 0, 0)]


def test_jsonl_export_preserves_nulls_and_overwrites_previous_export(
    spark, make_tables, warehouse
):
    stale_tables = make_tables(snapshots=make_daily_series(1, [1], category="gone"))
    export_games_jsonl(stale_tables.snapshots, warehouse)
    current_df = make_tables(snapshots=make_daily_series(2, [3, 4])).snapshots
    export_games_jsonl(current_df, warehouse)
    export_games_jsonl(current_df, warehouse)

    (path,) = Path(warehouse.game_lines_path).rglob("*.json")
    assert path.parent.name == "category=idle"
    assert [json.loads(path.read_text())] == build_expected_export(
        compute_game_metrics(current_df)
    )["idle"]
    exported_df = read_game_lines(spark, warehouse.game_lines_path)
    assert collect_tuples(exported_df, "category", "place_id", "growth_24h") == [
        ("idle", 2, 33.33)
    ]


def test_refresh_writes_only_affected_series_and_is_idempotent(
    spark, awkward, warehouse
):
    is_new = "place_id = 7 AND snapshot_id % 2 = 0"
    refresh_metrics(awkward.snapshots.filter(f"NOT ({is_new})"), warehouse)
    for _ in range(2):
        refresh_metrics(awkward.snapshots.filter(is_new), warehouse)
        assert_same_rows(
            warehouse.metrics.read().select(*METRIC_COLUMNS),
            compute_game_metrics(awkward.snapshots).drop("history"),
        )
    latest_revision_dir = max(Path(warehouse.path("metrics")).iterdir())
    assert set(
        collect_tuples(spark.read.parquet(str(latest_revision_dir)), "place_id")
    ) == {(7,)}


def test_refresh_applies_url_prefix(make_tables, warehouse):
    refresh_metrics(
        make_tables(snapshots=make_daily_series(7, [1])).snapshots, warehouse, "/games/"
    )
    assert collect_tuples(warehouse.metrics.read(), "url") == [("/games/7",)]
