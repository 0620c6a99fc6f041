"""Queries for dashboard metrics and exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.times import as_utc
from playtide.jobs.cycle import read_cycle_summary, run_cycle
from playtide.jobs.dashboard import (
    export_dashboard,
    export_games_jsonl,
    refresh_metrics,
)
from playtide.jobs.ingest import load_history
from playtide.operators import metrics
from playtide.operators.samples import get_latest_snapshot
from playtide.plans.defaults import DASHBOARD_UPDATED_AT, LAST_METRICS_REFRESH
from playtide.schemas import SAMPLE_KEY
from playtide.sources.document import read_dashboard
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse


def dashboard_game_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export per-game growth, acceleration, peak and engagement as JSON Lines and return them."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return export_games_jsonl(Tables(spark, data_dir).snapshots, warehouse).drop(
        "history"
    )


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    updated_at: datetime = DASHBOARD_UPDATED_AT,
) -> DataFrame:
    """Export the dashboard as a single JSON document and return the games read back from it."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    export_dashboard(tables.snapshots, tables.rules, warehouse, updated_at)
    return read_dashboard(spark, warehouse.dashboard_path).select(
        "updated_at",
        "category",
        "category_pos",
        "label",
        "total_games",
        "game_pos",
        "place_id",
        "name",
        "players",
        "growth_24h",
        "peak_ts",
        "history",
    )


def dashboard_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    last_refresh: datetime = LAST_METRICS_REFRESH,
) -> DataFrame:
    """Merge samples since the last refresh into the metrics table and label rows by change type."""
    snapshots = Tables(spark, data_dir).snapshots
    warehouse = Warehouse.at(spark, warehouse_dir)
    cutoff = F.lit(as_utc(last_refresh))
    if not warehouse.metrics.exists():
        refresh_metrics(snapshots.filter(F.col("ts") < cutoff), warehouse)
    refresh_metrics(snapshots.filter(F.col("ts") >= cutoff), warehouse)
    change_type = (
        F.when(F.col("first_ts") >= cutoff, "inserted")
        .when(F.element_at("history", -1)["ts"] >= cutoff, "updated")
        .otherwise("unchanged")
    )
    return warehouse.metrics.read().select(
        *metrics.METRIC_COLUMNS, change_type.alias("change")
    )


def scheduled_cycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the history, then run ingestion, the dashboard export and the daily reports."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_history(tables.snapshots, warehouse)
    return read_cycle_summary(
        warehouse, run_cycle(tables.feeds, tables.rules, warehouse)
    )


def metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time dashboard metrics for every historical sample."""
    return metrics.compute_point_in_time_metrics(Tables(spark, data_dir).snapshots)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games in each category by latest player count and report its staleness."""
    return metrics.build_leaderboard(Tables(spark, data_dir).snapshots)


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest 60 samples as chart points, oldest first."""
    return metrics.build_chart_points(Tables(spark, data_dir).snapshots)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and sum their latest player counts per rule category, with a grand total."""
    tables = Tables(spark, data_dir)
    counts = tables.snapshots.selectExpr(
        "snapshot_id", *SAMPLE_KEY, "player_count AS players"
    )
    return metrics.category_totals(get_latest_snapshot(counts), tables.rules)


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-game growth over an elapsed day, week and month to cross-check the dashboard."""
    return metrics.calendar_growth(Tables(spark, data_dir).snapshots)
