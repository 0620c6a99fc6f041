"""Queries over the full history of games and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.upkeep import update_game_sketches
from playtide.operators import audience, lifecycle, sketches, titles, trends
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game and day, forward-filling missing player counts."""
    return lifecycle.daily_series_filled(Tables(spark, data_dir).snapshots)


def all_time_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's all-time peak and maximum drawdown, beyond the dashboard's 60 samples."""
    return lifecycle.all_time_peaks(Tables(spark, data_dir).snapshots)


def tracking_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's streaks of consecutive runs in a category, and the gaps between them."""
    return lifecycle.tracking_spells(Tables(spark, data_dir).snapshots)


def weekly_counter_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly visit and favorite gains per game, separating out downward corrections."""
    return lifecycle.compute_weekly_counter_gains(Tables(spark, data_dir).snapshots)


def minutes_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visit duration per game and week from player counts and new visits."""
    return lifecycle.minutes_per_visit(Tables(spark, data_dir).snapshots)


def decay_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the half-life, in days, of each game's player count after its peak."""
    return lifecycle.estimate_decay_half_life(Tables(spark, data_dir).snapshots)


def known_game_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every game with each well-known game, aligned by days since first seen."""
    tables = Tables(spark, data_dir)
    return lifecycle.known_game_comparison(tables.snapshots, tables.known_games)


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's official names with their validity intervals."""
    return titles.build_name_history(Tables(spark, data_dir).snapshots)


def rename_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player count lift around each rename, which usually signals a game update."""
    return titles.rename_lift(Tables(spark, data_dir).snapshots)


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's smoothed level and trend to dampen single-sample noise."""
    return trends.smoothed_trend(Tables(spark, data_dir).snapshots)


def growth_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each game's history into stable phases to date sustained shifts in player count."""
    return trends.growth_phases(Tables(spark, data_dir).snapshots)


def daily_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rankings per category, with rank changes and new entries."""
    return audience.compute_daily_rank_changes(Tables(spark, data_dir).snapshots)


def category_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total audience and audience concentration per category and day."""
    return audience.aggregate_daily_audience(Tables(spark, data_dir).snapshots)


def audience_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily player changes per category to games that entered, grew, shrank or left."""
    return audience.audience_flows(Tables(spark, data_dir).snapshots)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game retention per category, with cohorts defined by first-seen week."""
    return audience.compute_cohort_retention(Tables(spark, data_dir).snapshots)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-of-week seasonality per category to distinguish weekend peaks from growth."""
    return audience.compute_weekday_profile(Tables(spark, data_dir).snapshots)


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of visits and favorites with player counts per category."""
    return audience.engagement_correlation(Tables(spark, data_dir).snapshots)


def approx_distinct_games(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a sketch per category and week, then estimate distinct games at each grouping level."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    update_game_sketches(Tables(spark, data_dir).snapshots, warehouse)
    return sketches.estimate_distinct_games(warehouse.game_sketches.read())
