"""Queries on growth over a period: rankings, reports and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.reports import backfill_movers, publish_reports, read_reports
from playtide.operators import alerts, movers
from playtide.operators.movers import CUTOFF_MODES, DAILY, WEEKLY, Period
from playtide.plans.defaults import REPORT_AS_OF
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse


def top_movers_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return each category's ten fastest-growing games over the last day."""
    return movers.rank_top_movers(Tables(spark, data_dir).snapshots, as_of, DAILY)


def top_movers_weekly(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return each category's ten fastest-growing games over the last seven days."""
    return movers.rank_top_movers(Tables(spark, data_dir).snapshots, as_of, WEEKLY)


def _publish_and_read_reports(
    tables: Tables,
    warehouse_dir: str | None,
    as_of: datetime,
    period: Period,
    category: str | None,
) -> DataFrame:
    warehouse = Warehouse.at(tables.spark, warehouse_dir)
    publish_reports(tables.snapshots, tables.rules, warehouse, as_of, period, category)
    return read_reports(warehouse, as_of, period, category)


def daily_movers_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    category: str | None = None,
) -> DataFrame:
    """Publish each rule's daily top movers report to the outbox and return the reports."""
    return _publish_and_read_reports(
        Tables(spark, data_dir), warehouse_dir, as_of, DAILY, category
    )


def weekly_movers_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    category: str | None = None,
) -> DataFrame:
    """Publish each rule's weekly top movers report to the outbox and return the reports."""
    return _publish_and_read_reports(
        Tables(spark, data_dir), warehouse_dir, as_of, WEEKLY, category
    )


def period_endpoints(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return each game's first and last sample of the day and week, for both cutoff modes."""
    periods = [
        Period(period.hours, mode)
        for period in (DAILY, WEEKLY)
        for mode in CUTOFF_MODES
    ]
    return movers.get_period_endpoints(
        Tables(spark, data_dir).snapshots, as_of, periods
    )


def trend_band_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Count games per category in each of the five trend bands, for daily and weekly periods."""
    return movers.count_movers_by_trend_band(Tables(spark, data_dir).snapshots, as_of)


def movers_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the daily and weekly top ten for every past day and return the stored rankings."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    backfill_movers(Tables(spark, data_dir).snapshots, warehouse)
    return warehouse.rankings.read()


def surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a game grew by more than 50% over the daily period."""
    return alerts.surge_alerts(Tables(spark, data_dir).snapshots)


def surge_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surges per category that persisted or faded after one, three and seven days."""
    return alerts.surge_follow_through(Tables(spark, data_dir).snapshots)


def emerging_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that grew from under 5,000 to over 10,000 players within five days."""
    return alerts.emerging_games(Tables(spark, data_dir).snapshots)


def player_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to each game's recent samples, such as spurious zeros and spikes."""
    return alerts.player_anomalies(Tables(spark, data_dir).snapshots)
