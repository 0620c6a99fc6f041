"""Publish top-movers reports to the outbox and backfill historical rankings."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.times import as_utc, between_dates, utc_date
from playtide.operators.movers import DAILY, Period, rank_movers_by_day, rank_top_movers
from playtide.operators.reports import (
    DEFAULT_CHAT_ID,
    build_outbox_messages,
    render_reports,
)
from playtide.operators.rules import select_rules
from playtide.sources.warehouse import Warehouse

_LOOKBACK_DAYS = (1, 7)


def publish_reports(
    snapshots: DataFrame,
    rules: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    period: Period = DAILY,
    category: str | None = None,
    chat_id: str = DEFAULT_CHAT_ID,
) -> None:
    """Write one top-movers message per rule to the outbox without sending it.

    Processes one category or all of them; an unknown category raises before anything is written.
    Messages are upserted by category, ``as_of`` and period.
    """
    rules = select_rules(rules, category)
    if category is not None:
        snapshots = snapshots.filter(F.col("category") == category)
    as_of_col = F.lit(as_utc(as_of))
    movers = rank_top_movers(snapshots, as_of, period).withColumn("as_of", as_of_col)
    reports = render_reports(movers, rules.withColumn("as_of", as_of_col), period.hours)
    warehouse.outbox.upsert(build_outbox_messages(reports, chat_id))


def read_reports(
    warehouse: Warehouse,
    as_of: datetime,
    period: Period = DAILY,
    category: str | None = None,
) -> DataFrame:
    """Read the outbox messages for ``as_of`` and ``period``, optionally filtered by category."""
    report_filter = (F.col("as_of") == as_utc(as_of)) & (
        F.col("period_hours") == period.hours
    )
    messages = warehouse.outbox.read(as_utc(as_of).date()).filter(report_filter)
    return (
        messages if category is None else messages.filter(F.col("category") == category)
    )


def backfill_movers(
    snapshots: DataFrame,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Recompute daily and weekly rankings for a date range, leaving other dates unchanged."""
    lookback_start = first_day and first_day - timedelta(days=max(_LOOKBACK_DAYS))
    snapshots_with_lookback = snapshots.filter(
        between_dates("ts", lookback_start, last_day)
    )
    snapshots_in_range = snapshots.filter(between_dates("ts", first_day, last_day))
    days_to_replace = snapshots_in_range.select(
        "category", utc_date("ts").alias("day")
    ).distinct()
    rankings = rank_movers_by_day(snapshots_with_lookback, _LOOKBACK_DAYS)
    if first_day is not None:
        rankings = rankings.filter(F.col("day") >= first_day)
    warehouse.rankings.upsert(rankings, replacing=days_to_replace)
