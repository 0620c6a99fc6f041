"""Scheduled pipeline: ingest landed polls, export the dashboard and write the daily reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.text import GAME_URL_PREFIX
from playtide.jobs.dashboard import export_dashboard
from playtide.jobs.ingest import SOURCE_POLLS, run_ingest
from playtide.jobs.reports import publish_reports, read_reports
from playtide.operators.movers import DAILY
from playtide.operators.reports import DEFAULT_CHAT_ID
from playtide.scale.shared import cut_lineage
from playtide.sources.document import read_dashboard
from playtide.sources.feeds import Feeds
from playtide.sources.warehouse import Warehouse


class NothingLandedError(RuntimeError):
    """Raised when a cycle has no polls from which to derive its ``as_of`` timestamp."""


def run_cycle(
    feeds: Feeds,
    rules: DataFrame,
    warehouse: Warehouse,
    chat_id: str = DEFAULT_CHAT_ID,
    url_prefix: str = GAME_URL_PREFIX,
) -> datetime:
    """Run the three stages in order as of the latest poll, and return that poll's timestamp.

    A failed stage aborts the cycle. Each stage is idempotent and the timestamp is derived from the
    data, so a retry after any failure completes the cycle without creating duplicates.
    """
    rules = cut_lineage(rules)
    as_of = run_ingest(feeds, rules, warehouse).newest_run
    if as_of is None:
        raise NothingLandedError("No catalog poll has landed")
    store = warehouse.store
    export_dashboard(store.samples(), rules, warehouse, as_of, url_prefix)
    period_samples = store.samples(
        first_date=DAILY.start(as_of).date(), last_date=as_of.date()
    )
    publish_reports(period_samples, rules, warehouse, as_of, chat_id=chat_id)
    return as_of


def read_cycle_summary(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return each category's row count from polls, top dashboard game and report message."""
    added_counts = (
        warehouse.store.read()
        .filter(F.col("origin") == SOURCE_POLLS)
        .groupBy("category")
        .agg(F.count("*").alias("added"))
    )
    top_games = read_dashboard(warehouse.spark, warehouse.dashboard_path, top=1)
    return (
        top_games.join(read_reports(warehouse, as_of), "category")
        .join(added_counts, "category", "left")
        .selectExpr(
            "category",
            "as_of",
            "zeroifnull(added) AS added",
            "total_games",
            "place_id AS top_place_id",
            "players AS top_players",
            "growth_24h AS top_growth_24h",
            "text",
        )
    )
