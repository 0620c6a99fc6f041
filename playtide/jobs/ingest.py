"""Ingest landed polls, historical snapshots and legacy data into the snapshot store."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.times import from_micros, utc_date
from playtide.operators.ingest import (
    MAX_CANDIDATES,
    decode_runs,
    project_snapshots,
    compute_run_stats,
)
from playtide.operators.rules import cross_join_categories, select_rules
from playtide.operators.samples import partition_samples_by_day
from playtide.operators.upkeep import classify_legacy_rows, parse_legacy_rows
from playtide.scale.shared import cut_lineage
from playtide.sources.feeds import Feeds, scan_rejects
from playtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Values of the store's `origin` column.
SOURCE_POLLS = "polls"
SOURCE_HISTORY = "history"
SOURCE_LEGACY = "legacy"


@dataclass(frozen=True)
class IngestSummary:
    """Counts of processed and failed polls, and the timestamp of the latest landed poll."""

    polls: int
    failed_polls: int
    newest_run: datetime | None


def run_ingest(
    feeds: Feeds,
    rules: DataFrame,
    warehouse: Warehouse,
    category: str | None = None,
    cap: int = MAX_CANDIDATES,
) -> IngestSummary:
    """Ingest runs missing from the run log, including late arrivals, and then log them.

    A run is a (poll, rule) pair. It is logged only after its rows are written, so a retry completes
    an interrupted run. No response bodies are read if nothing is pending. Unreadable polls are
    logged as failed, do not block other polls and are not retried. The job processes one category
    or all of them; an unknown category raises before anything is written.
    """
    rules = select_rules(rules, category)
    run_key = ["run_ts", "category"]
    poll_timestamps = feeds.polls.select("run_ts")
    ts_range = poll_timestamps.selectExpr(
        "min(unix_micros(run_ts))", "max(unix_micros(run_ts))"
    ).first()
    if ts_range[0] is None:
        return IngestSummary(0, 0, None)
    min_run_ts, max_run_ts = map(from_micros, ts_range)
    logged_runs = warehouse.run_log.read().filter(
        F.col("run_ts").between(min_run_ts, max_run_ts)
    )
    expected_runs = cross_join_categories(poll_timestamps.distinct(), rules)
    pending_runs = cut_lineage(expected_runs.join(logged_runs, run_key, "left_anti"))
    if pending_runs.isEmpty():
        return IngestSummary(0, 0, max_run_ts)

    outcomes, candidates = decode_runs(
        feeds.of_runs(pending_runs), rules, cap, pending_runs
    )
    candidates = cut_lineage(candidates)
    if not candidates.isEmpty():
        warehouse.store.append(project_snapshots(candidates), SOURCE_POLLS)
    warehouse.run_log.upsert(
        compute_run_stats(outcomes, candidates, rules).join(
            pending_runs, run_key, "left_semi"
        )
    )

    poll_count, failed_count = outcomes.selectExpr(
        "count(*)", "count_if(failed)"
    ).first()
    if failed_count:
        logger.warning(
            "%d of %d polls were unreadable; the run log lists them",
            failed_count,
            poll_count,
        )
    return IngestSummary(poll_count, failed_count, max_run_ts)


def quarantine_catalog(polls: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine unreadable polls and malformed entries, with their payloads, for inspection."""
    warehouse.catalog_quarantine.upsert(scan_rejects(polls))


def load_history(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Load historical samples into the store."""
    warehouse.store.append(
        partition_samples_by_day(snapshots), SOURCE_HISTORY, is_by_day=True
    )


def import_legacy(legacy_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge legacy rows into the store and return each row with its ``outcome``.

    ``legacy_df`` is the union of all legacy stores, with each row tagged by category (see
    ``union_categories``). Rows with unparseable timestamps are quarantined unchanged.
    """
    parsed_df = cut_lineage(parse_legacy_rows(legacy_df))
    min_date, max_date = parsed_df.agg(
        F.min(utc_date("ts")), F.max(utc_date("ts"))
    ).first()
    existing_samples = warehouse.store.samples(
        first_date=min_date or date.max, last_date=max_date or date.min
    )
    classified_df = cut_lineage(classify_legacy_rows(parsed_df, existing_samples))

    warehouse.store.append(classified_df.filter("outcome = 'imported'"), SOURCE_LEGACY)
    invalid_ts_df = classified_df.filter("outcome = 'bad_ts'").withColumn(
        "ts", F.col("ts_text")
    )
    warehouse.legacy_quarantine.upsert(invalid_ts_df)
    return classified_df
