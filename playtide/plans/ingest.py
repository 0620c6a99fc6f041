"""Ingestion queries, from parsing the raw feeds to loading the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.jobs.ingest import (
    SOURCE_POLLS,
    load_history,
    quarantine_catalog,
    run_ingest,
)
from playtide.operators import feed_quality, ingest, rules
from playtide.schemas import SNAPSHOT_COLUMNS
from playtide.sources import feeds
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per game in each parseable poll, with its position in the feed."""
    return feeds.scan_catalog(Tables(spark, data_dir).polls)


def scan_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's place-to-universe mappings, deduplicated across retries."""
    return feeds.scan_id_map(Tables(spark, data_dir).lookups)


def scan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last official record received per poll and universe."""
    return feeds.scan_details(Tables(spark, data_dir).batches)


def catalog_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable polls and malformed entries to surface schema drift."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    quarantine_catalog(Tables(spark, data_dir).polls, warehouse)
    return warehouse.catalog_quarantine.read().drop("content")


def assign_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalog entry to every category whose threshold and keywords it matches."""
    assigned = rules.assign_categories(
        scan_catalog(spark, data_dir), Tables(spark, data_dir).rules
    )
    return assigned.select(
        "run_ts", "category", "place_id", "name", "players", "keyword"
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 matching games by player count per poll and category."""
    return ingest.top_candidates(
        scan_catalog(spark, data_dir), Tables(spark, data_dir).rules
    )


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates with no universe ID and the reason, so missing details are visible."""
    candidates = top_candidates(spark, data_dir)
    return ingest.find_unresolved_places(candidates, Tables(spark, data_dir).lookups)


def reconcile_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled player count and its source for every listed game."""
    reconciled = ingest.enrich(
        scan_catalog(spark, data_dir), Tables(spark, data_dir).feeds
    )
    return reconciled.withColumnRenamed("players", "catalog_players").select(
        "run_ts",
        "place_id",
        "universe_id",
        "catalog_players",
        "playing",
        "player_count",
        "provenance",
    )


def ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Ingest the raw polls for one or all categories and return the stored samples."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_ingest(tables.feeds, tables.rules, warehouse, category)
    return warehouse.store.samples()


def ingest_run_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert stats per poll and rule into the run log and return it, without storing snapshots."""
    tables = Tables(spark, data_dir)
    run_log = Warehouse.at(spark, warehouse_dir).run_log
    outcomes, candidates = ingest.decode_runs(tables.feeds, tables.rules)
    run_log.upsert(ingest.compute_run_stats(outcomes, candidates, tables.rules))
    return run_log.read()


def ingest_resume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the history, then ingest the raw polls, completing any interrupted runs."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_history(tables.snapshots, warehouse)
    run_ingest(tables.feeds, tables.rules, warehouse)
    is_added = F.col("origin") == SOURCE_POLLS
    return warehouse.store.read().select(*SNAPSHOT_COLUMNS, is_added.alias("added"))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect games added, removed or renamed between consecutive polls of a feed."""
    return feed_quality.catalog_changes(scan_catalog(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly rate limits, timeouts, retries and failed calls for the three sources."""
    return feed_quality.feed_health(Tables(spark, data_dir).feeds)


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's catalog and official player counts to assess the fallback's accuracy."""
    reconciled = ingest.enrich(
        scan_catalog(spark, data_dir), Tables(spark, data_dir).feeds
    )
    return feed_quality.compute_source_discrepancy(reconciled)


def lookup_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily hits and stale results of a simulated nightly cache of slow universe lookups."""
    return feed_quality.lookup_reuse(Tables(spark, data_dir).lookups)
