"""Queries that load, audit and maintain the stored history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playtide.jobs.ingest import import_legacy, load_history
from playtide.jobs.upkeep import compact_history, repair_history, update_id_map
from playtide.operators import families, upkeep
from playtide.plans import defaults
from playtide.schemas import SNAPSHOT_COLUMNS
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse


def scan_store(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    categories: Sequence[str] = defaults.SCAN_CATEGORIES,
    first_date: date = defaults.SCAN_FIRST_DATE,
    last_date: date = defaults.SCAN_LAST_DATE,
) -> DataFrame:
    """Load the history into the store and read back the given categories and date range."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_history(Tables(spark, data_dir).snapshots, warehouse)
    filtered_df = warehouse.store.read(categories, first_date, last_date)
    return filtered_df.select(*SNAPSHOT_COLUMNS, "snapshot_date")


def import_legacy_stores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stores: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge the legacy per-category stores into the history and return each row's import outcome.

    ``stores`` maps each category to its location, if they are not all in the legacy dump table.
    """
    tables = Tables(spark, data_dir, legacy_stores=stores)
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_history(tables.snapshots, warehouse)
    outcomes_df = import_legacy(tables.legacy_snapshots, warehouse)
    return outcomes_df.select(
        "category", "row_id", "place_id", "ts", "player_count", "outcome"
    )


def store_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    keep_from: datetime = defaults.KEEP_FULL_HISTORY_FROM,
) -> DataFrame:
    """Populate a new warehouse's store, deduplicating by key and downsampling old history."""
    store = Warehouse.at(spark, warehouse_dir).store
    compact_history(Tables(spark, data_dir).snapshots, store, keep_from)
    return store.read().select("snapshot_id", *SNAPSHOT_COLUMNS)


def store_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a history with invalid counts removed and values forward-filled for failed calls."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    repair_history(Tables(spark, data_dir).snapshots, warehouse)
    columns = (
        "snapshot_id",
        "name",
        "player_count",
        "universe_id",
        "visits",
        "favorites",
        "filled",
    )
    return warehouse.repaired_store.read().select(
        "category", "place_id", "ts", *columns
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, late rows, false zeros and missing details by category and day."""
    tables = Tables(spark, data_dir)
    return upkeep.store_audit(tables.snapshots, tables.rules)


def missed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a rule's category has no snapshots."""
    tables = Tables(spark, data_dir)
    return upkeep.find_missed_run_days(tables.snapshots, tables.rules)


def id_map_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the landed lookups into the place-to-universe mapping table and return it."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    update_id_map(tables.snapshots, tables.lookups, warehouse)
    return warehouse.id_map.read()


def game_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places that ever shared a universe into families, across current and legacy stores."""
    tables = Tables(spark, data_dir)
    id_columns = ("place_id", "universe_id")
    links_df = tables.snapshots.select(*id_columns).union(
        tables.legacy_snapshots.select(*id_columns)
    )
    return families.assign_game_families(links_df)
