"""Maintenance jobs that compact and repair the history and refresh derived tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from playtide.jobs.ingest import SOURCE_HISTORY
from playtide.operators.repair import IS_INVALID_COUNT, repair_samples
from playtide.operators.sketches import build_weekly_game_sketches
from playtide.operators.upkeep import (
    get_latest_universes,
    downsample_history,
    compute_universe_updates,
)
from playtide.scale.shared import cut_lineage
from playtide.schemas import SAMPLE_KEY
from playtide.sources.feeds import scan_id_map
from playtide.sources.store import SnapshotStore
from playtide.sources.warehouse import Warehouse


def compact_history(
    snapshots: DataFrame, target: SnapshotStore, keep_from: datetime
) -> None:
    """Write a downsampled copy of the history to a separate store.

    The source is not modified, so an interruption loses no data and a retry appends only the
    missing rows. Switch readers to the new store after the job completes.
    """
    target.append(downsample_history(snapshots, keep_from), SOURCE_HISTORY)


def repair_history(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the repaired history and the invalid counts table without modifying the source.

    Returns the keys of rows with imputed values, with the number of imputed values in ``filled``.
    """
    repaired_df = cut_lineage(repair_samples(snapshots, keep_false=True))
    warehouse.repaired_store.replace(
        repaired_df.filter("player_count > 0"), SOURCE_HISTORY
    )
    warehouse.false_counts.replace(
        repaired_df.filter(IS_INVALID_COUNT).hint("rebalance")
    )
    return repaired_df.filter("filled > 0").select(*SAMPLE_KEY, "filled")


def update_id_map(
    snapshots: DataFrame, lookups: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert newer lookups into the universe id map, initializing it from history if missing."""
    table = warehouse.id_map
    if not table.exists():
        table.replace(
            get_latest_universes(snapshots).selectExpr(
                "*", "universe_id AS previous_universe_id", "'untouched' AS change"
            )
        )
    table.upsert(compute_universe_updates(table.read(), scan_id_map(lookups)))


def update_game_sketches(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Upsert weekly game sketches. ``snapshots`` must contain complete weeks."""
    warehouse.game_sketches.upsert(build_weekly_game_sketches(snapshots))
