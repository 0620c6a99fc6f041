"""Publish the dashboard as a single document, JSON Lines or an incrementally updated table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.text import GAME_URL_PREFIX
from playtide.operators.metrics import (
    category_totals,
    compute_game_metrics,
    merge_metrics,
    aggregate_series_updates,
)
from playtide.operators.rules import list_categories
from playtide.scale.shared import cut_lineage
from playtide.schemas import SERIES_KEY
from playtide.sources.document import write_dashboard
from playtide.sources.game_lines import write_game_lines
from playtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportSummary:
    """Game counts and output size of a dashboard export."""

    games_per_category: dict[str, int]
    total_games: int
    bytes_written: int


def export_dashboard(
    snapshots: DataFrame,
    rules: DataFrame,
    warehouse: Warehouse,
    updated_at: datetime,
    url_prefix: str = GAME_URL_PREFIX,
) -> ExportSummary:
    """Overwrite the dashboard document with each rule's ranked games, metrics and history."""
    category_snapshots = snapshots.filter(
        F.col("category").isin(list_categories(rules))
    )
    metrics = cut_lineage(
        compute_game_metrics(category_snapshots, url_prefix=url_prefix)
    )
    bytes_written = write_dashboard(
        metrics, rules, updated_at, warehouse.dashboard_path
    )

    game_counts = dict(
        category_totals(metrics, rules).select("category", "total_games").collect()
    )
    total_games = game_counts.pop(None)
    logger.info(
        "Wrote %d bytes for %d games: %s", bytes_written, total_games, game_counts
    )
    return ExportSummary(game_counts, total_games, bytes_written)


def export_games_jsonl(
    snapshots: DataFrame, warehouse: Warehouse, url_prefix: str = GAME_URL_PREFIX
) -> DataFrame:
    """Overwrite the JSON Lines export (one line per game) and return the exported metrics.

    This format is for consumers that cannot load all games at once.
    """
    metrics = cut_lineage(compute_game_metrics(snapshots, url_prefix=url_prefix))
    write_game_lines(metrics, warehouse.game_lines_path)
    return metrics


def refresh_metrics(
    new_snapshots: DataFrame, warehouse: Warehouse, url_prefix: str = GAME_URL_PREFIX
) -> None:
    """Merge new snapshots into the metrics table, reading and rewriting only the affected data."""
    table = warehouse.metrics
    updates = cut_lineage(aggregate_series_updates(new_snapshots))
    existing_metrics = table.read(updates.select(*SERIES_KEY))
    table.upsert(merge_metrics(existing_metrics, updates, url_prefix=url_prefix))
