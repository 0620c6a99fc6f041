"""The layout of the warehouse folder, which holds all job outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from playtide.scale.limits import GAME_BUCKETS
from playtide.scale.shared import new_scratch_path
from playtide.schemas import (
    CATEGORY_RULES_SCHEMA,
    GAME_SNAPSHOTS_SCHEMA,
    LEGACY_SNAPSHOTS_SCHEMA,
    SAMPLE_KEY,
    SERIES_KEY,
)
from playtide.sources.outbox import Outbox
from playtide.sources.revisions import RevisionLog
from playtide.sources.store import SnapshotStore
from playtide.sources.upserts import UpsertTable

_METRICS_SCHEMA = """
    category STRING, place_id BIGINT, universe_id BIGINT, name STRING, players BIGINT,
    visits BIGINT, favorites BIGINT, growth_24h DOUBLE, growth_7d DOUBLE, acceleration DOUBLE,
    avg_growth_7d DOUBLE, peak_players BIGINT, peak_ts TIMESTAMP, pct_from_peak DOUBLE,
    days_tracked BIGINT, player_visit_ratio DOUBLE, url STRING, first_ts TIMESTAMP,
    history ARRAY<STRUCT<ts TIMESTAMP, written BIGINT, players BIGINT>>
"""
_RUN_LOG_SCHEMA = """
    run_ts TIMESTAMP, category STRING, failed BOOLEAN, catalog_rows BIGINT, candidates BIGINT,
    resolved BIGINT, unresolved BIGINT, enriched BIGINT, fallback BIGINT, skipped BIGINT,
    saved BIGINT
"""
_CATALOG_QUARANTINE_SCHEMA = """
    run_ts TIMESTAMP, feed_id BIGINT, source_pos BIGINT, entry_key STRING, reason STRING,
    content STRING
"""
_ID_MAP_SCHEMA = """
    place_id BIGINT, universe_id BIGINT, seen_ts TIMESTAMP, previous_universe_id BIGINT,
    change STRING
"""
_GAME_SKETCHES_SCHEMA = (
    "category STRING, week_start DATE, stored_rows BIGINT, sketch BINARY"
)
_RANKINGS_SCHEMA = """
    category STRING, day DATE, period_hours INT, place_id BIGINT, name STRING, players BIGINT,
    old_players BIGINT, growth DOUBLE, rank INT
"""
_LATEST_SCHEMA = """
    category STRING, place_id BIGINT, snapshot_id BIGINT, ts TIMESTAMP, universe_id BIGINT,
    name STRING, player_count BIGINT, visits BIGINT, favorites BIGINT, first_ts TIMESTAMP
"""
_ALERTS_SCHEMA = """
    category STRING, place_id BIGINT, day DATE, ts TIMESTAMP, name STRING, players BIGINT,
    old_ts TIMESTAMP, old_players BIGINT, growth DOUBLE
"""
_WINDOWS_SCHEMA = """
    category STRING, window_start TIMESTAMP, window_end TIMESTAMP, samples BIGINT, games BIGINT,
    mean_players DOUBLE, peak_players BIGINT
"""
_WINDOW_SLOTS_SCHEMA = """
    category STRING, slot BIGINT, place_id BIGINT, samples BIGINT, total_players DOUBLE,
    peak_players BIGINT
"""
_SESSIONS_SCHEMA = """
    category STRING, place_id BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP, samples BIGINT,
    batch_hash BIGINT
"""
_LAUNCH_SHAPES_SCHEMA = "cluster INT, games BIGINT, mean_curve ARRAY<DOUBLE>"
MODELS_SCHEMA = "model STRING, folder STRING, quality MAP<STRING, DOUBLE>"

_CATEGORY_WEEK_BUCKET_SQL = "xxhash64(category, slot DIV 28)"


@dataclass(frozen=True)
class Warehouse:
    """Defines the stores, tables and files under one root. Each is created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the cluster's shared scratch folder."""
        return cls(spark, str(root) if root else new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a file or folder in the warehouse."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, schema: str, *key: str, **layout: object) -> UpsertTable:
        """Return a keyed warehouse table, optionally laid out by ``partitions`` or ``bucket``."""
        return UpsertTable(self.spark, self.path(name), schema, key, **layout)

    def table_by_game(self, name: str, schema: str, *key: str) -> UpsertTable:
        """Return a keyed table bucketed by game, preserving an existing table's bucket count.

        The count is a power of two and bucket IDs start at it, so it can be inferred from any ID.
        """
        buckets = RevisionLog(self.spark, self.path(name)).current_by_bucket()
        count = 1 << (
            min(buckets, default=GAME_BUCKETS.of(self.spark)).bit_length() - 1
        )
        return self.table(
            name, schema, *key, bucket=f"{count} + pmod(xxhash64(place_id), {count})"
        )

    @property
    def store(self) -> SnapshotStore:
        """The snapshot history of all games."""
        return SnapshotStore(self.spark, self.path("snapshots"))

    @property
    def repaired_store(self) -> SnapshotStore:
        """A copy of the history without false counts or gaps; ``filled`` is a row's fill count."""
        return SnapshotStore(
            self.spark, self.path("repaired_snapshots"), {"filled": "INT"}
        )

    @property
    def false_counts(self) -> UpsertTable:
        """The samples quarantined by the latest repair."""
        return self.table("false_counts", GAME_SNAPSHOTS_SCHEMA, *SAMPLE_KEY)

    @property
    def rules(self) -> UpsertTable:
        """The category rules, including those added by onboarding."""
        return self.table(
            "rules", f"{CATEGORY_RULES_SCHEMA}, is_onboarded BOOLEAN", "category"
        )

    @property
    def run_log(self) -> UpsertTable:
        """Ingestion statistics per poll and category."""
        return self.table("run_log", _RUN_LOG_SCHEMA, "run_ts", "category")

    @property
    def catalog_quarantine(self) -> UpsertTable:
        """Unreadable polls and malformed catalog entries."""
        return self.table(
            "catalog_quarantine", _CATALOG_QUARANTINE_SCHEMA, "run_ts", "source_pos"
        )

    @property
    def legacy_quarantine(self) -> UpsertTable:
        """Rows from legacy stores with unparseable timestamps."""
        return self.table(
            "legacy_quarantine", LEGACY_SNAPSHOTS_SCHEMA, "row_id", "category"
        )

    @property
    def id_map(self) -> UpsertTable:
        """The current place-to-universe mapping."""
        return self.table("id_map", _ID_MAP_SCHEMA, "place_id")

    @property
    def metrics(self) -> UpsertTable:
        """Each game's dashboard metrics, with the recent samples needed to update them."""
        return self.table_by_game("metrics", _METRICS_SCHEMA, *SERIES_KEY)

    @property
    def outbox(self) -> Outbox:
        """Chat messages awaiting delivery by a sender."""
        return Outbox(self.spark, self.path("outbox"))

    @property
    def game_sketches(self) -> UpsertTable:
        """A mergeable sketch of the games in each category and week."""
        return self.table(
            "game_sketches", _GAME_SKETCHES_SCHEMA, "week_start", "category"
        )

    @property
    def latest(self) -> UpsertTable:
        """Each game's latest snapshot."""
        return self.table_by_game("latest", _LATEST_SCHEMA, *SERIES_KEY)

    @property
    def alerts(self) -> UpsertTable:
        """Surge alerts per game and day."""
        return self.table_by_game("alerts", _ALERTS_SCHEMA, *SERIES_KEY, "day")

    @property
    def windows(self) -> UpsertTable:
        """Rolling-window activity metrics per category."""
        return self.table("windows", _WINDOWS_SCHEMA, "window_start", "category")

    @property
    def window_slots(self) -> UpsertTable:
        """Six-hour partial aggregates per series, used to compute the rolling windows."""
        bucket = _CATEGORY_WEEK_BUCKET_SQL
        return self.table(
            "window_slots", _WINDOW_SLOTS_SCHEMA, *SERIES_KEY, "slot", bucket=bucket
        )

    @property
    def sessions(self) -> UpsertTable:
        """Each game's presence sessions. An upsert replaces all sessions of a series."""
        return self.table_by_game("sessions", _SESSIONS_SCHEMA, *SERIES_KEY)

    @property
    def launch_shapes(self) -> UpsertTable:
        """The mean curve and game count of each launch-shape cluster."""
        return self.table("launch_shapes", _LAUNCH_SHAPES_SCHEMA, "cluster")

    @property
    def models(self) -> UpsertTable:
        """The location and holdout metrics of each model's current version."""
        return self.table("model_index", MODELS_SCHEMA, "model")

    @property
    def rankings(self) -> UpsertTable:
        """Historical daily top movers. An upsert replaces all rows for a category and day."""
        return self.table(
            "rankings", _RANKINGS_SCHEMA, "day", "category", partitions=("day",)
        )

    @property
    def dashboard_path(self) -> str:
        """The path of the dashboard's single-document JSON export."""
        return self.path("dashboard.json")

    @property
    def game_lines_path(self) -> str:
        """The path of the dashboard's per-game JSON Lines export, partitioned by category."""
        return self.path("games")
