"""Queries that replay the collected tables through the streaming jobs and return their output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide.operators.metrics import METRIC_COLUMNS
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse
from playtide.streaming import ingest, snapshots
from playtide.streaming.landing import Landing, replay


def _replay_snapshots(
    tables: Tables, warehouse_dir: str | None, job: Callable[..., StreamingQuery]
) -> Warehouse:
    """Replay snapshots through a streaming job in write order, including late-arriving rows."""
    warehouse = Warehouse.at(tables.spark, warehouse_dir)
    landing = Landing(warehouse.path("landing/snapshots"))
    replay(
        tables.snapshots,
        F.col("snapshot_id"),
        landing,
        partial(job, warehouse=warehouse),
    )
    return warehouse


def stream_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the polls as a stream and return the stored samples."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    job = partial(ingest.stream_ingest, tables=tables, warehouse=warehouse)
    replay(
        tables.polls,
        F.unix_micros("run_ts"),
        Landing(warehouse.path("landing/polls")),
        job,
    )
    return warehouse.store.samples()


def stream_game_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update dashboard metrics from streamed snapshots and return the latest published version."""
    job = snapshots.stream_game_metrics
    warehouse = _replay_snapshots(Tables(spark, data_dir), warehouse_dir, job)
    return warehouse.metrics.read().select(*METRIC_COLUMNS)


def stream_movers_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a daily movers message for each streamed run and return the outbox."""
    tables = Tables(spark, data_dir)
    job = partial(snapshots.stream_movers_reports, rules=tables.rules)
    return _replay_snapshots(tables, warehouse_dir, job).outbox.read()


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Raise surge alerts from streamed snapshots and return those not retracted by late data."""
    job = snapshots.stream_surge_alerts
    return _replay_snapshots(Tables(spark, data_dir), warehouse_dir, job).alerts.read()


def stream_latest_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each game's latest streamed snapshot and return the resulting table."""
    job = snapshots.stream_latest_snapshots
    return _replay_snapshots(Tables(spark, data_dir), warehouse_dir, job).latest.read()


def stream_category_windows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute rolling 24-hour activity metrics per category from streamed snapshots."""
    job = snapshots.stream_category_windows
    return _replay_snapshots(Tables(spark, data_dir), warehouse_dir, job).windows.read()


def stream_presence_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize streamed snapshots and return each game's presence sessions."""
    job = snapshots.stream_presence_sessions
    warehouse = _replay_snapshots(Tables(spark, data_dir), warehouse_dir, job)
    return warehouse.sessions.read().drop("batch_hash")
