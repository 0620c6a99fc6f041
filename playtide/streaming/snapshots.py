"""Incrementally update tables from a stream of snapshots.

When bounded per-series state is sufficient, each batch is merged into that state. When a late row
can change the results of adjacent rows, only the affected results are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide.functions.text import GAME_URL_PREFIX
from playtide.functions.times import start_of_day
from playtide.jobs.dashboard import refresh_metrics
from playtide.operators import activity
from playtide.operators.alerts import surge_alerts
from playtide.operators.movers import DAILY
from playtide.operators.reports import (
    DEFAULT_CHAT_ID,
    build_outbox_messages,
    render_reports,
)
from playtide.operators.run_movers import (
    rank_movers_by_run,
    number_runs,
    split_series_by_length,
)
from playtide.operators.samples import get_daily_endpoints, get_latest_snapshot
from playtide.scale.joins import prefilter_by_keys, count_rows_by_key
from playtide.scale.shared import cut_lineage
from playtide.schemas import (
    GAME_SNAPSHOTS_SCHEMA,
    SAMPLE_KEY,
    SERIES_KEY,
    SNAPSHOT_VALUE_COLUMNS,
)
from playtide.session import create_literal_df
from playtide.sources.warehouse import Warehouse
from playtide.streaming.arrivals import (
    ArrivalLog,
    CategoryDay,
    AffectedDays,
    filter_by_keys,
    shift_days,
    get_affected_days,
    expand_keys_by_offsets,
)
from playtide.streaming.landing import Landing

_SNAPSHOT_ID_COLUMNS = ("snapshot_id", *SAMPLE_KEY)
_VALUE_COLUMNS = ("name", "player_count")


def stream_game_metrics(
    landing: Landing, warehouse: Warehouse, url_prefix: str = GAME_URL_PREFIX
) -> StreamingQuery:
    """Refresh dashboard metrics for the series in each batch.

    The metrics table is the state: it holds each series' latest samples, and no series expires.
    """
    stream = landing.read(warehouse.spark, GAME_SNAPSHOTS_SCHEMA)
    return landing.start(
        stream,
        lambda batch, _: refresh_metrics(batch, warehouse, url_prefix),
        warehouse,
        "metrics",
    )


def stream_latest_snapshots(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Upsert the latest snapshot of each series. A late row can only lower ``first_ts``."""
    table = warehouse.latest
    stream = get_latest_snapshot(landing.read(warehouse.spark, GAME_SNAPSHOTS_SCHEMA))
    return landing.start(
        stream, lambda updates, _: table.upsert(updates), warehouse, "latest"
    )


def _stream_by_day(
    landing: Landing,
    warehouse: Warehouse,
    stream_name: str,
    update_fn: Callable[[DataFrame, ArrivalLog, AffectedDays], None],
    value_columns: Sequence[str] = SNAPSHOT_VALUE_COLUMNS,
) -> StreamingQuery:
    """Call ``update_fn`` with each non-empty batch, the arrival log and the affected days."""
    arrivals = ArrivalLog(warehouse, stream_name, value_columns)

    def process_batch(batch: DataFrame, _: int) -> None:
        if days := get_affected_days(batch):
            update_fn(batch, arrivals, days)

    return landing.start(
        landing.read(warehouse.spark, GAME_SNAPSHOTS_SCHEMA),
        process_batch,
        warehouse,
        stream_name,
    )


def stream_movers_reports(
    landing: Landing,
    rules: DataFrame,
    warehouse: Warehouse,
    chat_id: str = DEFAULT_CHAT_ID,
) -> StreamingQuery:
    """Upsert a daily movers message into the outbox for every run of a category that has a rule.

    A sample affects runs from its timestamp to the end of the next day, so only those messages are
    regenerated. For samples before those runs, only each series' daily endpoints are needed.
    """

    def update_reports(
        batch: DataFrame, arrivals: ArrivalLog, days: AffectedDays
    ) -> None:
        arrivals.add(batch, days)
        next_day_starts = {
            (category, day): start_of_day(day)
            for category, day in shift_days(days, [1])
        }
        cutoff_by_day = {
            key: bounds.first_ts for key, bounds in days.items()
        } | next_day_starts
        cutoffs = create_literal_df(
            warehouse.spark,
            [(*key, cutoff_by_day.get(key)) for key in shift_days(days, (-1, 0, 1))],
            "category STRING, day DATE, since TIMESTAMP",
        )
        broadcast_rules = F.broadcast(rules)
        cutoffs = F.broadcast(
            cut_lineage(filter_by_keys(cutoffs, broadcast_rules.select("category")))
        )

        def read_with_cutoffs(partitions: Iterable[CategoryDay]) -> DataFrame:
            snapshots = arrivals.read(partitions).select(
                *_SNAPSHOT_ID_COLUMNS, "day", *_VALUE_COLUMNS
            )
            return snapshots.join(cutoffs, ["category", "day"])

        lookback = read_with_cutoffs(
            shift_days(days, (-1, 0)).difference(next_day_starts)
        )
        endpoints = cut_lineage(
            get_daily_endpoints(lookback.filter("since IS NULL OR ts < since"))
        )
        samples = (
            read_with_cutoffs(cutoff_by_day)
            .filter("ts >= since")
            .union(endpoints)
            .drop("day", "since")
        )

        series = split_series_by_length(samples)
        runs = number_runs(series.times())
        affected_runs = runs.join(cutoffs, ["category", "day"]).filter("ts >= since")
        affected_runs = affected_runs.withColumnRenamed("ts", "as_of").join(
            broadcast_rules, "category"
        )
        reports = render_reports(
            rank_movers_by_run(series, runs), affected_runs, DAILY.hours
        )
        warehouse.outbox.upsert(build_outbox_messages(reports, chat_id))

    return _stream_by_day(landing, warehouse, "reports", update_reports)


def _subtract_distinct_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Subtract ``right`` from an already distinct ``left``, saving a shuffle over ``subtract``."""
    return left.join(
        right, [left[c].eqNullSafe(right[c]) for c in left.columns], "left_anti"
    )


def stream_surge_alerts(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Write each surge alert in the batch that first detects it; update or retract it as needed.

    A sample only affects alerts for its own series, on the same day and the next.
    """
    table = warehouse.alerts

    def update_alerts(
        batch: DataFrame, arrivals: ArrivalLog, days: AffectedDays
    ) -> None:
        batch_counts = count_rows_by_key(batch, SERIES_KEY)
        series_keys = batch_counts.select(*SERIES_KEY)
        # Count the stored rows before appending the batch, to avoid reading the batch again.
        row_counts = batch_counts.union(
            count_rows_by_key(
                prefilter_by_keys(arrivals.near(days), series_keys), SERIES_KEY
            )
        )
        arrivals.add(batch, days)

        affected_days = F.broadcast(
            create_literal_df(
                batch.sparkSession,
                [*shift_days(days, (0, 1))],
                "category STRING, day DATE",
            )
        )
        stored = filter_by_keys(table.read(series_keys), affected_days)
        surges = filter_by_keys(
            surge_alerts(
                prefilter_by_keys(arrivals.near(days), series_keys), census=row_counts
            ),
            affected_days,
        )
        recomputed = cut_lineage(
            filter_by_keys(surges, series_keys).select(stored.columns)
        )
        table.upsert(
            _subtract_distinct_rows(recomputed, stored),
            replacing=_subtract_distinct_rows(stored, recomputed),
        )

    return _stream_by_day(landing, warehouse, "alerts", update_alerts, _VALUE_COLUMNS)


def stream_category_windows(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Update the rolling activity windows that contain a sample from the batch.

    Samples are re-read only for the affected slots, and are also filtered to the affected series
    unless there are too many. The rest of each window comes from stored slot aggregates.
    """
    slots_table = warehouse.window_slots
    max_offset = activity.WINDOW_SLOTS - 1

    def update_windows(
        batch: DataFrame, arrivals: ArrivalLog, days: AffectedDays
    ) -> None:
        arrivals.add(batch, days)
        slot = activity.window_slot("ts").alias("slot")
        # Safe to broadcast: the size is bounded by the number of rules and time slots.
        affected_slots = F.broadcast(
            cut_lineage(batch.select("category", slot).distinct())
        )
        series_keys = cut_lineage(batch.select(*SERIES_KEY).distinct())
        samples = prefilter_by_keys(
            filter_by_keys(arrivals.near(days).select("*", slot), affected_slots),
            series_keys,
        )
        slots_table.upsert(activity.aggregate_slots(samples.drop("slot")))

        nearby_slots = slots_table.read(
            expand_keys_by_offsets(
                affected_slots, "slot", range(-max_offset, max_offset + 1)
            )
        )
        affected_windows = expand_keys_by_offsets(
            affected_slots, "slot", range(-max_offset, 1)
        )
        warehouse.windows.upsert(
            filter_by_keys(activity.category_windows(nearby_slots), affected_windows)
        )

    return _stream_by_day(
        landing, warehouse, "windows", update_windows, ["player_count"]
    )


def stream_presence_sessions(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Merge each batch's new sample timestamps into the sessions of their series.

    A timestamp is new until its row is in the arrival log, which is written last. If the stream
    stops just before that write, the sessions' ``batch_hash`` shows the batch was already merged.
    Unlike a batch ID, the hash remains valid if the checkpoint is lost.
    """
    table = warehouse.sessions
    arrivals = ArrivalLog(warehouse, "sessions", values=())

    def process_batch(batch: DataFrame, _: int) -> None:
        days = get_affected_days(batch)
        if not days:
            return
        batch_hash = batch.agg(F.sum(F.hash("snapshot_id", *SAMPLE_KEY))).first()[0]
        sample_keys = batch.select(*SAMPLE_KEY).distinct()
        new_keys = sample_keys.join(
            arrivals.with_keys_of(batch, days), list(SAMPLE_KEY), "left_anti"
        )
        stored = table.read(batch.select(*SERIES_KEY))
        partial_sessions = activity.build_partial_sessions(new_keys)
        stored_hash = F.max("batch_hash").over(Window.partitionBy(*SERIES_KEY))
        pending = (
            stored.unionByName(partial_sessions, allowMissingColumns=True)
            .withColumn("is_merged", stored_hash.eqNullSafe(batch_hash))
            .filter("NOT is_merged")
        )
        table.upsert(
            activity.merge_sessions(pending).withColumn("batch_hash", F.lit(batch_hash))
        )
        arrivals.add(batch, days)

    stream = landing.read(warehouse.spark, GAME_SNAPSHOTS_SCHEMA)
    return landing.start(stream, process_batch, warehouse, "sessions")
