"""Activity over time: sliding window aggregates per category and sessionization per game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.times import MICROS_PER_HOUR, add_hours, time_bucket_index
from playtide.operators.samples import aggregate_samples
from playtide.schemas import SERIES_KEY

WINDOW_HOURS = 24
SLIDE_HOURS = 6
WINDOW_SLOTS = WINDOW_HOURS // SLIDE_HOURS
SESSION_GAP_HOURS = 48


def window_slot(ts: Column | str) -> Column:
    """Return the index of the six-hour slot containing ``ts``. A window starts at each slot."""
    return time_bucket_index(ts, SLIDE_HOURS * MICROS_PER_HOUR)


def aggregate_slots(snapshots: DataFrame) -> DataFrame:
    """Aggregate samples to one row per series and ``slot``, regardless of sampling frequency."""

    def compute_slot_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEY, window_slot("ts").alias("slot")).agg(
            F.count("*").alias("samples"),
            F.expr("sum(double(player_count)) AS total_players"),
            F.max("player_count").alias("peak_players"),
        )

    return aggregate_samples(snapshots, compute_slot_metrics)


def category_windows(slots: DataFrame) -> DataFrame:
    """Roll up ``aggregate_slots`` output into 24-hour windows per category, keyed by start slot.

    Each game is counted once per window, at its first slot in that window.
    """
    previous_slot = F.lag("slot").over(Window.partitionBy(*SERIES_KEY).orderBy("slot"))
    is_first_in_window = F.expr(
        "place_id IS NOT NULL AND (previous IS NULL OR previous < slot)"
    )
    window_start = F.timestamp_micros(F.col("slot") * (SLIDE_HOURS * MICROS_PER_HOUR))
    return (
        slots.withColumn("previous", previous_slot)
        .withColumn(
            "slot", F.explode(F.expr(f"sequence(slot - {WINDOW_SLOTS - 1}, slot)"))
        )
        .groupBy("category", "slot")
        .agg(
            F.sum("samples").alias("samples"),
            F.count_if(is_first_in_window).alias("games"),
            F.expr("sum(total_players) / sum(samples) AS mean_players"),
            F.max("peak_players").alias("peak_players"),
        )
        .withColumns(
            {
                "window_start": window_start,
                "window_end": add_hours(window_start, WINDOW_HOURS),
            }
        )
    )


def build_partial_sessions(
    observations: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Aggregate distinct ``(category, place_id, ts)`` into partial sessions too short to contain a gap.

    Time bucketing bounds the number of partial sessions per series, regardless of sampling frequency.
    """
    return (
        observations.groupBy(
            *SERIES_KEY,
            time_bucket_index("ts", gap_hours * MICROS_PER_HOUR).alias("slot"),
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("samples"),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge each series' partial or full sessions that overlap or are at most ``gap_hours`` apart."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_ts") > add_hours("seen_until", gap_hours)
    return (
        sessions.withColumn("seen_until", max_previous_end)
        .withColumn("session", F.count_if(is_new_session).over(series_window))
        .groupBy(*SERIES_KEY, "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("samples").alias("samples"),
        )
        .drop("session")
    )
