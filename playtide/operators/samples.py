"""Deduplicate snapshots into samples and compute the daily aggregates shared by many analyses.

A *series* is one game in one category. A *sample* is the first row written for a series and
timestamp. A *close* is a series' last positive count of a UTC day; zeros are invalid readings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.times import utc_date
from playtide.scale.joins import (
    KEY_COUNT_COLUMN,
    repartition_by_keys,
    split_by_hot_keys,
)
from playtide.scale.limits import CHUNK_ROWS, TASK_ROWS
from playtide.scale.shared import cut_lineage
from playtide.schemas import SAMPLE_KEY, SERIES_KEY


def get_write_order_key(snapshots: DataFrame) -> Column:
    """Return the tiebreaker for equal timestamps: ``snapshot_id`` if present, else a constant."""
    return (
        F.zeroifnull("snapshot_id") if "snapshot_id" in snapshots.columns else F.lit(0)
    )


def get_row_key_columns(snapshots: DataFrame) -> list[str]:
    """Return the available key columns that identify a row."""
    return [name for name in (*SAMPLE_KEY, "snapshot_id") if name in snapshots.columns]


def get_earliest_sample_key(snapshots: DataFrame) -> Column:
    """Return a sort key that lets ``min_by`` select the earliest sample without deduplication."""
    return F.struct("ts", get_write_order_key(snapshots))


def get_latest_sample_key(snapshots: DataFrame) -> Column:
    """Return a sort key that lets ``max_by`` select the latest sample without deduplication."""
    return F.struct("ts", F.bitwise_not(get_write_order_key(snapshots)))


def samples(snapshots: DataFrame, partition_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on ``(category, place_id, ts)``, keeping the first row written.

    Duplicates are combined map-side before the shuffle. Each column is aggregated separately, so
    unused columns are pruned from the scan. If the input is already partitioned by a column derived
    from the key, pass it in ``partition_columns`` to avoid another shuffle.
    """
    if "snapshot_id" not in snapshots.columns:
        return snapshots
    group_keys = (*SAMPLE_KEY, *partition_columns)
    value_columns = [name for name in snapshots.columns if name not in group_keys]
    first_values = (
        F.expr(f"min_by(`{name}`, zeroifnull(snapshot_id)) AS `{name}`")
        for name in value_columns
    )
    return snapshots.groupBy(*group_keys).agg(*first_values)


def partition_samples_by_day(snapshots: DataFrame) -> DataFrame:
    """Deduplicate and repartition by category and UTC day, splitting large days into even buckets.

    A single shuffle both co-locates duplicates and partitions the rows for writing. Duplicates can
    only overload a task if both their series and a day of its category are hot keys, so only those
    series are deduplicated beforehand. Row counts per series and per day are computed in one pass.
    """
    spark = snapshots.sparkSession
    day = utc_date("ts").alias("_day")
    partition_columns = ["category", "_day"]
    counts = cut_lineage(
        snapshots.select(*SERIES_KEY, day)
        .groupingSets([SERIES_KEY, partition_columns], *SERIES_KEY, "_day")
        .agg(
            F.count("*").alias(KEY_COUNT_COLUMN),
            (F.grouping("_day") == 0).alias("_is_day"),
        )
    )
    series_counts = counts.filter("NOT _is_day")
    day_counts = counts.filter("_is_day")
    num_buckets = F.ceil(F.col(KEY_COUNT_COLUMN) / TASK_ROWS.of(spark))
    # Safe to broadcast: both tables are bounded by the number of categories and days.
    bucket_counts = F.broadcast(
        day_counts.select(*partition_columns, num_buckets.alias("_pieces"))
    )
    hot_categories = F.broadcast(
        day_counts.filter(F.col(KEY_COUNT_COLUMN) > CHUNK_ROWS.of(spark)).select(
            "category"
        )
    )
    non_hot_rows, hot_rows = split_by_hot_keys(
        snapshots,
        SERIES_KEY,
        series_counts.join(hot_categories, "category", "left_semi"),
    )
    bucket_id = F.hash(*partition_columns, F.pmod(F.xxhash64(*SAMPLE_KEY), "_pieces"))
    bucketed = (
        non_hot_rows.unionByName(samples(hot_rows))
        .select("*", day)
        .join(bucket_counts, partition_columns, "left")
        .select(*snapshots.columns, bucket_id.alias("_piece"))
    )
    return samples(
        repartition_by_keys(bucketed, ["_piece"], census=day_counts), ["_piece"]
    ).drop("_piece")


def aggregate_samples(
    snapshots: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Compute ``aggregate_fn(samples(snapshots))``, handling hot keys separately.

    ``aggregate_fn`` must process each ``keys`` group independently. Most keys have too few rows per
    day to benefit from partial aggregation, so they are shuffled once into partitions of bounded
    size. Only hot keys are aggregated in stages, with one shuffle per stage.
    """
    non_hot_rows, hot_rows = split_by_hot_keys(snapshots, keys)
    return aggregate_fn(samples(repartition_by_keys(non_hot_rows, keys))).unionByName(
        aggregate_fn(samples(hot_rows))
    )


def get_positive_samples(snapshots: DataFrame) -> DataFrame:
    """Return samples with a positive player count."""
    return samples(snapshots).filter("player_count > 0")


def player_counts(snapshots: DataFrame) -> DataFrame:
    """Return each sample's key columns and its player count as ``players``."""
    return samples(snapshots).selectExpr(*SAMPLE_KEY, "player_count AS players")


def positive_counts(snapshots: DataFrame) -> DataFrame:
    """Return the ``player_counts`` rows with a positive count."""
    return player_counts(snapshots).filter("players > 0")


def get_latest_snapshot(
    snapshots: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return each key's full latest sample, regardless of age, along with the key's ``first_ts``."""
    row_struct = F.struct(*(name for name in snapshots.columns if name not in keys))
    latest_sample = F.max_by(row_struct, get_latest_sample_key(snapshots)).alias(
        "newest"
    )
    first_ts = F.min("ts").alias("first_ts")
    return (
        snapshots.groupBy(*keys)
        .agg(latest_sample, first_ts)
        .select(*keys, "newest.*", "first_ts")
    )


def get_daily_endpoints(snapshots: DataFrame) -> DataFrame:
    """Return the first and last sample of each series and UTC day."""
    row_struct = F.struct(*snapshots.columns)
    endpoints = F.array(
        F.min_by(row_struct, get_earliest_sample_key(snapshots)),
        F.max_by(row_struct, get_latest_sample_key(snapshots)),
    )
    daily_endpoints = snapshots.groupBy(*SERIES_KEY, utc_date("ts")).agg(
        F.array_distinct(endpoints).alias("ends")
    )
    return daily_endpoints.select(F.inline("ends"))


def compute_daily_closes(snapshots: DataFrame) -> DataFrame:
    """Return the closing count as ``players``, with its sample's details, per series and ``day``.

    Each series has at most one row per day, so windows over the result are safe even for hot keys.
    """
    return (
        get_positive_samples(snapshots)
        .groupBy(*SERIES_KEY, utc_date("ts").alias("day"))
        .agg(
            F.max_by("player_count", "ts").alias("players"),
            *(
                F.max_by(name, "ts").alias(name)
                for name in ("universe_id", "visits", "favorites")
            ),
        )
    )


def compute_daily_peaks(snapshots: DataFrame) -> DataFrame:
    """Return the highest positive count across categories as ``players``, per game and ``day``."""
    return (
        get_positive_samples(snapshots)
        .groupBy("place_id", utc_date("ts").alias("day"))
        .agg(F.max("player_count").alias("players"))
    )
