"""Store maintenance: data quality audits, downsampling, legacy imports and universe mapping."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.times import as_utc, parse_iso_timestamp, utc_date
from playtide.operators.metrics import recent_history
from playtide.operators.samples import get_latest_snapshot, samples
from playtide.scale.chunks import ChunkedWindow, min_aggregate
from playtide.scale.joins import join_lookup
from playtide.scale.shared import cut_lineage
from playtide.schemas import SAMPLE_KEY, SERIES_KEY, SNAPSHOT_VALUE_COLUMNS


def find_late_rows(snapshots: DataFrame) -> DataFrame:
    """Return keys and IDs of rows written after a row with a later timestamp in the same series."""

    def get_id_ranges(df: DataFrame) -> DataFrame:
        id_bounds = F.min("snapshot_id").alias("first_id"), F.max("snapshot_id").alias(
            "last_id"
        )
        return df.groupBy(*SAMPLE_KEY).agg(*id_bounds)

    row_keys = snapshots.select(*SAMPLE_KEY, "snapshot_id")
    late_keys = (
        ChunkedWindow(row_keys, get_id_ranges)
        .fold_earlier({"overtaken_by": min_aggregate("first_id")}, newest_first=True)
        .filter("overtaken_by < last_id")
        .select(*SAMPLE_KEY, "overtaken_by")
    )
    return join_lookup(row_keys, late_keys, SAMPLE_KEY).filter(
        "overtaken_by < snapshot_id"
    )


def store_audit(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Count duplicate, conflicting, late, non-positive and incomplete rows per category and day."""
    quality_checks = {
        "non_positive": "player_count <= 0",
        "no_universe": "universe_id IS NULL",
        "no_visits": "visits IS NULL",
    }
    values = F.struct(*SNAPSHOT_VALUE_COLUMNS)
    day = utc_date("ts").alias("day")
    daily_counts = (
        snapshots.groupBy(*SAMPLE_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            (F.min(values) != F.max(values)).alias("conflict"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in quality_checks.items()
            ),
        )
        .groupBy("category", day)
        .agg(
            F.count("*").alias("samples"),
            F.count_if("conflict").alias("conflicts"),
            *(F.sum(name).alias(name) for name in ("stored_rows", *quality_checks)),
        )
    )
    late_counts = (
        find_late_rows(snapshots)
        .groupBy("category", day)
        .agg(F.count("*").alias("late_rows"))
    )
    return (
        daily_counts.join(late_counts, ["category", "day"], "left")
        .join(rules.selectExpr("category", "true AS has_rule"), "category", "left")
        .fillna({"late_rows": 0, "has_rule": False})
        .select(
            "category",
            "day",
            "has_rule",
            "stored_rows",
            "samples",
            "conflicts",
            "late_rows",
            *quality_checks,
        )
    )


def find_missed_run_days(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Find date ranges with no rows for each rule, within the date range of the full history."""
    run_days = cut_lineage(
        snapshots.select("category", utc_date("ts").alias("day")).distinct()
    )
    # Sentinel dates just outside the range let lead() detect leading and trailing gaps too.
    sentinel_dates = run_days.selectExpr("array(min(day) - 1, max(day) + 1)").scalar()
    sentinel_rows = rules.select("category", sentinel_dates.alias("fences")).selectExpr(
        "category", "explode(fences) AS day"
    )
    return (
        run_days.join(rules, "category", "left_semi")
        .unionByName(sentinel_rows)
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("category").orderBy("day")),
        )
        .selectExpr(
            "category",
            "day + 1 AS first_day",
            "next_day - 1 AS last_day",
            "datediff(next_day, day) - 1 AS days",
        )
        .filter("days > 0")
    )


def downsample_history(snapshots: DataFrame, keep_from: datetime) -> DataFrame:
    """Deduplicate samples and downsample those before ``keep_from`` to the last one per day.

    Each series' dashboard points are always retained, so the dashboard does not change.
    """
    deduplicated = samples(snapshots)
    is_old = F.col("ts") < as_utc(keep_from)
    last_per_day = (
        snapshots.filter(is_old)
        .groupBy(*SERIES_KEY, utc_date("ts"))
        .agg(F.max("ts").alias("ts"))
    )
    retained_keys = last_per_day.select(*SAMPLE_KEY).union(
        recent_history(snapshots).select(*SAMPLE_KEY)
    )
    downsampled = deduplicated.filter(is_old).join(
        retained_keys, list(SAMPLE_KEY), "left_semi"
    )
    return downsampled.unionByName(deduplicated.filter(~is_old))


def parse_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Deduplicate legacy rows and parse ``ts`` (null if invalid), keeping it raw in ``ts_text``."""
    return (
        legacy.dropDuplicates(["row_id", "category"])
        .withColumnRenamed("ts", "ts_text")
        .withColumn("ts", parse_iso_timestamp("ts_text"))
    )


def classify_legacy_rows(legacy_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each parsed legacy row with its import ``outcome``.

    One of ``bad_ts``, ``already_stored``, ``repeat`` (duplicates a lower-ID row) or ``imported``.
    """
    valid_rows = legacy_rows.filter("ts IS NOT NULL")
    all_keys = valid_rows.select(*SAMPLE_KEY, "row_id").unionByName(
        stored.selectExpr(*SAMPLE_KEY, "true AS is_stored"), allowMissingColumns=True
    )
    duplicate_keys = (
        all_keys.groupBy(*SAMPLE_KEY)
        .agg(
            F.min("row_id").alias("first_id"),
            F.max("row_id").alias("last_id"),
            F.max("is_stored").alias("is_stored"),
        )
        .filter("first_id < last_id OR (is_stored AND first_id IS NOT NULL)")
    )
    outcome = F.expr(
        "CASE WHEN is_stored THEN 'already_stored' WHEN first_id < row_id THEN 'repeat'"
        " ELSE 'imported' END"
    )
    return (
        join_lookup(valid_rows, duplicate_keys, SAMPLE_KEY, "left")
        .select(*legacy_rows.columns, outcome.alias("outcome"))
        .unionByName(
            legacy_rows.filter("ts IS NULL").withColumn("outcome", F.lit("bad_ts"))
        )
    )


def get_latest_universes(snapshots: DataFrame) -> DataFrame:
    """Return the latest resolved universe ID for each place, across all categories."""
    resolved = samples(snapshots.drop(*SNAPSHOT_VALUE_COLUMNS[1:])).filter(
        "universe_id <> 0"
    )
    return get_latest_snapshot(resolved, ["place_id"]).selectExpr(
        "place_id", "universe_id", "ts AS seen_ts"
    )


def compute_universe_updates(current: DataFrame, id_map: DataFrame) -> DataFrame:
    """Return the rows to upsert into the place-to-universe mapping from newer lookups."""
    latest_lookups = id_map.groupBy("place_id").agg(
        F.max_by("universe_id", "run_ts").alias("universe_id"),
        F.max("run_ts").alias("seen_ts"),
    )
    existing = current.selectExpr(
        "place_id", "universe_id AS previous_universe_id", "seen_ts AS known_ts"
    )
    return (
        latest_lookups.join(existing, "place_id", "left")
        .filter("known_ts IS NULL OR known_ts < seen_ts")
        .selectExpr(
            "* EXCEPT (known_ts)",
            "CASE WHEN known_ts IS NULL THEN 'inserted'"
            " WHEN universe_id = previous_universe_id THEN 'confirmed' ELSE 'moved' END AS change",
        )
    )
