"""Detect alert conditions: surges, emerging games and anomalous player counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from playtide.functions.growth import mover_growth
from playtide.functions.times import hours_between, utc_date
from playtide.operators.movers import (
    BASELINE_FLOOR,
    compute_daily_baselines,
    with_baselines,
)
from playtide.operators.samples import (
    compute_daily_closes,
    player_counts,
    get_positive_samples,
    get_row_key_columns,
    samples,
)
from playtide.scale.chunks import ChunkedWindow
from playtide.scale.joins import (
    repartition_by_keys,
    join_lookup,
    split_by_hot_keys,
    count_rows_by_key,
)
from playtide.schemas import SAMPLE_KEY, SERIES_KEY

SURGE_PERCENT = 50


def surge_alerts(
    snapshots: DataFrame,
    min_growth: float = SURGE_PERCENT,
    baseline_floor: int = BASELINE_FLOOR,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return the first sample per series and day whose growth exceeds ``min_growth`` percent.

    The baseline matches the daily report: the series' first sample since the start of the previous
    day. Series that fit in one task are shuffled once. For hot keys, individual samples are checked
    only on the few days whose peak could qualify as a surge. ``census`` accepts precomputed
    ``count_rows_by_key`` output for the series; it affects only the query plan, never the result.
    """
    valid_snapshots = snapshots.dropna(subset=SAMPLE_KEY)
    census = (
        count_rows_by_key(valid_snapshots, SERIES_KEY) if census is None else census
    )
    regular_rows, hot_rows = split_by_hot_keys(valid_snapshots, SERIES_KEY, census)
    regular_samples = samples(repartition_by_keys(regular_rows, SERIES_KEY, census))
    regular_candidates = with_baselines(
        regular_samples.withColumn("day", utc_date("ts"))
    )
    hot_rows_with_day = hot_rows.withColumn("day", utc_date("ts"))
    candidate_days = (
        compute_daily_baselines(hot_rows)
        .filter(F.col("baseline.player_count") > baseline_floor)
        .filter(mover_growth("high", "baseline.player_count") > min_growth)
        .select(*SERIES_KEY, "day", "baseline")
    )
    hot_candidates = join_lookup(
        hot_rows_with_day,
        candidate_days,
        [*SERIES_KEY, "day"],
        salt_by=get_row_key_columns(hot_rows_with_day),
    )
    baseline_columns = ("baseline.ts AS old_ts", "baseline.player_count AS old_players")
    columns = (*SAMPLE_KEY, "day", "name", "player_count AS players", *baseline_columns)
    alert = F.struct("ts", "name", "players", "old_ts", "old_players", "growth")
    return (
        regular_candidates.selectExpr(*columns)
        .union(samples(hot_candidates).selectExpr(*columns))
        .filter(F.col("old_players") > baseline_floor)
        .withColumn("growth", mover_growth("players", "old_players"))
        .filter((F.col("old_ts") < F.col("ts")) & (F.col("growth") > min_growth))
        .groupBy(*SERIES_KEY, "day")
        .agg(F.min_by(alert, "ts").alias("alert"))
        .select("category", "place_id", "day", "alert.*")
    )


def surge_follow_through(
    snapshots: DataFrame, days_later: Sequence[int] = (1, 3, 7)
) -> DataFrame:
    """Count how many surges persisted per category, to assess whether its alerts are actionable.

    ``followed`` counts the ``alerts`` with a daily close ``days_later`` days later. Of those, ``held``
    counts closes still surging over the same baseline, and ``faded`` counts closes at or below it.
    """
    follow_ups = (
        surge_alerts(snapshots)
        .withColumn("days_later", F.explode(F.lit(list(days_later))))
        .selectExpr(*SERIES_KEY, "day + days_later AS day", "days_later", "old_players")
    )
    return (
        follow_ups.join(compute_daily_closes(snapshots), [*SERIES_KEY, "day"], "left")
        .groupBy("category", "days_later")
        .agg(
            F.count("*").alias("alerts"),
            F.count("players").alias("followed"),
            F.count_if(mover_growth("players", "old_players") > SURGE_PERCENT).alias(
                "held"
            ),
            F.expr("count_if(players <= old_players) AS faded"),
        )
    )


def emerging_games(
    snapshots: DataFrame, low: int = 5_000, high: int = 10_000, within_hours: int = 120
) -> DataFrame:
    """Return each series' first rise from below ``low`` to above ``high`` within ``within_hours``.

    After filtering out counts between the thresholds, a rise is a low sample followed by a high one.
    """

    def select_outside_thresholds(df: DataFrame) -> DataFrame:
        positive_samples = get_positive_samples(df).selectExpr(
            *SERIES_KEY, "ts", "name", "player_count AS players"
        )
        return positive_samples.filter(~F.col("players").between(low, high))

    alert = F.struct("name", "low_ts", "low_players", "ts", "players", "hours")
    return (
        ChunkedWindow(snapshots, select_outside_thresholds)
        .with_previous({"low_ts": "ts", "low_players": "players"})
        .withColumn("hours", hours_between("low_ts", "ts"))
        .filter(f"players > {high} AND low_players < {low} AND hours <= {within_hours}")
        .groupBy(*SERIES_KEY)
        .agg(F.min_by(alert, "ts").alias("climb"))
        .select("category", "place_id", "climb.*")
    )


def player_anomalies(
    snapshots: DataFrame, lookback: int = 14, max_score: float = 10
) -> DataFrame:
    """Return samples more than ``max_score`` median absolute deviations from the trailing median.

    Using medians prevents one spike or false zero from masking the next.
    """
    lower_mid = (lookback - 1) // 2
    upper_mid = lookback // 2
    deviations_sql = ", ".join(
        f"abs(earlier[{i}] - median_players)" for i in range(lookback)
    )

    def with_previous_counts(df: DataFrame, series_window: WindowSpec) -> DataFrame:
        previous_counts = F.collect_list("players").over(
            series_window.rowsBetween(-lookback, -1)
        )
        return df.withColumn("earlier", previous_counts)

    def build_median_sql(sorted_col: str) -> str:
        return f"(double({sorted_col}[{lower_mid}]) + {sorted_col}[{upper_mid}]) / 2"

    return (
        ChunkedWindow(snapshots, player_counts)
        .look_back(lookback, with_previous_counts)
        .filter(F.size("earlier") == lookback)
        .withColumn("earlier", F.sort_array("earlier"))
        .withColumn("median_players", F.expr(build_median_sql("earlier")))
        # Wrapping in explode prevents Catalyst from re-evaluating both sorts in the final filter.
        .withColumn(
            "distances", F.expr(f"explode(array(sort_array(array({deviations_sql}))))")
        )
        .withColumn("spread", F.expr(build_median_sql("distances")))
        .withColumn("score", F.expr("(players - median_players) / greatest(spread, 1)"))
        .filter(F.abs("score") > max_score)
        .select(
            "category", "place_id", "ts", "players", "median_players", "spread", "score"
        )
    )
