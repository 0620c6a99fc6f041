"""Full-history metrics per game: daily series, peaks, tracking streaks, counter gains and decay."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.growth import raw_pct_change
from playtide.functions.times import hours_between, utc_date, utc_week
from playtide.operators.samples import (
    compute_daily_closes,
    compute_daily_peaks,
    positive_counts,
    get_positive_samples,
    get_row_key_columns,
    samples,
    aggregate_samples,
)
from playtide.scale.chunks import (
    ChunkedWindow,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
)
from playtide.scale.joins import join_lookup
from playtide.scale.ranking import with_rank
from playtide.scale.shared import cut_lineage
from playtide.schemas import SAMPLE_KEY, SERIES_KEY

COUNTERS = ("visits", "favorites")
_FLAT_SLOPE_TOLERANCE = 1e-6


def daily_series_filled(snapshots: DataFrame) -> DataFrame:
    """Resample each series to one row per day, forward-filling the closing count across gaps."""
    return aggregate_samples(snapshots, _fill_missing_days)


def _fill_missing_days(sampled: DataFrame) -> DataFrame:
    daily_ohlc = sampled.groupBy(*SERIES_KEY, utc_date("ts").alias("sampled_day")).agg(
        F.count("*").alias("samples"),
        F.min_by("player_count", "ts").alias("open_players"),
        F.max("player_count").alias("high_players"),
        F.min("player_count").alias("low_players"),
        F.max_by("player_count", "ts").alias("close_players"),
    )
    next_day = F.lead("sampled_day").over(
        Window.partitionBy(*SERIES_KEY).orderBy("sampled_day")
    )
    unfilled_cols = ("open_players", "high_players", "low_players")
    return (
        daily_ohlc.withColumn(
            "gap", F.zeroifnull(F.datediff(next_day, "sampled_day") - 1)
        )
        .selectExpr("*", "explode(sequence(0, gap)) AS days_since_sample")
        .selectExpr(
            "category",
            "place_id",
            "sampled_day + days_since_sample AS day",
            "IF(days_since_sample = 0, samples, 0) AS samples",
            *(
                f"IF(days_since_sample = 0, {name}, NULL) AS {name}"
                for name in unfilled_cols
            ),
            "close_players",
            "days_since_sample",
        )
    )


def all_time_peaks(snapshots: DataFrame) -> DataFrame:
    """Compute each series' all-time peak player count and maximum drawdown."""
    return (
        ChunkedWindow(snapshots, positive_counts)
        .fold_earlier({"high": max_aggregate("players")})
        .withColumn(
            "drawdown", raw_pct_change("players", F.greatest("high", "players"))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max_by("players", "ts").alias("players"),
            F.max("players").alias("peak_players"),
            F.expr("max(IF(players <= high, NULL, ts)) AS peak_ts"),
            F.min(F.struct("drawdown", "ts")).alias("trough"),
        )
        .select(
            "category",
            "place_id",
            "players",
            "peak_players",
            "peak_ts",
            raw_pct_change("players", "peak_players").alias("pct_from_peak"),
            F.col("trough.drawdown").alias("max_drawdown"),
            F.col("trough.ts").alias("trough_ts"),
        )
    )


def tracking_spells(snapshots: DataFrame) -> DataFrame:
    """Find streaks of consecutive runs in which each game was listed in its category."""
    runs = cut_lineage(snapshots.select("category", "ts").distinct())
    latest_runs = runs.groupBy("category").agg(F.max("ts").alias("newest_ts"))
    points = join_lookup(
        samples(snapshots).select(*SAMPLE_KEY, "player_count"),
        with_rank(runs, ["category"], ["ts"], "run"),
        ["ts", "category"],
        census=snapshots,
    )
    streaks = ChunkedWindow(cut_lineage(points)).stretches(
        watched="run",
        continues=lambda previous, run: run == previous + 1,
        folds={
            "first_ts": min_aggregate("ts"),
            "last_ts": max_aggregate("ts"),
            "runs": sum_aggregate(F.lit(1)),
            "peak_players": max_aggregate("player_count"),
            "missed_before": max_aggregate(F.expr("nullif(run - previous - 1, 0)")),
        },
    )
    return join_lookup(streaks, latest_runs, ["category"]).selectExpr(
        "category",
        "place_id",
        "stretch AS spell",
        "first_ts",
        "last_ts",
        "runs",
        "peak_players",
        "missed_before",
        "last_ts = newest_ts AS ongoing",
    )


def compute_weekly_counter_gains(snapshots: DataFrame) -> DataFrame:
    """Convert cumulative counters to weekly gains, reporting downward corrections separately."""

    def unpivot_counters(df: DataFrame) -> DataFrame:
        unpivoted = samples(df).unpivot(
            list(SAMPLE_KEY), list(COUNTERS), "measure", "reading"
        )
        return unpivoted.filter("reading > 0")

    return (
        ChunkedWindow(snapshots, unpivot_counters)
        .with_previous({"previous": "reading"}, within=["measure"])
        .filter("previous IS NOT NULL")
        .groupBy("category", "place_id", "measure", utc_week("ts").alias("week_start"))
        .agg(
            F.count("*").alias("step_count"),
            F.expr("sum(greatest(reading - previous, 0)) AS gained"),
            F.expr("sum(greatest(previous - reading, 0)) AS removed"),
        )
    )


def minutes_per_visit(snapshots: DataFrame, max_gap_hours: int = 48) -> DataFrame:
    """Estimate the average visit duration per series and week using Little's law.

    Between consecutive samples, play time is the mean player count times the elapsed time, and
    new visits are the increase in ``visits``. Intervals are excluded if the gap is too long, the
    counter decreases or the universe changes, since each universe has its own counter. Unlike
    the ratio of players to lifetime visits, this metric does not decline as a game ages.
    """

    def select_visit_samples(df: DataFrame) -> DataFrame:
        valid_samples = get_positive_samples(df).filter("visits > 0")
        valid_samples = valid_samples.withColumn(
            "now", F.struct("ts", "player_count", "visits", "universe_id")
        )
        return valid_samples.select(*SAMPLE_KEY, "now")

    return (
        ChunkedWindow(snapshots, select_visit_samples)
        .with_previous({"old": "now"})
        .withColumn("hours", hours_between("old.ts", "ts"))
        .filter(f"hours <= {max_gap_hours} AND now.visits >= old.visits")
        .filter("now.universe_id <=> old.universe_id")
        .groupBy("category", "place_id", utc_week("ts").alias("week_start"))
        .agg(
            F.expr(
                "sum(hours * (old.player_count + now.player_count) / 2) AS player_hours"
            ),
            F.expr("sum(now.visits - old.visits) AS new_visits"),
        )
        .withColumn(
            "minutes_per_visit", F.expr("try_divide(60 * player_hours, new_visits)")
        )
    )


def estimate_decay_half_life(snapshots: DataFrame, min_closes: int = 7) -> DataFrame:
    """Estimate each series' half-life by fitting exponential decay to closes from its peak on."""
    series_window = Window.partitionBy(*SERIES_KEY)
    peak_day = F.min_by("day", F.struct(-F.col("players"), "day")).over(series_window)
    log_players = F.log("players")
    days_since_peak = F.datediff("day", "peak_day")
    slope = F.col("slope")
    return (
        compute_daily_closes(snapshots)
        .withColumn("peak_day", peak_day)
        .filter("day >= peak_day")
        .groupBy("category", "place_id", "peak_day")
        .agg(
            F.max("players").alias("peak_players"),
            F.min("players").alias("lowest"),
            F.count("*").alias("closes"),
            F.regr_slope(log_players, days_since_peak).alias("slope"),
            F.regr_r2(log_players, days_since_peak).alias("r_squared"),
        )
        .filter(f"closes >= {min_closes} AND lowest < peak_players")
        .withColumn(
            "half_life_days",
            F.when(slope < -_FLAT_SLOPE_TOLERANCE, -math.log(2) / slope),
        )
        .drop("lowest")
    )


def compute_peaks_by_age(snapshots: DataFrame) -> DataFrame:
    """Return each game's daily peaks, with its ``first_day`` and the ``age_days`` since then."""
    first_day = F.min("day").over(Window.partitionBy("place_id"))
    peaks = compute_daily_peaks(snapshots).withColumn("first_day", first_day)
    return peaks.withColumn("age_days", F.datediff("day", "first_day"))


def known_game_comparison(snapshots: DataFrame, known_games: DataFrame) -> DataFrame:
    """Benchmark every game against each well-known game, aligned on days since first seen."""
    known_game_snapshots = join_lookup(
        snapshots,
        known_games.select("place_id"),
        ["place_id"],
        salt_by=get_row_key_columns(snapshots),
    )
    benchmarks = compute_peaks_by_age(known_game_snapshots).selectExpr(
        "age_days", "place_id AS known_place_id", "players AS known_players"
    )
    nicknames = known_games.withColumnRenamed("place_id", "known_place_id")
    return (
        compute_peaks_by_age(snapshots)
        .select("place_id", "age_days", "players")
        .transform(join_lookup, benchmarks, ["age_days"])
        .filter("place_id <> known_place_id")
        .groupBy("place_id", "known_place_id")
        .agg(
            F.count("*").alias("shared_days"),
            F.expr("count_if(players > known_players) AS days_ahead"),
            F.max("age_days").alias("age_days"),
            F.max_by("players", "age_days").alias("players"),
            F.max_by("known_players", "age_days").alias("known_players"),
        )
        .transform(join_lookup, nicknames, ["known_place_id"])
        .selectExpr(
            "place_id",
            "known_place_id",
            "nickname",
            "shared_days",
            "days_ahead",
            "age_days",
            "players",
            "known_players",
            "players / known_players AS ratio",
        )
    )
