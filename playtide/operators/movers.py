"""Rank games by player growth over a period.

Growth compares the last sample of a series in the period with the first. The first count must
exceed a minimum baseline so that tiny games do not top the list. There is no fallback baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.growth import mover_growth
from playtide.functions.text import trend_bucket
from playtide.functions.times import as_utc, calendar_window, utc_date
from playtide.operators.samples import get_latest_sample_key, get_earliest_sample_key
from playtide.scale.ranking import top_k
from playtide.schemas import SERIES_KEY

BASELINE_FLOOR = 500
TOP_MOVERS = 10
CUTOFF_MODES = ("day", "exact")


@dataclass(frozen=True)
class Period:
    """A lookback period in hours.

    By default the start is truncated to UTC midnight. A report generated just after today's run
    would otherwise miss yesterday's run by minutes and have no baseline.
    """

    hours: int
    cutoff: str = "day"

    def __post_init__(self) -> None:
        if self.hours <= 0 or self.cutoff not in CUTOFF_MODES:
            raise ValueError(
                f"A period needs positive hours and a cutoff among {CUTOFF_MODES}"
            )

    def start(self, as_of: datetime) -> datetime:
        """Return the inclusive start of the period ending at ``as_of``."""
        exact_start = as_utc(as_of) - timedelta(hours=self.hours)
        if self.cutoff == "exact":
            return exact_start
        return exact_start.replace(hour=0, minute=0, second=0, microsecond=0)


DAILY = Period(24)
WEEKLY = Period(168)


def filter_by_periods(
    snapshots: DataFrame, as_of: datetime, periods: Sequence[Period]
) -> DataFrame:
    """Return each row once per period containing it. The widest range is pushed down to the scan."""
    period_bounds = (
        F.struct(
            F.lit(period.hours).alias("period_hours"),
            F.lit(period.cutoff).alias("cutoff_mode"),
            F.lit(period.start(as_of)).alias("period_start"),
        )
        for period in periods
    )
    earliest_start = min(period.start(as_of) for period in periods)
    return (
        snapshots.filter(F.col("ts").between(earliest_start, as_utc(as_of)))
        .select("*", F.inline(F.array(*period_bounds)))
        .filter("ts >= period_start")
        .drop("period_start")
    )


def get_period_endpoints(
    snapshots: DataFrame, as_of: datetime, periods: Sequence[Period]
) -> DataFrame:
    """Return the first and last sample of each series with at least two samples in a period."""
    return (
        filter_by_periods(snapshots, as_of, periods)
        .groupBy(*SERIES_KEY, "period_hours", "cutoff_mode")
        .agg(
            F.count_distinct("ts").alias("samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("player_count", get_earliest_sample_key(snapshots)).alias(
                "old_players"
            ),
            F.max_by("player_count", get_latest_sample_key(snapshots)).alias("players"),
            F.max_by("name", get_latest_sample_key(snapshots)).alias("name"),
        )
        .filter("last_ts > first_ts")
        .selectExpr("category", "* EXCEPT (category)")
    )


def with_growth(endpoints: DataFrame, floor: int = BASELINE_FLOOR) -> DataFrame:
    """Keep series whose baseline exceeds ``floor`` and add a ``growth`` column."""
    eligible = endpoints.filter(F.col("old_players") > floor)
    return eligible.withColumn("growth", mover_growth("players", "old_players"))


def rank_movers(
    movers: DataFrame, groups: Sequence[str], top_n: int = TOP_MOVERS
) -> DataFrame:
    """Return each group's top N by rounded, signed growth. Declines appear when gains are few."""
    return top_k(movers, groups, [F.desc("growth"), "place_id"], top_n).select(
        *groups, "place_id", "name", "players", "old_players", "growth", "rank"
    )


def rank_top_movers(
    snapshots: DataFrame,
    as_of: datetime,
    period: Period = DAILY,
    top_n: int = TOP_MOVERS,
    floor: int = BASELINE_FLOOR,
) -> DataFrame:
    """Rank each category's fastest-growing games over the period ending at ``as_of``."""
    movers = with_growth(get_period_endpoints(snapshots, as_of, [period]), floor)
    return rank_movers(movers, ["category"], top_n)


def count_movers_by_trend_band(
    snapshots: DataFrame, as_of: datetime, periods: Sequence[Period] = (DAILY, WEEKLY)
) -> DataFrame:
    """Count all movers, not only the top N, by category, period and trend band."""
    category_period_window = Window.partitionBy("category", "period_hours")
    return (
        with_growth(get_period_endpoints(snapshots, as_of, periods))
        .groupBy(
            "category", "period_hours", trend_bucket(F.col("growth")).alias("band")
        )
        .agg(F.count("*").alias("games"), F.sum("players").alias("total_players"))
        .withColumn(
            "share", F.col("games") / F.sum("games").over(category_period_window)
        )
    )


def compute_daily_baselines(snapshots: DataFrame) -> DataFrame:
    """Compute the ``opening`` sample and daily report ``baseline`` for each series and day.

    The baseline is the previous day's opening sample, falling back to the current day's.
    ``high`` is an upper bound on the day's player counts.
    """
    opening = F.min_by(
        F.struct("ts", "player_count"), get_earliest_sample_key(snapshots)
    )
    two_day_window = calendar_window(*SERIES_KEY).rangeBetween(-1, 0)
    return (
        snapshots.groupBy(*SERIES_KEY, utc_date("ts").alias("day"))
        .agg(opening.alias("opening"), F.max("player_count").alias("high"))
        .withColumn("baseline", F.first("opening").over(two_day_window))
    )


def with_baselines(dated: DataFrame) -> DataFrame:
    """Add ``opening`` and ``baseline`` to each sample, as defined in ``compute_daily_baselines``.

    Requires a ``day`` column. This avoids a join but sorts each series in a single task, so the
    input must not contain hot keys.
    """
    first_sample = F.min(F.struct("ts", "player_count"))
    day_window = calendar_window(*SERIES_KEY)
    day_offsets = {"opening": 0, "baseline": -1}
    return dated.withColumns(
        {
            name: first_sample.over(day_window.rangeBetween(offset, 0))
            for name, offset in day_offsets.items()
        }
    )


def rank_movers_by_day(
    snapshots: DataFrame, lookback_days: Sequence[int] = (1, 7), top_n: int = TOP_MOVERS
) -> DataFrame:
    """Rank movers as of the end of every day on which a category has a sample.

    Each period covers that day plus its lookback days. Each series is first aggregated to daily
    opening and closing samples, then the closing sample is forward-filled over days without data.
    """
    day_window = calendar_window(*SERIES_KEY)
    daily_endpoints = snapshots.groupBy(*SERIES_KEY, utc_date("ts").alias("day")).agg(
        F.min_by(
            F.struct("ts", "player_count"), get_earliest_sample_key(snapshots)
        ).alias("opening"),
        F.max_by(
            F.struct("ts", "player_count", "name"), get_latest_sample_key(snapshots)
        ).alias("closing"),
    )
    fill_end_date = F.least(
        F.date_sub(F.lead("day").over(day_window), 1),
        F.date_add("day", max(lookback_days)),
    )
    baselines = (
        F.struct(
            F.lit(24 * lookback).alias("period_hours"),
            F.first("opening", ignorenulls=True)
            .over(day_window.rangeBetween(-lookback, 0))
            .alias("old"),
        )
        for lookback in lookback_days
    )
    run_days = snapshots.select("category", utc_date("ts").alias("day")).distinct()
    return (
        daily_endpoints.withColumn("stands_until", fill_end_date)
        .selectExpr("*", "explode(sequence(day, stands_until)) AS later_day")
        .selectExpr(
            *SERIES_KEY,
            "later_day AS day",
            "IF(later_day = day, opening, NULL) AS opening",
            "closing",
        )
        .withColumn("baselines", F.array(*baselines))
        .selectExpr(*SERIES_KEY, "day", "closing", "inline(baselines)")
        .filter("old.ts < closing.ts")
        .selectExpr(
            *SERIES_KEY,
            "day",
            "period_hours",
            "closing.name",
            "closing.player_count AS players",
            "old.player_count AS old_players",
        )
        .transform(with_growth)
        .transform(rank_movers, ["category", "day", "period_hours"], top_n)
        .join(run_days, ["category", "day"], "left_semi")
    )
