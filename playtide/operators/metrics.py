"""Per-game dashboard metrics.

Periods are measured in samples, not time: ``growth_24h`` looks back one sample and ``growth_7d``
seven, which is a day and a week for a category that runs daily. ``calendar_growth``
provides a time-based cross-check.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from playtide.functions.growth import (
    pct_change,
    player_visit_ratio,
    raw_pct_change,
    round_cents,
)
from playtide.functions.text import GAME_URL_PREFIX, game_url
from playtide.functions.times import add_hours, iso_timestamp, utc_date
from playtide.operators.samples import (
    get_latest_snapshot,
    get_latest_sample_key,
    samples,
    get_write_order_key,
)
from playtide.scale.chunks import ChunkedWindow
from playtide.scale.joins import join_lookup
from playtide.scale.ranking import top_k, with_rank
from playtide.scale.shared import cut_lineage
from playtide.schemas import SERIES_KEY

HISTORY_POINTS = 60
WEEK_SAMPLES = 7

TREND_COLUMNS = (
    "growth_24h",
    "growth_7d",
    "acceleration",
    "avg_growth_7d",
    "peak_players",
    "peak_ts",
    "pct_from_peak",
    "days_tracked",
    "player_visit_ratio",
)
METRIC_COLUMNS = (
    "category",
    "place_id",
    "universe_id",
    "name",
    "players",
    "visits",
    "favorites",
    *TREND_COLUMNS,
    "url",
)


def recent_history(snapshots: DataFrame, max_points: int = HISTORY_POINTS) -> DataFrame:
    """Return the latest ``max_points`` samples per series. ``age`` is 1 for the most recent."""
    return top_k(samples(snapshots), SERIES_KEY, [F.desc("ts")], max_points, "age")


def collect_history(recent_samples: DataFrame) -> DataFrame:
    """Collect each series' samples into a ``history`` array of ``{ts, players}``, oldest first."""
    point = F.struct("ts", F.col("player_count").alias("players"))
    return recent_samples.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(point)).alias("history")
    )


def build_chart_points(
    snapshots: DataFrame, max_points: int = HISTORY_POINTS
) -> DataFrame:
    """Return one row per chart point for each game, numbered from oldest to latest."""
    return (
        collect_history(recent_history(snapshots, max_points))
        .select("category", "place_id", F.posexplode("history").alias("index", "point"))
        .select(
            "category",
            "place_id",
            F.expr("index + 1 AS pos"),
            "point.ts",
            iso_timestamp("point.ts").alias("ts_text"),
            "point.players",
        )
    )


def _with_trends(series: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Derive trend metrics from a sample, its peak, its ``week_ago`` count and the latest steps.

    A step is the rounded percent change between consecutive samples; ``steps`` lists them oldest
    first. They are summed in that order because summation order can affect how the mean rounds.
    """
    step_sum = " + ".join(f"coalesce({step}, 0D)" for step in steps)
    step_count = " + ".join(f"double({step} IS NOT NULL)" for step in steps)
    mean_step = F.expr(
        f"IF(days_tracked >= 3, try_divide({step_sum}, {step_count}), NULL)"
    )
    return series.withColumn("mean_step", mean_step).select(
        *series.columns,
        F.expr(steps[-1]).alias("growth_24h"),
        pct_change("players", "week_ago").alias("growth_7d"),
        round_cents(F.expr(f"{steps[-1]} - {steps[-2]}")).alias("acceleration"),
        round_cents(F.col("mean_step")).alias("avg_growth_7d"),
        pct_change("players", "peak_players").alias("pct_from_peak"),
        player_visit_ratio("players", "visits").alias("player_visit_ratio"),
    )


def metrics_from_history(
    games: DataFrame, url_prefix: str = GAME_URL_PREFIX
) -> DataFrame:
    """Add dashboard metrics to rows containing a ``history`` array and the latest ``visits``."""

    def get_players_at(position: str) -> Column:
        return F.expr(f"try_element_at(history, {position}).players")

    raw_steps = (
        raw_pct_change(get_players_at(f"{offset}"), get_players_at(f"{offset - 1}"))
        for offset in range(1 - WEEK_SAMPLES, 0)
    )
    peak_sql = "array_max(history.players)"
    summary_cols = {
        "players": get_players_at("-1"),
        "days_tracked": F.size("history").cast("long"),
        "steps": F.transform(F.array(*raw_steps), round_cents),
        "week_ago": get_players_at(
            f"-greatest(least(size(history), {WEEK_SAMPLES + 1}), 2)"
        ),
        "peak_players": F.expr(peak_sql),
        "peak_ts": F.expr(
            f"element_at(history, int(array_position(history.players, {peak_sql}))).ts"
        ),
        "visits": F.nullifzero("visits"),
        "url": game_url(F.col("place_id"), url_prefix),
    }
    steps = [f"steps[{position}]" for position in range(WEEK_SAMPLES - 1)]
    return _with_trends(games.withColumns(summary_cols), steps).drop(
        "steps", "week_ago"
    )


def compute_game_metrics(
    snapshots: DataFrame,
    max_points: int = HISTORY_POINTS,
    url_prefix: str = GAME_URL_PREFIX,
) -> DataFrame:
    """Compute dashboard metrics and ``history`` for every series, including stale ones.

    Only timestamps and player counts are shuffled per row. Names and counters come from an
    aggregation that is combined map-side and ends up co-partitioned with the histories.
    """
    latest = get_latest_snapshot(
        snapshots.drop("player_count", "up_votes", "down_votes")
    )
    return (
        latest.join(
            collect_history(recent_history(snapshots, max_points)),
            list(SERIES_KEY),
            "left",
        )
        .transform(metrics_from_history, url_prefix)
        .select(*METRIC_COLUMNS, "history")
    )


def aggregate_series_updates(
    snapshots: DataFrame, max_points: int = HISTORY_POINTS
) -> DataFrame:
    """Aggregate snapshots to one row per series: latest details and new points in ``arrived``."""
    point = F.struct(
        "ts",
        get_write_order_key(snapshots).cast("long").alias("written"),
        F.col("player_count").alias("players"),
    )
    return (
        recent_history(snapshots, max_points)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(point).alias("arrived"))
        .join(
            get_latest_snapshot(
                snapshots.drop("player_count", "up_votes", "down_votes")
            ),
            [*SERIES_KEY],
        )
    )


def merge_metrics(
    stored_metrics: DataFrame,
    updates: DataFrame,
    max_points: int = HISTORY_POINTS,
    url_prefix: str = GAME_URL_PREFIX,
) -> DataFrame:
    """Return updated metrics rows for the series in the ``aggregate_series_updates`` output.

    Each stored row contains its series' recent samples, so older history is never rescanned.
    Late-arriving samples are merged in timestamp order, and the merge is idempotent.
    """
    detail_cols = ("universe_id", "name", "visits", "favorites")
    existing = stored_metrics.select(
        *SERIES_KEY, F.struct("first_ts", "history", *detail_cols).alias("known")
    )
    deduplicated_points = F.expr(
        "filter(points, (point, i) -> NOT point.ts <=> get(points, i - 1).ts)"
    )
    history_size_sql = f"least(size(points), {max_points})"
    return (
        updates.join(existing, list(SERIES_KEY), "left")
        .withColumn(
            "points", F.expr("sort_array(coalesce(known.history || arrived, arrived))")
        )
        .withColumn("points", deduplicated_points)
        .selectExpr(
            *SERIES_KEY,
            "least(first_ts, known.first_ts) AS first_ts",
            f"slice(points, -{history_size_sql}, {max_points}) AS history",
            *(
                f"IF(element_at(points, -1) = element_at(known.history, -1), known.{name}, {name})"
                f" AS {name}"
                for name in detail_cols
            ),
        )
        .transform(metrics_from_history, url_prefix)
    )


def compute_point_in_time_metrics(
    snapshots: DataFrame, max_points: int = HISTORY_POINTS
) -> DataFrame:
    """Compute the dashboard metrics as of each sample, without look-ahead."""
    if max_points <= WEEK_SAMPLES:
        raise ValueError(f"The weekly figures need more than {WEEK_SAMPLES} points")
    step_offsets = {
        f"step_{offset}": offset for offset in reversed(range(WEEK_SAMPLES - 1))
    }
    # Spark rescans a sliding window frame for every row, so compute the peak over a small frame
    # first, then combine enough lagged peaks to cover the full frame.
    block_size = math.isqrt(max_points)
    block_offsets = [
        *range(0, max_points - block_size, block_size),
        max_points - block_size,
    ]

    def select_points(df: DataFrame) -> DataFrame:
        return samples(df).selectExpr(
            *SERIES_KEY, "ts", "player_count AS players", "visits"
        )

    def with_rolling_metrics(df: DataFrame, series: WindowSpec) -> DataFrame:
        first_pass_cols = {
            "before": F.lag("players").over(series),
            "week_ago": F.first("players").over(series.rowsBetween(-WEEK_SAMPLES, -1)),
            "peak": F.expr("min(struct(-players AS negated, ts))").over(
                series.rowsBetween(1 - block_size, 0)
            ),
        }
        second_pass_cols = {
            **{
                name: F.lag("step", offset).over(series)
                for name, offset in step_offsets.items()
            },
            "peak": F.least(
                *(F.lag("peak", offset).over(series) for offset in block_offsets)
            ),
            "days_tracked": F.least(
                F.row_number().over(series), F.lit(max_points)
            ).cast("long"),
        }
        with_steps = df.withColumns(first_pass_cols).withColumn(
            "step", pct_change("players", "before")
        )
        return with_steps.withColumns(second_pass_cols)

    return (
        ChunkedWindow(snapshots, select_points)
        .look_back(max_points - 1, with_rolling_metrics)
        .selectExpr("*", "-peak.negated AS peak_players", "peak.ts AS peak_ts")
        .transform(_with_trends, list(step_offsets))
        .select("category", "place_id", "ts", "players", *TREND_COLUMNS)
    )


def build_leaderboard(snapshots: DataFrame) -> DataFrame:
    """Rank all games per category by latest player count, with the count's staleness in days."""
    latest = cut_lineage(get_latest_snapshot(snapshots.drop("up_votes", "down_votes")))
    latest_runs = latest.groupBy("category").agg(
        utc_date(F.max("ts")).alias("newest_day")
    )
    return (
        with_rank(latest, ["category"], [F.desc("player_count"), "place_id"])
        .transform(join_lookup, latest_runs, ["category"])
        .select(
            "category",
            "place_id",
            "rank",
            "ts",
            "universe_id",
            "name",
            "player_count",
            "visits",
            "favorites",
            F.datediff("newest_day", utc_date("ts")).alias("days_stale"),
        )
    )


def category_totals(games: DataFrame, rules: DataFrame) -> DataFrame:
    """Total the games and ``players`` per rule, plus a grand total row with a null category."""
    per_category = games.groupBy("category").agg(
        F.count("*").alias("games"), F.sum("players").alias("players")
    )
    # The seed row keeps the grand total in the result even when there are no rules.
    seed = rules.sparkSession.range(1, numPartitions=1).select()
    return (
        rules.join(per_category, "category", "left")
        .unionByName(seed, allowMissingColumns=True)
        .groupingSets([("category", "label"), ()], "category", "label")
        .agg(
            F.zeroifnull(F.sum("games")).alias("total_games"),
            F.zeroifnull(F.sum("players")).alias("total_players"),
            F.grouping("category").alias("is_total"),
        )
        .filter("category IS NOT NULL OR is_total = 1")
        .drop("is_total")
    )


def calendar_growth(
    snapshots: DataFrame, period_hours: Sequence[int] = (24, 168, 720)
) -> DataFrame:
    """Compare each series' latest count with the most recent one at least each period older."""
    latest_timestamps = snapshots.groupBy(*SERIES_KEY).agg(
        F.max("ts").alias("newest_ts")
    )
    point = F.struct("ts", "player_count")
    recency = get_latest_sample_key(snapshots)

    def get_baseline(hours: int) -> Column:
        is_old_enough = F.col("ts") <= add_hours("newest_ts", -hours)
        baseline_point = F.max_by(point, F.when(is_old_enough, F.col("recency")))
        return F.struct(F.lit(hours).alias("period_hours"), baseline_point.alias("old"))

    return (
        snapshots.select(*SERIES_KEY, "ts", "player_count", recency.alias("recency"))
        .transform(join_lookup, latest_timestamps, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max_by(point, "recency").alias("new"),
            F.array(*(get_baseline(hours) for hours in period_hours)).alias(
                "baselines"
            ),
        )
        .select("*", F.inline("baselines"))
        .select(
            "category",
            "place_id",
            "period_hours",
            "new.ts",
            F.col("new.player_count").alias("players"),
            F.col("old.ts").alias("old_ts"),
            F.col("old.player_count").alias("old_players"),
            raw_pct_change("new.player_count", "old.player_count").alias("growth"),
        )
    )
