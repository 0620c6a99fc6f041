"""Category-level analytics over time: audience, retention, weekly seasonality and engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.times import calendar_window, utc_week
from playtide.operators.lifecycle import COUNTERS
from playtide.operators.samples import compute_daily_closes, samples
from playtide.scale.joins import join_lookup
from playtide.scale.ranking import compute_exact_median, with_running_totals, with_rank
from playtide.scale.shared import cut_lineage
from playtide.schemas import SAMPLE_KEY, SERIES_KEY

_MEASURE_KEYS = ["category", "measure"]


def compute_daily_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Rank daily closes per category, with each series' day-over-day change and best rank."""
    closes = compute_daily_closes(snapshots).select(
        "category", "day", "place_id", "players"
    )
    series_window = calendar_window(*SERIES_KEY)
    return (
        with_rank(closes, ["day", "category"], [F.desc("players"), "place_id"])
        .select(
            *closes.columns,
            "rank",
            F.first("rank")
            .over(series_window.rangeBetween(-1, -1))
            .alias("previous_rank"),
            F.min("rank").over(series_window).alias("best_rank"),
        )
        .selectExpr(
            "* EXCEPT (best_rank)", "previous_rank - rank AS ranks_gained", "best_rank"
        )
    )


def aggregate_daily_audience(snapshots: DataFrame) -> DataFrame:
    """Sum daily closes per category and measure audience concentration across games.

    Places in the same universe report the same players, so each universe is counted once.
    """
    previous_day_window = calendar_window("category").rangeBetween(-1, -1)
    return (
        compute_daily_closes(snapshots)
        .groupBy(
            "category",
            "day",
            "universe_id",
            F.expr("IF(universe_id IS NULL, place_id, 0)"),
        )
        .agg(F.count("*").alias("places"), F.max("players").alias("audience"))
        .groupBy("category", "day")
        .agg(
            F.sum("places").alias("places"),
            F.count("*").alias("audiences"),
            F.sum("audience").alias("players"),
            F.expr("max(audience) / sum(audience) AS top_share"),
            F.expr("sum(pow(audience, 2)) / pow(sum(audience), 2) AS concentration"),
        )
        .withColumn("previous_players", F.first("players").over(previous_day_window))
    )


def audience_flows(snapshots: DataFrame) -> DataFrame:
    """Break down each category's player change since its previous day with closes by ``flow``.

    A series with a close on both days is labelled ``grew``, ``shrank`` or ``steady``. It is
    ``dropped`` if it only has the earlier close, and ``new`` or ``returned`` if only the later.
    """
    closes = cut_lineage(
        compute_daily_closes(snapshots).select(*SERIES_KEY, "day", "players")
    )
    category_window = calendar_window("category")
    series_window = calendar_window(*SERIES_KEY)
    adjacent_days = {
        "previous_day": F.lag("day").over(category_window),
        "next_day": F.lead("day").over(category_window),
    }
    category_days = (
        closes.select("category", "day").distinct().withColumns(adjacent_days)
    )
    close = F.struct("day", "players")
    flow_sql = """
        CASE WHEN before IS NULL THEN 'new' WHEN before.day < previous_day THEN 'returned'
             WHEN players > before.players THEN 'grew' WHEN players < before.players THEN 'shrank'
             ELSE 'steady' END
    """
    # Each close yields a row for its own day, plus a 'dropped' row if the series misses the next.
    stack_sql = f"""
        stack(2,
            day, previous_day, {flow_sql}, IF(before.day = previous_day, before.players, 0), players,
            next_day, day, IF(after.day <=> next_day, NULL, 'dropped'), players, 0L)
        AS (day, previous_day, flow, previous_players, players)
    """
    return (
        closes.withColumn("before", F.lag(close).over(series_window))
        .withColumn("after", F.lead(close).over(series_window))
        .transform(join_lookup, category_days, ["category", "day"], census=closes)
        .selectExpr("category", stack_sql)
        .dropna(subset=["previous_day", "flow"])
        .groupBy("category", "day", "previous_day", "flow")
        .agg(
            F.count("*").alias("games"),
            F.sum("previous_players").alias("previous_players"),
            F.sum("players").alias("players"),
        )
    )


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of series first seen in the same week."""
    cohort_keys = ["category", "cohort_week"]
    weekly_active = cut_lineage(
        snapshots.select(*SERIES_KEY, utc_week("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*SERIES_KEY)))
        .groupBy(*cohort_keys, "week")
        .agg(F.count("*").alias("active_games"))
    )
    return (
        weekly_active.filter("week = cohort_week")
        .selectExpr(*cohort_keys, "active_games AS cohort_games")
        .withColumn("last_week", weekly_active.agg(F.max("week")).scalar())
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(last_week, cohort_week), 7)) AS days_later",
        )
        .withColumn("week", F.date_add("cohort_week", "days_later"))
        .join(weekly_active, [*cohort_keys, "week"], "left")
        .fillna({"active_games": 0})
        .selectExpr(
            *cohort_keys,
            "int(days_later DIV 7) AS weeks_later",
            "cohort_games",
            "active_games",
            "active_games / cohort_games AS retention",
        )
    )


def compute_weekday_profile(snapshots: DataFrame) -> DataFrame:
    """Compute day-of-week indexes (close / weekly mean) from weeks with all seven closes."""
    week_window = Window.partitionBy(*SERIES_KEY, F.trunc("day", "week"))
    weekday_keys = ["category", "weekday"]
    indexes = cut_lineage(
        compute_daily_closes(snapshots)
        .withColumns(
            {
                "days": F.count("*").over(week_window),
                "mean": F.avg("players").over(week_window),
            }
        )
        .filter("days = 7")
        .selectExpr(
            "category", "weekday(day) + 1 AS weekday", "players / mean AS index"
        )
    )
    return (
        indexes.groupBy(*weekday_keys)
        .agg(F.count("*").alias("weeks"), F.avg("index").alias("mean_index"))
        .join(
            compute_exact_median(indexes, weekday_keys, "index", "median_index"),
            weekday_keys,
        )
    )


def _with_mean_rank(
    value_counts: DataFrame, value_col: str, rank_col: str
) -> DataFrame:
    """Add the average rank of each distinct value, given its frequency in ``ties``."""
    cumulative_counts = with_running_totals(
        value_counts, _MEASURE_KEYS, [value_col], {rank_col: F.col("ties")}
    )
    return cumulative_counts.withColumn(
        rank_col, F.col(rank_col) - (F.col("ties") - 1) / 2
    )


def _compute_rank_moments(pairs: DataFrame) -> DataFrame:
    """Compute the variances and covariance of the ranks of ``x`` and ``y``.

    Only distinct values are ranked. The ranks of ``x`` are joined back and summed per value of
    ``y``, which avoids a join on ``y``, whose cardinality is much higher.
    """
    x_counts = pairs.groupBy(*_MEASURE_KEYS, "x").agg(F.count("*").alias("ties"))
    y_aggregates = (
        join_lookup(
            pairs,
            _with_mean_rank(x_counts, "x", "x_rank").drop("ties"),
            [*_MEASURE_KEYS, "x"],
        )
        .groupBy(*_MEASURE_KEYS, "y")
        .agg(
            F.count("*").alias("ties"),
            F.sum("x_rank").alias("x_sum"),
            F.expr("sum(x_rank * x_rank) AS x_squares"),
        )
    )
    squared_mean_rank = "pow((sum(ties) + 1) / 2, 2)"
    return (
        _with_mean_rank(y_aggregates, "y", "y_rank")
        .groupBy(*_MEASURE_KEYS)
        .agg(
            F.expr(
                f"sum(x_sum * y_rank) / sum(ties) - {squared_mean_rank} AS rank_covariance"
            ),
            F.expr(
                f"sum(x_squares) / sum(ties) - {squared_mean_rank} AS x_rank_variance"
            ),
            F.expr(
                f"sum(ties * y_rank * y_rank) / sum(ties) - {squared_mean_rank} AS y_rank_variance"
            ),
        )
    )


def _correlation(covariance: str, x_variance: str, y_variance: str) -> Column:
    coefficient = F.expr(f"try_divide({covariance}, sqrt({x_variance} * {y_variance}))")
    return F.when(
        F.col("both_vary"), F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0))
    )


def engagement_correlation(snapshots: DataFrame) -> DataFrame:
    """Compute each counter's Pearson and Spearman correlation with player count, per category."""
    # Keep the sample key so the join can be salted when many rows share a value.
    points = cut_lineage(
        samples(snapshots).selectExpr(*SAMPLE_KEY, "player_count AS x", *COUNTERS)
    )
    unpivoted = points.unpivot([*SAMPLE_KEY, "x"], list(COUNTERS), "measure", "y")
    moments = (
        unpivoted.withColumn("x", F.expr("IF(y IS NULL, NULL, x)"))
        .groupBy(*_MEASURE_KEYS)
        .agg(
            F.count("y").alias("pairs"),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
            F.covar_pop("x", "y").alias("covariance"),
            F.var_pop("x").alias("x_variance"),
            F.var_pop("y").alias("y_variance"),
        )
    )
    return moments.join(
        _compute_rank_moments(unpivoted.filter("y IS NOT NULL")), _MEASURE_KEYS, "left"
    ).select(
        *_MEASURE_KEYS,
        "pairs",
        _correlation("covariance", "x_variance", "y_variance").alias("pearson"),
        _correlation("rank_covariance", "x_rank_variance", "y_rank_variance").alias(
            "spearman"
        ),
    )
