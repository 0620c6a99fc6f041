"""Predict the next day's player count and the breakout probability from each daily close.

Each task uses a single linear model shared by all games. Both use log changes so that large and
small games contribute equally, and both train in a few aggregation passes regardless of row count.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.times import calendar_window
from playtide.operators.samples import compute_daily_closes
from playtide.scale.ranking import with_running_totals
from playtide.schemas import SERIES_KEY

BREAKOUT_FACTOR = 1.5
BREAKOUT_DAYS = 3

_LAGS = (1, 2, 3, 7)
_CHANGE_COLUMNS = (*(f"since_{lag}" for lag in _LAGS), "over_week", "over_month")
# Small changes tend to persist and large ones to revert, so the features are piecewise linear.
_SMALL_MOVE, _SPIKE = 0.3, 1.2
_FEATURE_EXPRS = (
    *(
        f"least(greatest({change}, -{_SMALL_MOVE}D), {_SMALL_MOVE}D)"
        for change in _CHANGE_COLUMNS
    ),
    *(f"greatest({change} - {_SMALL_MOVE}D, 0)" for change in _CHANGE_COLUMNS),
    *(f"least({change} + {_SMALL_MOVE}D, 0)" for change in _CHANGE_COLUMNS),
    f"greatest(since_1 - {_SPIKE}D, 0)",
    f"since_1 > {_SPIKE}D",
    *(f"weekday(day) = {weekday}" for weekday in range(6)),
    "1 / (1 + age_days)",
    "age_days < 7",
    "age_days < 14",
    "after_gap",
    "under_peak",
    "ln(least(greatest(coalesce(liking, 1), 0.2D), 5))",
    "least(greatest(coalesce(week_earlier_change, 0), -0.5D), 0.5D)",
    "ln(players)",
)
_RIDGE_PENALTY = 1e-3
_SMALL_ERROR = 0.05
_MAX_LOG_CHANGE = 5.0


def build_close_features(snapshots: DataFrame) -> DataFrame:
    """Build features for each daily close from its series' history, and add the target columns.

    Only the targets, ``actual`` (the next day's close) and ``broke_out``, use future data.
    """
    series_window = calendar_window(*SERIES_KEY)
    log_players = F.log("players")
    trailing_week = F.sort_array(
        F.collect_list(log_players).over(series_window.rowsBetween(-7, -1))
    )
    baselines = {
        **{
            f"since_{lag}": F.lag(log_players, lag).over(series_window) for lag in _LAGS
        },
        "over_week": F.expr("get(week, int(size(week) / 2))"),
        "over_month": F.avg(log_players).over(series_window.rangeBetween(-27, 0)),
    }
    # A higher-than-usual rate of favorites per visit is a leading indicator of audience growth.
    new_favorites, new_visits = (
        F.col(name) - F.lag(name).over(series_window)
        for name in ("favorites", "visits")
    )
    favorite_rate_lift = F.try_divide(
        F.try_divide(new_favorites, new_visits), F.expr("favorites / visits")
    )
    week_ago_window = series_window.rangeBetween(-7, -7)
    week_ago_horizon_window = series_window.rangeBetween(-6, -4)
    week_earlier_change = F.max(log_players).over(week_ago_horizon_window) - F.max(
        log_players
    ).over(week_ago_window)
    future_peak = F.max("players").over(series_window.rangeBetween(1, BREAKOUT_DAYS))
    return (
        compute_daily_closes(snapshots)
        .withColumns({name: F.nullifzero(name) for name in ("favorites", "visits")})
        .withColumn("week", trailing_week)
        .select(
            "category",
            "place_id",
            "day",
            "players",
            *(
                F.zeroifnull(log_players - baseline).alias(name)
                for name, baseline in baselines.items()
            ),
            (log_players - F.max(log_players).over(series_window)).alias("under_peak"),
            F.datediff("day", F.min("day").over(series_window)).alias("age_days"),
            (F.count("*").over(series_window.rangeBetween(-1, -1)) == 0).alias(
                "after_gap"
            ),
            favorite_rate_lift.alias("liking"),
            week_earlier_change.alias("week_earlier_change"),
            F.first("players").over(series_window.rangeBetween(1, 1)).alias("actual"),
            (F.zeroifnull(future_peak) > BREAKOUT_FACTOR * F.col("players")).alias(
                "broke_out"
            ),
        )
    )


def _with_feature_vector(closes: DataFrame) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in _FEATURE_EXPRS)
    return closes.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )


def _build_training_set(
    closes: DataFrame, label_expr: str, neutral_labels: list[float]
) -> DataFrame:
    """Build training rows, adding a zero vector per neutral label so fitting works on any history."""
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_FEATURE_EXPRS)))
    prior_rows = closes.sparkSession.range(1, numPartitions=1).select(
        zero_vector.alias("features"), F.explode(F.lit(neutral_labels)).alias("label")
    )
    return (
        _with_feature_vector(closes)
        .selectExpr("features", f"double({label_expr}) AS label")
        .union(prior_rows)
    )


def train_forecast(closes: DataFrame, before: date) -> PipelineModel:
    """Fit a model of the next day's log change on daily close features before the given date.

    A second fit weights each row by its inverse absolute residual from the first. This approximates
    minimising absolute rather than squared error, so rare spikes do not bias typical forecasts.
    """
    labelled_closes = closes.filter(F.col("day") < before - timedelta(days=1)).filter(
        "actual IS NOT NULL"
    )
    training_set = _build_training_set(labelled_closes, "ln(actual / players)", [0.0])
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    weight = F.expr(f"1 / greatest(abs(label - prediction), {_SMALL_ERROR}D) AS weight")
    weighted = (
        regression.fit(training_set)
        .transform(training_set)
        .select(*training_set.columns, weight)
    )
    return PipelineModel([regression.setWeightCol("weight").fit(weighted)])


def forecast(model: PipelineModel, closes: DataFrame) -> DataFrame:
    """Return the ``predicted`` next-day close for each row of daily close features."""
    clipped_change = (
        f"least(greatest(prediction, -{_MAX_LOG_CHANGE}D), {_MAX_LOG_CHANGE}D)"
    )
    return model.transform(_with_feature_vector(closes)).selectExpr(
        "category",
        "place_id",
        "day",
        "players",
        f"players * exp({clipped_change}) AS predicted",
        "actual",
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute log error of the forecasts and of a naive last-close baseline."""
    return (
        forecasts.selectExpr(
            "avg(abs(ln(predicted / actual))) AS log_error",
            "avg(abs(ln(players / actual))) AS last_close_log_error",
        )
        .first()
        .asDict()
    )


def train_breakouts(closes: DataFrame, before: date) -> PipelineModel:
    """Fit a breakout classifier on closes whose labels were final before the given date."""
    labelled_closes = closes.filter(
        F.col("day") < before - timedelta(days=BREAKOUT_DAYS)
    )
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=25)
    return PipelineModel(
        [regression.fit(_build_training_set(labelled_closes, "broke_out", [0.0, 1.0]))]
    )


def score_breakouts(model: PipelineModel, closes: DataFrame) -> DataFrame:
    """Return the breakout probability as ``score`` for each row of daily close features."""
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(_with_feature_vector(closes)).select(
        "category", "place_id", "day", "players", score, "broke_out"
    )


def evaluate_breakouts(scored: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC (ties count as half) and the fraction of closes that broke out."""
    counts_by_score = scored.groupBy("score").agg(
        F.expr("double(count_if(broke_out)) AS hits"),
        F.expr("count_if(NOT broke_out) AS misses"),
    )
    cumulative_counts = with_running_totals(
        counts_by_score, [], ["score"], {"misses_through": F.col("misses")}
    )
    return (
        cumulative_counts.selectExpr(
            "try_divide(sum(hits * (misses_through - misses / 2)), sum(hits) * sum(misses)) AS auc",
            "sum(hits) / sum(hits + misses) AS breakout_share",
        )
        .first()
        .asDict()
    )
