"""Queries that train models on historical data and score later rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.models import categories, launches, neighbours, outlook, themes
from playtide.models.registry import save_model
from playtide.plans.defaults import (
    LAST_BREAKOUT_DAY,
    TRAIN_HISTORY_BEFORE,
    TRAIN_TITLES_BEFORE,
)
from playtide.scale.shared import cut_lineage
from playtide.sources.feeds import scan_catalog
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse


def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = TRAIN_HISTORY_BEFORE,
) -> DataFrame:
    """Train and save a model on earlier daily closes, then forecast the next day for later ones."""
    features = cut_lineage(
        outlook.build_close_features(Tables(spark, data_dir).snapshots)
    )
    model = outlook.train_forecast(features, train_before)
    forecasts = outlook.forecast(model, features.filter(F.col("day") >= train_before))
    metrics = outlook.evaluate_forecasts(forecasts)
    save_model(Warehouse.at(spark, warehouse_dir), "forecast", model, metrics)
    return forecasts


def breakout_prediction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = TRAIN_HISTORY_BEFORE,
    last_day: date = LAST_BREAKOUT_DAY,
) -> DataFrame:
    """Train and save a model, then score each holdout close's probability of +50% within 3 days."""
    features = cut_lineage(
        outlook.build_close_features(Tables(spark, data_dir).snapshots)
    )
    model = outlook.train_breakouts(features, train_before)
    holdout = features.filter(F.col("day").between(train_before, last_day))
    scored = outlook.score_breakouts(model, holdout)
    metrics = outlook.evaluate_breakouts(scored)
    save_model(Warehouse.at(spark, warehouse_dir), "breakouts", model, metrics)
    return scored


def suggest_categories(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = TRAIN_TITLES_BEFORE,
) -> DataFrame:
    """Train and save a classifier on earlier titles, then suggest a category for each new game.

    If the training set is empty, no model is trained and all suggestions are null.
    """
    snapshots = Tables(spark, data_dir).snapshots
    training_titles = cut_lineage(
        categories.get_labelled_titles(snapshots, train_before)
    )
    new_games = categories.get_new_games(snapshots, train_before)
    columns = (
        "place_id",
        "name",
        "suggested",
        "array_contains(categories, suggested) AS correct",
    )
    if training_titles.isEmpty():
        return new_games.withColumn("suggested", F.lit(None).cast("string")).selectExpr(
            *columns
        )

    model = categories.train_categories(training_titles)
    suggestions = cut_lineage(
        categories.suggest_categories(model, new_games).selectExpr(*columns)
    )
    metrics = suggestions.selectExpr("avg(int(correct)) AS accuracy").first().asDict()
    save_model(Warehouse.at(spark, warehouse_dir), "categories", model, metrics)
    return suggestions


def launch_curve_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group launch curves into five clusters and store each cluster's centroid and size."""
    centroid_table = Warehouse.at(spark, warehouse_dir).launch_shapes
    curves = cut_lineage(
        launches.build_launch_curves(Tables(spark, data_dir).snapshots)
    )
    clustered = launches.cluster_launches(curves)
    centroid_table.replace(launches.compute_centroids(clustered))
    return launches.with_centroid_distance(clustered, centroid_table.read()).drop(
        "curve"
    )


def similar_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's five nearest neighbours by launch curve over the first two weeks."""
    curves = cut_lineage(
        launches.build_launch_curves(Tables(spark, data_dir).snapshots)
    )
    return neighbours.similar_launches(curves)


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose rules, with keywords and a threshold, for popular games that match no rule."""
    tables = Tables(spark, data_dir)
    return themes.discover_themes(scan_catalog(tables.polls), tables.rules)
