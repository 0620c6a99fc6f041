"""Queries for tuning the category rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.jobs.ingest import load_history
from playtide.jobs.onboarding import SOURCE_ONBOARDING, NewRule, onboard_category
from playtide.operators import rule_tuning, sketches, titles
from playtide.scale.ranking import with_rank
from playtide.plans.defaults import NEW_RULE
from playtide.schemas import SNAPSHOT_VALUE_COLUMNS
from playtide.sources.feeds import get_listed_places, parse_polls, scan_catalog
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches for each rule keyword and those that would be lost without it."""
    tables = Tables(spark, data_dir)
    return rule_tuning.keyword_yield(scan_catalog(tables.polls), tables.rules)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's matches at alternative thresholds and how often the cap would apply."""
    tables = Tables(spark, data_dir)
    return rule_tuning.threshold_sweep(scan_catalog(tables.polls), tables.rules)


def dropout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why games dropped out of a category between consecutive polls of a feed."""
    tables = Tables(spark, data_dir)
    return rule_tuning.classify_dropouts(
        get_listed_places(parse_polls(tables.polls)), tables.rules
    )


def uncategorized_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank popular games that match no keyword, to help identify new keywords or categories."""
    tables = Tables(spark, data_dir)
    games = rule_tuning.find_uncategorized_games(
        scan_catalog(tables.polls), tables.rules
    )
    return with_rank(games, [], [F.desc("players"), "place_id"])


def reclassify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories each stored game would keep, gain or lose under current keywords."""
    tables = Tables(spark, data_dir)
    return rule_tuning.reclassify_history(tables.snapshots, tables.rules)


def category_onboarding(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rule: NewRule = NEW_RULE,
) -> DataFrame:
    """Add a category and backfill its daily history from games stored under other categories."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_history(tables.snapshots, warehouse)
    onboard_category(rule, tables.rules, warehouse)
    backfilled = warehouse.store.read([rule.category]).filter(
        f"origin = '{SOURCE_ONBOARDING}'"
    )
    return backfilled.selectExpr(
        "category", "snapshot_date AS day", "place_id", "ts", *SNAPSHOT_VALUE_COLUMNS
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games shared by each pair of categories."""
    return rule_tuning.compute_category_overlap(Tables(spark, data_dir).snapshots)


def rising_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing title terms per week, to detect trends early."""
    return titles.rising_title_terms(Tables(spark, data_dir).snapshots)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms in catalog titles, flagging existing keywords."""
    tables = Tables(spark, data_dir)
    return titles.frequent_terms(scan_catalog(tables.polls), tables.rules)


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player count quantiles per category and week to guide threshold tuning."""
    return sketches.estimate_player_quantiles(Tables(spark, data_dir).snapshots)
