"""Onboard a category and backfill its history so growth metrics are available immediately."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.times import utc_date
from playtide.operators.ingest import MAX_CANDIDATES
from playtide.operators.rules import match_keywords
from playtide.operators.samples import get_latest_sample_key, aggregate_samples
from playtide.scale.ranking import top_k
from playtide.scale.shared import cut_lineage
from playtide.schemas import CATEGORY_RULES_SCHEMA, SNAPSHOT_VALUE_COLUMNS
from playtide.session import create_literal_df
from playtide.sources.warehouse import Warehouse

# Value of the store's `origin` column for backfilled rows.
SOURCE_ONBOARDING = "onboarding"


class NewRule(NamedTuple):
    """Rule for a new category. The default threshold applies if ``min_players`` is ``None``."""

    category: str
    label: str
    min_players: int | None
    keywords: Sequence[str]


def onboard_category(
    rule: NewRule, rules: DataFrame, warehouse: Warehouse, cap: int = MAX_CANDIDATES
) -> None:
    """Upsert the rules with ``rule`` appended, and backfill its history from other categories.

    A retry completes an interrupted run without duplicating the rule or any rows.
    """
    is_other_category = F.col("category") != rule.category
    max_ordinal = (
        current_rules(rules, warehouse)
        .filter(is_other_category)
        .agg(F.max("ordinal"))
        .first()[0]
    )
    new_rule_df = create_literal_df(
        warehouse.spark, [(*rule, (max_ordinal or 0) + 1)], CATEGORY_RULES_SCHEMA
    )
    updated_rules = rules.filter(is_other_category).unionByName(new_rule_df)
    warehouse.rules.upsert(updated_rules.withColumn("is_onboarded", ~is_other_category))
    backfill_df = seed_history(
        warehouse.store.read().filter(is_other_category), new_rule_df, cap
    )
    warehouse.store.append(cut_lineage(backfill_df), SOURCE_ONBOARDING)


def current_rules(rules: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return ``rules`` plus any onboarded rules for categories it does not already contain."""
    if not warehouse.rules.exists():
        return rules
    onboarded_rules = warehouse.rules.read().filter("is_onboarded").drop("is_onboarded")
    return rules.unionByName(onboarded_rules.join(rules, "category", "left_anti"))


def seed_history(
    snapshots: DataFrame, rules: DataFrame, cap: int = MAX_CANDIDATES
) -> DataFrame:
    """Build backfill rows by simulating daily runs of ``rules`` on each game's daily close."""
    sample = F.struct("ts", *SNAPSHOT_VALUE_COLUMNS)
    ordering_key = F.struct(get_latest_sample_key(snapshots), "category")

    def get_daily_closes(samples: DataFrame) -> DataFrame:
        return (
            samples.filter("player_count > 0")
            .groupBy("place_id", utc_date("ts").alias("day"))
            .agg(F.max_by(sample, ordering_key).alias("close"))
            .select(
                "place_id",
                "day",
                "close.*",
                F.col("close.player_count").alias("players"),
            )
        )

    daily_closes = aggregate_samples(snapshots, get_daily_closes, ["place_id"])
    order_by = [F.desc("players"), "place_id"]
    return top_k(
        match_keywords(daily_closes, rules), ["day", "category"], order_by, cap
    )
