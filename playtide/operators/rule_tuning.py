"""Diagnostics for tuning category rules: what keywords and thresholds match and miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.operators.ingest import MAX_CANDIDATES, top_candidates
from playtide.operators.rules import (
    DEFAULT_MIN_PLAYERS,
    get_distinct_keywords,
    normalize_rules,
    match_keywords,
)
from playtide.operators.samples import get_latest_sample_key
from playtide.scale.joins import join_lookup
from playtide.scale.ranking import with_rank
from playtide.scale.shared import cut_lineage
from playtide.schemas import SERIES_KEY
from playtide.sources.feeds import filter_valid_entries

SWEEP_THRESHOLDS = (100, 670, 2_670, 5_000, 10_000)


def keyword_yield(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matches per keyword. ``sole_entries`` counts those its rule would lose without it."""
    keyword_stats = (
        match_keywords(catalog, rules)
        .selectExpr("category", "place_id", "players", "size(hits) = 1 AS sole", "hits")
        .withColumn("keyword", F.explode("hits"))
        .groupBy("category", "keyword")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("place_id").alias("places"),
            F.count_if("sole").alias("sole_entries"),
            F.max("players").alias("max_players"),
        )
    )
    return (
        get_distinct_keywords(rules)
        .join(keyword_stats, ["category", "keyword"], "left")
        .fillna(0, ["entries", "places", "sole_entries"])
    )


def threshold_sweep(
    catalog: DataFrame,
    rules: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    cap: int = MAX_CANDIDATES,
) -> DataFrame:
    """Count each rule's matches, and the polls that exceed ``cap``, at each player threshold."""
    threshold = F.explode(F.lit(sorted(set(thresholds))).cast("ARRAY<BIGINT>"))
    group_keys = ["category", "threshold"]
    matches = (
        match_keywords(
            catalog.filter(F.col("players") >= min(thresholds)), rules, thresholds=False
        )
        .select("run_ts", "category", "place_id", "players")
        .transform(cut_lineage)
        .withColumn("threshold", threshold)
        .filter("players >= threshold")
    )
    poll_stats = (
        matches.groupBy("run_ts", *group_keys)
        .agg(F.count("*").alias("games"))
        .groupBy(*group_keys)
        .agg(
            F.sum("games").alias("matched"),
            F.sum(F.least("games", F.lit(cap))).alias("kept"),
            F.count_if(F.col("games") > cap).alias("capped_polls"),
        )
    )
    place_counts = matches.groupBy(*group_keys).agg(
        F.count_distinct("place_id").alias("places")
    )
    return (
        rules.select("category", threshold.alias("threshold"))
        .join(poll_stats.join(place_counts, group_keys), group_keys, "left")
        .select(*group_keys, "matched", "places", "kept", "capped_polls")
        .fillna(0)
    )


def classify_dropouts(
    listed_places: DataFrame, rules: DataFrame, cap: int = MAX_CANDIDATES
) -> DataFrame:
    """Classify why a candidate in one poll is no longer a candidate in the feed's next poll.

    ``listed_places`` is the output of ``get_listed_places``. The ``reason`` is ``not_listed``,
    ``malformed_entry``, ``no_keyword`` (after a rename), ``below_threshold`` or ``over_cap``. The
    last three can be fixed by adjusting the rule or the cap.
    """
    entries = cut_lineage(listed_places)
    polls = with_rank(
        entries.select("feed_id", "run_ts").distinct(), ["feed_id"], ["run_ts"]
    )
    consecutive_polls = polls.join(
        polls.selectExpr("feed_id", "rank - 1 AS rank", "run_ts AS next_ts"),
        ["feed_id", "rank"],
    )
    candidates = top_candidates(filter_valid_entries(entries), rules, cap)
    dropouts = (
        candidates.join(consecutive_polls.drop("rank"), "run_ts")
        .selectExpr(
            *SERIES_KEY, "feed_id", "next_ts AS run_ts", "players AS old_players"
        )
        .join(candidates, ["run_ts", *SERIES_KEY], "left_anti")
        .join(entries.drop("feed_id"), ["run_ts", "place_id"], "left")
    )
    reason_sql = """
        CASE WHEN is_malformed IS NULL THEN 'not_listed'
             WHEN is_malformed THEN 'malformed_entry'
             WHEN NOT exists(keywords, keyword -> contains(lower(name), keyword)) THEN 'no_keyword'
             WHEN players < min_players THEN 'below_threshold'
             ELSE 'over_cap' END AS reason
    """
    return join_lookup(dropouts, normalize_rules(rules), ["category"]).selectExpr(
        "feed_id",
        "run_ts",
        "category",
        "place_id",
        "name",
        "old_players",
        "players",
        reason_sql,
    )


def get_latest_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return each place's latest entry across all feeds, with its poll count and peak players."""
    return (
        catalog.groupBy("place_id")
        .agg(
            F.max_by(F.struct("run_ts", "name", "players"), "run_ts").alias("newest"),
            F.count("*").alias("polls"),
            F.max("players").alias("peak_players"),
        )
        .select("place_id", "newest.*", "polls", "peak_players")
    )


def find_uncategorized_games(
    catalog: DataFrame, rules: DataFrame, min_players: int = DEFAULT_MIN_PLAYERS
) -> DataFrame:
    """Return games whose latest entry reaches ``min_players`` but matches no rule's keywords."""
    popular_games = cut_lineage(
        get_latest_catalog_entries(catalog).filter(F.col("players") >= min_players)
    )
    return popular_games.join(
        match_keywords(popular_games, rules, thresholds=False), "place_id", "left_anti"
    )


def reclassify_history(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each game's latest name against the current keywords.

    Each game and category pair is labeled ``kept``, ``gained`` or ``lost``.
    """
    latest_names = cut_lineage(
        snapshots.groupBy("place_id").agg(
            F.max_by("name", get_latest_sample_key(snapshots)).alias("name")
        )
    )
    current_matches = match_keywords(latest_names, rules, thresholds=False).selectExpr(
        "place_id", "category", "true AS fits"
    )
    sample_counts = snapshots.groupBy("place_id", "category").agg(
        F.count_distinct("ts").alias("stored")
    )
    return (
        sample_counts.join(current_matches, ["place_id", "category"], "full")
        .join(latest_names, "place_id")
        .selectExpr(
            "place_id",
            "category",
            "name",
            "IF(stored IS NULL, 'gained', IF(fits, 'kept', 'lost')) AS verdict",
            "zeroifnull(stored) AS samples",
        )
    )


def compute_category_overlap(snapshots: DataFrame) -> DataFrame:
    """Compute the shared game count and Jaccard similarity of each overlapping category pair.

    Games are first counted per distinct set of categories, so pairs are generated once per set
    instead of once per game. Set size is bounded by the number of categories.
    """
    memberships = cut_lineage(
        snapshots.select("place_id", "category")
        .distinct()
        .groupBy("place_id")
        .agg(F.sort_array(F.collect_list("category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("games"))
    ).select("*", F.posexplode("categories").alias("position", "category_a"))
    category_sizes = memberships.groupBy("category_a").agg(
        F.sum("games").alias("games_a")
    )
    paired_category = F.expr(
        "explode(slice(categories, position + 2, size(categories)))"
    )
    return (
        memberships.withColumn("category_b", paired_category)
        .groupBy("category_a", "category_b")
        .agg(F.sum("games").alias("shared_games"))
        .join(category_sizes, "category_a")
        .join(category_sizes.toDF("category_b", "games_b"), "category_b")
        .selectExpr(
            "category_a",
            "category_b",
            "games_a",
            "games_b",
            "shared_games",
            "shared_games / (games_a + games_b - shared_games) AS jaccard",
        )
    )
