"""Propose new rules for popular games that match no existing rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.text import title_terms
from playtide.operators.ingest import MAX_CANDIDATES
from playtide.operators.movers import BASELINE_FLOOR
from playtide.operators.rule_tuning import get_latest_catalog_entries
from playtide.operators.rules import match_keywords
from playtide.scale.components import connected_components
from playtide.scale.joins import join_lookup
from playtide.scale.ranking import top_k
from playtide.scale.shared import cut_lineage

# Keywords use substring matching, so very short ones would match almost any title.
_MIN_KEYWORD_BYTES = 4
_MIN_TITLES = 5
_MIN_ODDS_RATIO = 4


def _find_discriminative_words(games: DataFrame) -> DataFrame:
    """Return words with a high odds ratio for unmatched titles, with their count of such ``titles``.

    Filler words like "new" or "season" are equally common in matched titles, so no stop list is needed.
    """
    count_exprs = (
        F.expr("count_if(NOT caught) AS titles"),
        F.expr("count_if(caught) AS elsewhere"),
    )
    odds = F.expr("titles / (elsewhere + 1)")
    return (
        games.select("caught", F.explode(title_terms("name")).alias("word"))
        .filter(F.octet_length("word") >= _MIN_KEYWORD_BYTES)
        .groupBy("word")
        .agg(*count_exprs)
        .filter(F.col("titles") >= _MIN_TITLES)
        .withColumn("usual_odds", games.agg(*count_exprs).select(odds).scalar())
        .filter(
            (F.col("elsewhere") == 0) | (odds >= _MIN_ODDS_RATIO * F.col("usual_odds"))
        )
        .select("word", "titles")
    )


def _group_cooccurring_words(games: DataFrame, words: DataFrame) -> DataFrame:
    """Build a draft rule for each group of frequently co-occurring words.

    A title's ``lead`` is its most frequent discriminative word. Each word is linked to the lead of
    a majority of its titles. This requires one edge per word and title instead of one per word pair.
    """
    word = F.explode(title_terms("name")).alias("word")
    unmatched_title_words = games.filter("NOT caught").select("place_id", word)
    lead_word = F.max_by("word", F.struct("titles", "word")).over(
        Window.partitionBy("place_id")
    )
    edges = (
        join_lookup(unmatched_title_words, words, ["word"])
        .withColumn("lead", lead_word)
        .groupBy("word", "lead", "titles")
        .count()
        .filter("2 * count > titles")
        .selectExpr("word AS a", "lead AS b")
    )
    keywords = F.sort_array(F.collect_list(F.struct(-F.col("titles"), "word")))["word"]
    return (
        words.join(
            connected_components(edges).withColumnRenamed("node", "word"),
            "word",
            "left",
        )
        .withColumn("root", F.coalesce("root", "word"))
        .groupBy("root")
        .agg(keywords.alias("keywords"))
        .selectExpr(
            "'theme_' || keywords[0] AS category", "0L AS min_players", "keywords"
        )
    )


def discover_themes(
    catalog: DataFrame,
    rules: DataFrame,
    popularity_threshold: int = BASELINE_FLOOR,
    min_games: int = 2,
) -> DataFrame:
    """Propose a rule for each theme shared by at least ``min_games`` popular, unmatched games.

    Each row has ``category``, ``label``, ``min_players`` and ``keywords``, so it can be appended to
    the rules. ``min_players`` is the highest round number that includes the theme's popular games,
    up to the per-run candidate limit. Supporting metrics come from matching the keywords as ingest
    would: the number of newly matched popular games (``new_games``), their ``new_players`` and
    ``top_game``, and the number of popular matches that existing rules cover (``already_caught``).
    """
    latest_entries = cut_lineage(
        get_latest_catalog_entries(catalog).select("place_id", "name", "players")
    )
    existing_matches = match_keywords(
        latest_entries, rules, thresholds=False
    ).selectExpr("place_id", "true AS caught")
    games = cut_lineage(
        latest_entries.join(existing_matches.distinct(), "place_id", "left").fillna(
            False
        )
    )
    draft_rules = cut_lineage(
        _group_cooccurring_words(games, cut_lineage(_find_discriminative_words(games)))
    )

    draft_matches = match_keywords(
        games.filter(F.col("players") >= max(popularity_threshold, 1)), draft_rules
    )
    match_stats = draft_matches.groupBy("category").agg(
        F.expr("count_if(NOT caught) AS new_games"),
        F.expr("sum(IF(caught, 0, players)) AS new_players"),
        F.expr("min_by(name, struct(caught, -players, place_id)) AS top_game"),
        F.expr("count_if(caught) AS already_caught"),
    )
    rounded_min_players = (
        "CAST(rpad(left(min(players), 2), length(min(players)), '0') AS BIGINT)"
    )
    thresholds = (
        top_k(
            draft_matches, ["category"], [F.desc("players"), "place_id"], MAX_CANDIDATES
        )
        .groupBy("category")
        .agg(F.expr(rounded_min_players).alias("min_players"))
    )
    return (
        draft_rules.selectExpr("category", "initcap(keywords[0]) AS label", "keywords")
        .join(thresholds, "category")
        .join(match_stats.filter(F.col("new_games") >= min_games), "category")
        .select(
            "category", "label", "min_players", "keywords", *match_stats.columns[1:]
        )
    )
