"""Match games against category rules.

A rule defines keywords and a player threshold. A keyword matches if it is a literal substring of
the lowercased game name, even inside a word. Keywords are not lowercased, so one containing an
uppercase letter never matches.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.scale.joins import join_lookup
from playtide.scale.limits import MAX_INLINE_KEYWORDS

DEFAULT_MIN_PLAYERS = 5_000

_RULE_ARRAY_TYPE = (
    "ARRAY<STRUCT<category STRING, min_players BIGINT, keywords ARRAY<STRING>>>"
)
_KEYWORD_PREFIX_LENGTH = 4


class UnknownCategoryError(ValueError):
    """Raised when a requested category has no rule."""


def select_rules(rules: DataFrame, category: str | None) -> DataFrame:
    """Filter the rules to one category, or return all for ``None``. Raise if it is unknown."""
    if category is None:
        return rules
    selected_rules = rules.filter(F.col("category") == category)
    if selected_rules.isEmpty():
        known_categories = [
            row.category for row in rules.orderBy("ordinal", "category").take(50)
        ]
        raise UnknownCategoryError(
            f"No rule for {category!r}; categories: {', '.join(known_categories)}"
        )
    return selected_rules


def list_categories(rules: DataFrame) -> list[str]:
    """Return the categories that have a rule."""
    return [row.category for row in rules.select("category").collect()]


def cross_join_categories(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Cross join rows with the rule categories, so reports can include those with no results."""
    categories = rules.agg(F.collect_list("category")).scalar()
    return df.withColumn("category", categories).withColumn(
        "category", F.explode("category")
    )


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Fill in the default player threshold and remove null and duplicate keywords."""
    return rules.selectExpr(
        "category",
        f"coalesce(min_players, {DEFAULT_MIN_PLAYERS}) AS min_players",
        "array_distinct(array_compact(keywords)) AS keywords",
    )


def get_distinct_keywords(rules: DataFrame) -> DataFrame:
    """Return one row per category and keyword."""
    return normalize_rules(rules).select(
        "category", F.explode("keywords").alias("keyword")
    )


def match_keywords(
    games: DataFrame, rules: DataFrame, thresholds: bool = True
) -> DataFrame:
    """Return one row per game and matching rule. ``hits`` lists the matched keywords in order.

    With ``thresholds``, ``players`` must also reach the rule's minimum. Small enough rule sets are
    inlined in the query plan as a literal, which avoids joining or shuffling the games.
    """
    rules = normalize_rules(rules)
    rules_literal = _build_rules_literal(rules)
    if rules_literal is None:
        matched = join_lookup(
            games, _match_keywords_by_prefix_join(games, rules), ["name"]
        )
        return matched.filter("players >= min_players" if thresholds else "true").drop(
            "min_players"
        )

    def contains_keyword(keyword: Column) -> Column:
        return F.contains("title", keyword)

    def matches_rule(rule: Column) -> Column:
        has_keyword = F.exists(rule["keywords"], contains_keyword)
        return (
            (F.col("players") >= rule["min_players"]) & has_keyword
            if thresholds
            else has_keyword
        )

    return (
        games.withColumn("title", F.lower("name"))
        .withColumn("rule", F.explode(F.filter(rules_literal, matches_rule)))
        .select(
            *games.columns,
            "rule.category",
            F.filter("rule.keywords", contains_keyword).alias("hits"),
        )
    )


def assign_categories(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each entry to every matching category, recording the first matched ``keyword``."""
    return (
        match_keywords(catalog, rules)
        .withColumn("keyword", F.get("hits", 0))
        .drop("hits")
    )


def _build_rules_literal(rules: DataFrame) -> Column | None:
    """Return the rules as an array literal, or ``None`` if there are too many keywords to inline."""
    max_keywords = MAX_INLINE_KEYWORDS.of(rules.sparkSession)
    rule_rows = rules.filter("size(keywords) > 0").take(max_keywords + 1)
    if sum(len(rule.keywords) for rule in rule_rows) > max_keywords:
        return None
    return F.from_json(
        F.lit(json.dumps([rule.asDict() for rule in rule_rows])), _RULE_ARRAY_TYPE
    )


def _match_keywords_by_prefix_join(games: DataFrame, rules: DataFrame) -> DataFrame:
    """Match large keyword sets by equi-joining keyword prefixes to substrings of each name."""
    keywords = rules.select(
        "category", "min_players", F.posexplode("keywords").alias("position", "keyword")
    ).withColumn("anchor", F.substring("keyword", 1, _KEYWORD_PREFIX_LENGTH))
    substrings_expr = F.expr(f"""array_distinct(flatten(transform(
            sequence(1, greatest(length(title), 1)),
            start -> transform(sequence(0, {_KEYWORD_PREFIX_LENGTH}), size -> substring(title, start, size))
        )))""")
    name_substrings = (
        games.select("name")
        .distinct()
        .withColumn("title", F.lower("name"))
        .withColumn("anchor", F.explode(substrings_expr))
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct("position", "keyword")))
    return (
        join_lookup(name_substrings, keywords, ["anchor"])
        .filter("contains(title, keyword)")
        .groupBy("name", "category", "min_players")
        .agg(sorted_matches["keyword"].alias("hits"))
    )
