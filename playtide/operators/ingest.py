"""Transform raw polls into snapshots: select candidates, enrich them and reconcile their counts.

``run_ts`` is part of every key, so one query plan handles any number of polls and categories.
Each poll arrives as a single row, which bounds the size of per-poll windows and join groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.operators.rules import assign_categories, cross_join_categories
from playtide.scale.shared import cut_lineage
from playtide.sources.feeds import (
    Feeds,
    get_listed_places,
    resolve_lookups,
    parse_polls,
    get_poll_outcomes,
    scan_details,
    scan_id_map,
    filter_valid_entries,
)

MAX_CANDIDATES = 200

# Maps each run counter to the SQL predicate for the candidates it counts.
_RUN_COUNTERS = {
    "candidates": "true",
    "resolved": "universe_id IS NOT NULL",
    "unresolved": "universe_id IS NULL",
    "enriched": "provenance = 'enriched'",
    "fallback": "provenance = 'fallback'",
    "skipped": "provenance = 'skipped'",
    "saved": "provenance <> 'skipped'",
}


def top_candidates(
    catalog: DataFrame, rules: DataFrame, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Select the top games by player count per poll and category, breaking ties by feed order.

    ``matched`` is the number of games that matched the rule before the limit was applied.
    """
    rank_window = Window.partitionBy("run_ts", "category").orderBy(
        F.desc("players"), "source_pos"
    )
    run_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        assign_categories(catalog, rules)
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "matched": F.count("*").over(run_window),
            }
        )
        .filter(F.col("rank") <= max_candidates)
        .select("run_ts", "category", "place_id", "name", "players", "rank", "matched")
    )


def attach_universe(entries: DataFrame, id_map: DataFrame) -> DataFrame:
    """Left join the universe ID resolved in the same poll, keeping unresolved entries."""
    join_keys = ["run_ts", "place_id"]
    return entries.join(id_map.select(*join_keys, "universe_id"), join_keys, "left")


def attach_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Left join the official details fetched for each entry's universe in the same poll."""
    join_keys = ["universe_id", "run_ts"]
    official_details = details.selectExpr(
        *join_keys, "name AS official_name", "playing", "visits", "favorites"
    )
    return entries.join(official_details, join_keys, "left")


def reconcile_players(entries: DataFrame) -> DataFrame:
    """Use the official count, falling back to the catalog's; record the source in ``provenance``.

    A non-positive count indicates a failed reading and is never used.
    """
    return entries.selectExpr(
        "*",
        "CASE WHEN playing > 0 THEN playing WHEN players > 0 THEN players END AS player_count",
        "CASE WHEN playing > 0 THEN 'enriched' WHEN players > 0 THEN 'fallback' ELSE 'skipped' END"
        " AS provenance",
    )


def enrich(entries: DataFrame, feeds: Feeds) -> DataFrame:
    """Join catalog entries with universe IDs and official details, and reconcile player counts."""
    return (
        entries.transform(attach_universe, scan_id_map(feeds.lookups))
        .transform(attach_details, scan_details(feeds.batches))
        .transform(reconcile_players)
    )


def decode_runs(
    feeds: Feeds,
    rules: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    runs: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse each poll once and return the poll outcomes and every rule's enriched candidates.

    The limit is applied first, so only candidates are joined. ``runs`` optionally filters them to
    specific ``(run_ts, category)`` pairs, reusing the partitioning from the ranking window.
    """
    parsed = cut_lineage(parse_polls(feeds.polls).drop("body"))
    candidates = top_candidates(
        filter_valid_entries(get_listed_places(parsed)), rules, max_candidates
    )
    if runs is not None:
        candidates = candidates.join(runs, ["run_ts", "category"], "left_semi")
    return get_poll_outcomes(parsed), enrich(candidates, feeds)


def project_snapshots(candidates: DataFrame) -> DataFrame:
    """Project enriched candidates with a valid player count onto the snapshot schema."""
    return candidates.filter("provenance <> 'skipped'").selectExpr(
        "category",
        "place_id",
        "run_ts AS ts",
        "universe_id",
        "coalesce(official_name, name) AS name",
        "player_count",
        "visits",
        "favorites",
        "CAST(NULL AS BIGINT) AS up_votes",
        "CAST(NULL AS BIGINT) AS down_votes",
    )


def compute_run_stats(
    outcomes: DataFrame, candidates: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute run counters for every poll and rule, including failed and empty runs."""
    counters = candidates.groupBy("run_ts", "category").agg(
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _RUN_COUNTERS.items()
        )
    )
    runs = cross_join_categories(outcomes, rules)
    return runs.join(counters, ["run_ts", "category"], "left").fillna(
        0, list(_RUN_COUNTERS)
    )


def find_unresolved_places(candidates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return candidates with no resolved universe ID, with the ``reason`` and attempt count."""
    join_keys = ["run_ts", "place_id"]
    attempt_counts = lookups.groupBy(*join_keys).agg(
        F.count_distinct("attempt").alias("attempts")
    )
    return (
        candidates.join(resolve_lookups(lookups), join_keys, "left")
        .filter("universe_id IS NULL")
        .join(attempt_counts, join_keys, "left")
        .selectExpr(
            "run_ts",
            "category",
            "place_id",
            "name",
            "players",
            "CASE WHEN attempts IS NULL THEN 'not_asked' WHEN attempt IS NULL THEN 'no_answer'"
            " ELSE 'no_universe' END AS reason",
            "zeroifnull(attempts) AS attempts",
        )
    )
