"""Data quality metrics for the source feeds: request failures, discrepancies and catalog churn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.growth import raw_pct_change
from playtide.functions.responses import is_http_success
from playtide.functions.times import (
    MICROS_PER_HOUR,
    calendar_window,
    floor_time,
    utc_date,
)
from playtide.operators.ingest import attach_universe
from playtide.scale.ranking import with_rank
from playtide.scale.shared import cut_lineage
from playtide.sources.feeds import Feeds, scan_id_map


def feed_health(feeds: Feeds) -> DataFrame:
    """Count calls, retries, rate limits and failures per source and hour. Bodies are not read."""
    attempts_by_source = (
        feeds.polls.selectExpr(
            "'catalog' AS source", "0L AS call", "1 AS attempt", "*"
        ),
        feeds.lookups.selectExpr("'lookup' AS source", "place_id AS call", "*"),
        feeds.batches.selectExpr("'details' AS source", "batch_no AS call", "*"),
    )
    call_keys = ("call", "run_ts", "source")
    attempts = reduce(
        DataFrame.unionByName,
        (
            source.select(*call_keys, "attempt", "http_status")
            for source in attempts_by_source
        ),
    )
    return (
        attempts.distinct()
        .groupBy(*call_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(http_status = 429) AS rate_limited"),
            F.expr("count_if(http_status IS NULL) AS timeouts"),
            F.min("attempt").alias("first_attempt"),
            F.min(F.when(is_http_success(), F.col("attempt"))).alias("first_success"),
        )
        .groupBy("source", floor_time("run_ts", MICROS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "rate_limited", "timeouts")
            ),
            F.expr("count_if(first_attempt < first_success) AS recovered"),
            F.expr("count_if(first_success IS NULL) AS gave_up"),
        )
        .withColumn("success_rate", F.expr("(calls - gave_up) / calls"))
    )


def compute_source_discrepancy(reconciled: DataFrame) -> DataFrame:
    """Summarise the absolute percent difference between catalog and official counts per game."""
    return (
        reconciled.filter("players > 0 AND playing > 0")
        .withColumn("gap", F.abs(raw_pct_change("players", "playing")))
        .groupBy("place_id")
        .agg(
            F.count("*").alias("polls"),
            F.expr("count_if(players > playing) AS catalog_higher"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
            F.expr("min_by(run_ts, struct(-gap, run_ts)) AS worst_run_ts"),
        )
    )


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Detect games that were added, removed or renamed since a feed's previous poll.

    Each poll is aggregated into one row, no larger than its source response. Consecutive polls
    are self-joined on their sequence number, so a high-volume feed does not cause skew.
    """
    names_by_place = F.map_from_entries(F.collect_list(F.struct("place_id", "name")))
    polls = cut_lineage(
        catalog.groupBy("run_ts", "feed_id").agg(names_by_place.alias("names"))
    )
    numbered_polls = with_rank(polls, ["feed_id"], ["run_ts"], "poll_no")
    previous_polls = numbered_polls.selectExpr(
        "feed_id",
        "poll_no + 1 AS poll_no",
        "run_ts AS previous_run_ts",
        "names AS old_names",
    )
    name_pairs_sql = (
        "map_zip_with(old_names, names, (place, old, new) -> struct(old, new))"
    )
    return (
        numbered_polls.join(previous_polls, ["feed_id", "poll_no"])
        .selectExpr(
            "feed_id",
            "run_ts",
            "previous_run_ts",
            f"explode({name_pairs_sql}) AS (place_id, name)",
        )
        .filter("name.old IS DISTINCT FROM name.new")
        .selectExpr(
            "* EXCEPT (name)",
            "CASE WHEN name.old IS NULL THEN 'appeared' WHEN name.new IS NULL THEN 'vanished'"
            " ELSE 'renamed' END AS change",
            "name.old AS old_name",
            "name.new AS new_name",
        )
    )


def lookup_reuse(lookups: DataFrame) -> DataFrame:
    """Count the universe lookups per day that a cache refreshed at midnight could have served.

    Lookups cost one slow call per game and poll. Of the cache hits (``reusable``), ``outdated``
    would have returned a stale universe, and ``rescued`` got no universe from the actual lookup.
    """
    day = utc_date("run_ts").alias("day")
    calls = lookups.select("run_ts", "place_id").distinct()
    outcomes = (
        attach_universe(calls, scan_id_map(lookups))
        .groupBy("place_id", day, "universe_id")
        .agg(F.count("*").alias("calls"), F.max("run_ts").alias("last_ts"))
    )
    resolved_ts = F.expr("IF(universe_id IS NULL, NULL, last_ts)")
    prior_days_window = calendar_window("place_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_resolved_id = F.last(
        F.max_by("universe_id", resolved_ts), ignorenulls=True
    ).over(prior_days_window)
    cached_ids = outcomes.groupBy("place_id", "day").agg(
        last_resolved_id.alias("mapped_id")
    )
    return (
        outcomes.join(cached_ids, ["place_id", "day"])
        .groupBy("day")
        .agg(
            F.sum("calls").alias("lookups"),
            F.expr("sum(IF(mapped_id IS NULL, 0, calls)) AS reusable"),
            F.expr("sum(IF(mapped_id <> universe_id, calls, 0)) AS outdated"),
            F.expr(
                "sum(IF(mapped_id IS NOT NULL AND universe_id IS NULL, calls, 0)) AS rescued"
            ),
        )
    )
