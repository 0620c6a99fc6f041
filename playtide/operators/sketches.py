"""Approximate aggregations using sketches whose size stays bounded as the history grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.times import utc_week
from playtide.operators.samples import samples

# 2**14 registers give a standard error under 1%.
SKETCH_LG_K = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def build_weekly_game_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the games in each category and week."""
    return snapshots.groupBy("category", utc_week("ts").alias("week_start")).agg(
        F.count("*").alias("stored_rows"),
        F.hll_sketch_agg("place_id", SKETCH_LG_K).alias("sketch"),
    )


def estimate_distinct_games(sketches: DataFrame) -> DataFrame:
    """Estimate distinct games per category and week from sketches. Null keys mark cube totals."""
    return sketches.cube("category", "week_start").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("games"),
    )


def estimate_player_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 player counts for each category and week."""
    quantiles = F.percentile_approx("player_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        samples(snapshots)
        .groupBy("category", utc_week("ts").alias("week_start"))
        .agg(
            F.count("*").alias("samples"),
            F.min("player_count").alias("min_players"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
            F.max("player_count").alias("max_players"),
        )
    )
