"""Group places that ever shared a universe, directly or transitively, into families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.scale.components import connected_components
from playtide.scale.joins import join_lookup
from playtide.scale.shared import cut_lineage


def assign_game_families(observations: DataFrame) -> DataFrame:
    """Return the family ID and size for each place in ``observations(place_id, universe_id)``.

    A family is a connected component, identified by its minimum place ID. Each place is linked
    only to its universe's minimum place ID (the anchor), so the edge count is linear in universe
    size, and places that never share a universe skip the connected components iteration.
    """
    pairs = cut_lineage(
        observations.select(
            "place_id", F.nullifzero("universe_id").alias("universe_id")
        ).distinct()
    )
    resolved = pairs.filter("universe_id IS NOT NULL")
    universes = resolved.groupBy("universe_id").agg(
        F.min("place_id").alias("anchor"), F.count("*").alias("places")
    )
    edges = join_lookup(resolved, universes.filter("places > 1"), ["universe_id"])
    components = connected_components(edges.selectExpr("place_id AS a", "anchor AS b"))

    # Each universe belongs to exactly one family, so count it once, at its anchor place.
    universe_counts = universes.groupBy(F.col("anchor").alias("place_id")).count()
    members = cut_lineage(
        pairs.select("place_id")
        .distinct()
        .join(components.withColumnRenamed("node", "place_id"), "place_id", "left")
        .join(universe_counts, "place_id", "left")
        .selectExpr(
            "place_id",
            "coalesce(root, place_id) AS family_id",
            "zeroifnull(count) AS own",
        )
    )
    family_sizes = members.groupBy("family_id").agg(
        F.count("*").alias("family_places"), F.sum("own").alias("family_universes")
    )
    return join_lookup(members, family_sizes, ["family_id"]).select(
        "place_id", "family_id", "family_places", "family_universes"
    )
