"""Forward-fill values missing from the snapshot history because of failed API calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.operators.samples import get_latest_sample_key, samples
from playtide.scale.chunks import ChunkedWindow, max_aggregate
from playtide.scale.joins import (
    broadcast_if_small,
    repartition_by_keys,
    join_lookup,
    split_by_hot_keys,
)
from playtide.scale.shared import cut_lineage

IS_INVALID_COUNT = "(player_count > 0) IS NOT TRUE"
_CUMULATIVE_COLUMNS = ("visits", "favorites")


def repair_samples(snapshots: DataFrame, keep_false: bool = False) -> DataFrame:
    """Return samples with a positive count, forward-filling universe IDs, visits and favorites.

    ``universe_id`` and ``visits`` are missing if null or 0, ``favorites`` only if null. The
    universe ID is filled from the same place in any category, and the cumulative totals from any
    place stored with that universe. Only stored values are propagated, and never backward in time.
    Missing values with no source become null, and ``filled`` counts the values filled in each row.

    With ``keep_false``, samples with invalid counts are also returned, unchanged. They are never
    used as a fill source.
    """
    non_hot_rows, hot_rows = split_by_hot_keys(snapshots, ["place_id"])
    flagged = non_hot_rows.join(
        _find_places_with_shared_universe(snapshots), "place_id", "left"
    )
    is_linked = F.isnotnull("_shares") | F.isnull("place_id")
    independent, linked = (
        flagged.filter(condition).drop("_shares")
        for condition in (~is_linked, is_linked)
    )
    repaired = _repair_independent_places(independent).unionByName(
        _repair_linked_places(linked.unionByName(hot_rows))
    )
    return repaired if keep_false else repaired.filter("player_count > 0")


def _find_places_with_shared_universe(snapshots: DataFrame) -> DataFrame:
    """Return places that have ever shared a universe ID with another place."""
    universe_places = (
        snapshots.filter("universe_id <> 0")
        .select("universe_id", "place_id")
        .distinct()
    )
    shared_universes = (
        universe_places.groupBy("universe_id").count().filter("count > 1")
    )
    places = (
        universe_places.join(shared_universes, "universe_id", "left_semi")
        .select("place_id")
        .distinct()
    )
    return broadcast_if_small(cut_lineage(places.withColumn("_shares", F.lit(True))))


def _nullify_missing_values(snapshots: DataFrame) -> DataFrame:
    """Deduplicate, and set zero universe IDs and visits to null where the player count is valid."""
    normalized_columns = {
        name: F.when(F.expr(IS_INVALID_COUNT), F.col(name)).otherwise(
            F.nullifzero(name)
        )
        for name in ("universe_id", "visits")
    }
    return samples(snapshots).withColumns({**normalized_columns, "filled": F.lit(0)})


def _repair_independent_places(snapshots: DataFrame) -> DataFrame:
    """Repair places that fit in one task and do not share a universe, using a single shuffle."""
    is_valid = ~F.expr(IS_INVALID_COUNT)

    def fill_over_window(
        df: DataFrame, keys: list[str], columns: Sequence[str], is_source: Column
    ) -> DataFrame:
        running_window = Window.partitionBy(*keys).orderBy("ts")
        for name in columns:
            timestamped_value = F.when(
                is_source & F.isnotnull(name), F.struct(get_latest_sample_key(df), name)
            )
            last_value = F.when(
                is_valid & F.isnotnull("ts"),
                F.max(timestamped_value).over(running_window)[name],
            )
            df = df.withColumn(f"last_{name}", last_value)
        return _coalesce_with_last_values(df, columns)

    normalized = _nullify_missing_values(repartition_by_keys(snapshots, ["place_id"]))
    universe_filled = fill_over_window(
        normalized, ["place_id"], ["universe_id"], is_valid
    )
    has_stored_universe = F.expr("universe_id IS NOT NULL AND filled = 0")
    return fill_over_window(
        universe_filled,
        ["place_id", "universe_id"],
        _CUMULATIVE_COLUMNS,
        is_valid & has_stored_universe,
    )


def _repair_linked_places(snapshots: DataFrame) -> DataFrame:
    """Repair places of any size. The input must include all places that share their universes."""
    normalized = cut_lineage(_nullify_missing_values(snapshots))
    valid_samples = normalized.filter("player_count > 0")
    universe_filled = _forward_fill(
        valid_samples, valid_samples, "place_id", ["universe_id"]
    )
    return _forward_fill(
        universe_filled, valid_samples, "universe_id", _CUMULATIVE_COLUMNS
    ).unionByName(normalized.filter(IS_INVALID_COUNT))


def _forward_fill(
    df: DataFrame, sources: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the latest value in ``sources`` for the same key, as of the row's timestamp.

    Sources and gaps are reduced to one row per key and timestamp, and only gaps are joined back.
    """
    join_keys = [key, "ts"]
    last_names = {name: f"last_{name}" for name in columns}
    recency_key = get_latest_sample_key(sources)
    timestamped_values = {
        name: F.when(F.isnotnull(name), F.struct(recency_key, name)) for name in columns
    }
    source_values = sources.groupBy(*join_keys).agg(
        *(F.max(value).alias(name) for name, value in timestamped_values.items()),
        F.lit(False).alias("is_gap"),
    )
    gaps = (
        df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
        .select(*join_keys)
        .distinct()
    )
    events = source_values.unionByName(
        gaps.withColumn("is_gap", F.lit(True)), allowMissingColumns=True
    )
    fill_values = (
        ChunkedWindow(cut_lineage(events.dropna(subset=key)), series=[key])
        .fold_earlier(
            {last_names[name]: max_aggregate(name) for name in columns},
            then_by=["is_gap"],
        )
        .filter("is_gap")
        .select(
            *join_keys,
            *(
                F.col(last_names[name])[name].alias(last_names[name])
                for name in columns
            ),
        )
    )
    return _coalesce_with_last_values(
        join_lookup(df, fill_values, join_keys, "left"), columns
    )


def _coalesce_with_last_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coalesce each column with ``last_NAME`` and add the number of nulls replaced to ``filled``."""
    last_names = {name: f"last_{name}" for name in columns}
    fill_count_sql = " + ".join(
        f"int({name} IS NULL AND {last_names[name]} IS NOT NULL)" for name in columns
    )
    return (
        df.withColumn("filled", F.expr(f"filled + {fill_count_sql}"))
        .withColumns({name: F.coalesce(name, last_names[name]) for name in columns})
        .drop(*last_names.values())
    )
