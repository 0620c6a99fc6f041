"""Connect similar members within groups of any size, without enumerating all pairs.

Each task processes a tile of bounded size, skips pairs that are already connected, and returns a
spanning forest. A large group is first split into blocks that share a few anchor nodes, which
connects a dense component in linear time. Only members outside the largest component are then
compared with the rest of their group, tile by tile, so no connection is lost. That step is
quadratic in their number, so callers can supply a fallback for scattered groups, where many members
fall outside the largest component.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.scale.joins import broadcast_if_small, join_lookup
from playtide.scale.limits import SHUFFLE_PARTITIONS, IntSetting
from playtide.scale.shared import ScratchTables

# Takes a tile and returns a function that filters candidate rows to those similar to a given row.
Comparison = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

# A group is scattered if the members outside its largest component need more blocks than this.
SCATTERED_BLOCKS = IntSetting("spark.playtide.scatteredBlocks", 64)

# About one in this many members of a group's first block is an anchor.
_ANCHOR_SHARE = 8
_SAMPLING_KEY_EXPR = "IF(node = `group`, 0L, xxhash64(`group`, node))"


def find_spanning_edges(
    members: DataFrame,
    comparison: Comparison,
    scratch: ScratchTables,
    scattered_fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as the similar pairs within each group.

    ``members`` is a materialized table with ``group``, ``node``, the number of ``blocks`` the group
    needs, and any columns the comparison reads. A node whose id equals its group id is an anchor.

    If provided, ``scattered_fallback`` computes the edges for scattered groups. It receives all
    their members, with a ``crowd`` column holding the representative node of each group's largest
    component.
    """
    is_anchor = F.expr(f"pmod({_SAMPLING_KEY_EXPR}, blocks * {_ANCHOR_SHARE}) = 0")
    multi_block = members.filter("blocks > 1")
    has_multi_block = not multi_block.isEmpty()

    tiles = members.withColumn("tile", F.expr(f"pmod({_SAMPLING_KEY_EXPR}, blocks)"))
    if has_multi_block:
        later_tiles = (
            tiles.filter("blocks > 1 AND tile > 0").select("group", "tile").distinct()
        )
        tiles = tiles.unionByName(
            join_lookup(later_tiles, multi_block.filter(is_anchor), ["group"])
        )
    tiles = tiles.withColumns(
        {"label": F.col("node"), "leads": is_anchor, "probes": F.lit(True)}
    )
    initial_edges = scratch.table(_link_components(tiles, comparison))
    edges = initial_edges.select("a", "b")
    if not has_multi_block:
        return edges

    # An anchor can have an edge from every tile, so deduplicate to one label per node.
    labels = initial_edges.groupBy("group", F.col("a").alias("node")).agg(
        F.min("b").alias("label")
    )
    labelled = multi_block.join(labels, ["group", "node"], "left")
    labelled = scratch.table(labelled.withColumn("label", F.coalesce("label", "node")))
    layouts = scratch.table(_compute_block_layouts(labelled))

    is_scattered = F.col("outside") > SCATTERED_BLOCKS.of(members.sparkSession)
    scattered = layouts.filter(is_scattered).select("group", "crowd")
    if scattered_fallback and not scattered.isEmpty():
        edges = edges.union(
            scattered_fallback(multi_block.join(broadcast_if_small(scattered), "group"))
        )
        layouts = layouts.filter(~is_scattered)
    return edges.union(
        _link_components(_pair_remaining_blocks(labelled, layouts), comparison).select(
            "a", "b"
        )
    )


def _compute_block_layouts(labelled: DataFrame) -> DataFrame:
    """Return each group's largest component (``crowd``) and block counts inside and outside it.

    Groups that already form a single component are omitted.
    """
    return (
        labelled.groupBy("group", "blocks", "label")
        .count()
        .groupBy("group", "blocks")
        .agg(
            F.max(F.struct("count", "label")).alias("crowd"),
            F.sum("count").alias("size"),
        )
        .filter("crowd.count < size")
        .selectExpr(
            "`group`",
            "crowd.label AS crowd",
            "ceil(blocks * ((size - crowd.count) / size)) AS outside",
            "ceil(blocks * (crowd.count / size)) AS inside",
        )
    )


def _pair_remaining_blocks(labelled: DataFrame, layouts: DataFrame) -> DataFrame:
    """Pair each block outside a group's largest component with every block of the group."""
    block_expr = f"IF(label = crowd, outside + pmod({_SAMPLING_KEY_EXPR}, inside), pmod({_SAMPLING_KEY_EXPR}, outside))"
    other_blocks_expr = "sequence(0, IF(label = crowd, outside, outside + inside) - 1)"
    return (
        labelled.join(broadcast_if_small(layouts), "group")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({other_blocks_expr}) AS other"
        )
        .withColumn(
            "tile", F.expr("greatest(block, other) * outside + least(block, other)")
        )
        .withColumn("probes", F.expr("block <= other"))
        .select(*labelled.columns, "tile", "probes", F.col("probes").alias("leads"))
    )


def _link_components(tiles: DataFrame, comparison: Comparison) -> DataFrame:
    """Find connected components per tile and link each label to its component's root label.

    The root is the component's first row, with ``leads`` rows sorted first. Probe rows are compared
    with non-probe rows, or with each other if every row is a probe.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(
            np.lexsort((tile["node"].to_numpy(), ~tile["leads"].to_numpy()))
        )
        labels = tile["label"].to_numpy()
        num_probes = int(tile["probes"].to_numpy().sum())
        _, first_rows, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_rows[inverse]
        filter_similar = comparison(tile)
        for row in range(num_probes):
            start = num_probes if num_probes < len(tile) else row + 1
            candidates = start + np.flatnonzero(roots[start:] != roots[row])
            if len(candidates) and len(matches := filter_similar(row, candidates)):
                merge_mask = np.zeros(len(tile), bool)
                merge_mask[roots[matches]] = merge_mask[roots[row]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        merged_rows = first_rows[roots[first_rows] != first_rows]
        group = tile["group"][: len(merged_rows)]
        return pa.table(
            {"group": group, "a": labels[merged_rows], "b": labels[roots[merged_rows]]}
        )

    # Tiles are small in bytes but CPU-intensive, so Spark must not coalesce their partitions.
    return (
        tiles.repartition(SHUFFLE_PARTITIONS.of(tiles.sparkSession), "group", "tile")
        .groupBy("group", "tile")
        .applyInArrow(link_tile, "`group` BIGINT, a BIGINT, b BIGINT")
    )
