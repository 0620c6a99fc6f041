"""Approximate nearest neighbour search over launch curves, avoiding an all-pairs comparison.

Curves are sorted by Z-order on a randomly rotated and shifted grid, and compared only within
equal-sized blocks. Block size stays bounded however similar the curves are. Neighbours separated by
one ordering may share a block in another, so orderings are added until the target recall is reached
on a sample of curves with known exact neighbours. Each iteration also compares blocks of the first
ordering at increasing offsets, so in the worst case the search becomes exact.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playtide.scale.ranking import top_k, with_rank
from playtide.scale.shared import cut_lineage
from playtide.session import create_empty_df, register_module_by_value

register_module_by_value(__name__)
logger = logging.getLogger(__name__)

_PAIRS_SCHEMA = "place_id BIGINT, similar_place_id BIGINT, distance DOUBLE"
_RECALL_SAMPLE_SIZE = 512
_MIN_BLOCKS = 4
# Number of orderings and nearby-block probes in the first iteration.
_FIRST_ORDERS, _FIRST_VISITS = 8, 3
# The grid wraps around after 2**32 steps, or 64 log units, far beyond the range of any real curve.
_GRID_STEPS_PER_UNIT = 2**26


def _to_matrix(curves: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(curves).to_numpy().reshape(len(curves), -1)


def _z_order_keys(points: np.ndarray, seed: int) -> pa.Array:
    """Interleave the bits of the points' grid coordinates into binary sort keys."""
    rng = np.random.default_rng(seed)
    num_points, num_dims = points.shape
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    cells = (points @ rotation * _GRID_STEPS_PER_UNIT).astype(np.int64)
    cells = (cells + rng.integers(2**32, size=num_dims)).astype(">u4")
    bits = np.unpackbits(cells.view(np.uint8), axis=1).reshape(num_points, num_dims, 32)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(num_points, -1), axis=1)
    fixed_size_keys = pa.Array.from_buffers(
        pa.binary(4 * num_dims), num_points, [None, pa.py_buffer(keys.tobytes())]
    )
    return fixed_size_keys.cast(pa.binary())


def _find_nearest_neighbours(
    queries: pa.Table, others: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Find each query's nearest neighbours in ``others``, taking ``k + 1`` to allow for a self-match."""
    query_ids = queries["place_id"].to_numpy()
    candidate_ids = others["place_id"].to_numpy()
    query_points = _to_matrix(queries["curve"])
    candidate_points = _to_matrix(others["curve"])
    partial_sq_distances = (candidate_points**2).sum(
        axis=1
    ) - 2 * query_points @ candidate_points.T
    num_neighbours = min(k + 1, len(candidate_ids))
    neighbour_idx = np.argpartition(partial_sq_distances, num_neighbours - 1, axis=1)[
        :, :num_neighbours
    ].ravel()
    query_idx = np.repeat(np.arange(len(query_ids)), num_neighbours)
    distance = np.linalg.norm(
        query_points[query_idx] - candidate_points[neighbour_idx], axis=1
    )
    pairs = {
        "place_id": query_ids[query_idx],
        "similar_place_id": candidate_ids[neighbour_idx],
        "distance": distance,
    }
    return pa.table(pairs).filter(query_ids[query_idx] != candidate_ids[neighbour_idx])


def _select_top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.dropDuplicates(["place_id", "similar_place_id"])
    return cut_lineage(
        top_k(distinct_pairs, ["place_id"], ["distance", "similar_place_id"], k)
    )


def _sort_into_blocks(
    curves: DataFrame, seeds: range, num_curves: int, num_blocks: int
) -> DataFrame:
    """Sort the curves by Z-order once per seed and split each ordering into equal-sized blocks."""

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _to_matrix(batch["curve"])
            for seed in seeds:
                batch_with_seed = batch.append_column(
                    "seed", pa.array(np.full(len(batch), seed))
                )
                yield batch_with_seed.append_column("key", _z_order_keys(points, seed))

    keyed_curves = curves.mapInArrow(
        add_z_order_keys,
        "place_id BIGINT, curve ARRAY<DOUBLE>, seed BIGINT, key BINARY",
    )
    return with_rank(keyed_curves, ["seed"], ["key", "place_id"]).selectExpr(
        "seed",
        f"(rank - 1) * {num_blocks} DIV {num_curves} AS block",
        "place_id",
        "curve",
    )


def _search_nearby_blocks(
    ordering: DataFrame, probes: range, num_blocks: int, k: int
) -> DataFrame:
    """Find neighbours for each block's curves in the blocks at offsets +1, -1, +2, and so on."""
    offsets = [(probe // 2 + 1) * (-1) ** probe for probe in probes]

    def group_by_target_block(block_expr: str) -> GroupedData:
        replicated = ordering.withColumn("step", F.explode(F.lit(offsets)))
        assigned = replicated.selectExpr(
            "step", f"{block_expr} AS host", "place_id place_id", "curve curve"
        )
        return assigned.groupBy("step", "host")

    cogrouped = group_by_target_block(f"pmod(block + step, {num_blocks})").cogroup(
        group_by_target_block("block")
    )
    return cogrouped.applyInArrow(
        lambda queries, candidates: _find_nearest_neighbours(queries, candidates, k),
        _PAIRS_SCHEMA,
    )


def _sample_exact_kth_distances(curves: DataFrame, k: int) -> DataFrame:
    """Compute the exact k-th neighbour distance for a fixed-size sample of curves in one full scan."""
    queries = (
        curves.orderBy(F.xxhash64("place_id")).limit(_RECALL_SAMPLE_SIZE).toArrow()
    )

    def find_sample_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _find_nearest_neighbours(queries, batch, k).to_batches()

    exact_pairs = _select_top_k_pairs(
        curves.mapInArrow(find_sample_neighbours, _PAIRS_SCHEMA), k
    )
    return exact_pairs.groupBy("place_id").agg(F.max("distance").alias("reach"))


def similar_launches(
    curves: DataFrame, k: int = 5, recall: float = 0.95, block_size: int = 2_048
) -> DataFrame:
    """Rank each curve's ``k`` nearest neighbours, searching until the target ``recall`` is reached.

    Distances are always exact. The number of orderings and probes doubles after each iteration below
    the target. ``curves`` is scanned repeatedly, so pass a materialized or checkpointed DataFrame.
    """
    if not 0 < recall <= 1 or block_size < 2 * (k + 1):
        raise ValueError(
            "recall must lie between 0 and 1, and block_size reach 2 * (k + 1)"
        )
    curves = curves.select("place_id", "curve")
    num_curves = max(curves.count(), 1)
    num_blocks = max(
        math.ceil(num_curves / block_size), min(_MIN_BLOCKS, num_curves // (k + 1))
    )
    kth_distances = F.broadcast(_sample_exact_kth_distances(curves, k))

    best_pairs = create_empty_df(curves.sparkSession, _PAIRS_SCHEMA)
    first_ordering = None
    seeds, probes = range(_FIRST_ORDERS), range(_FIRST_VISITS)
    while True:
        orderings = _sort_into_blocks(curves, seeds, num_curves, num_blocks)
        first_ordering = (
            orderings.filter("seed = 0") if first_ordering is None else first_ordering
        )
        candidate_pairs = orderings.groupBy("seed", "block").applyInArrow(
            lambda block: _find_nearest_neighbours(block, block, k), _PAIRS_SCHEMA
        )
        candidate_pairs = candidate_pairs.union(
            _search_nearby_blocks(first_ordering, probes, num_blocks, k)
        )
        best_pairs = _select_top_k_pairs(
            candidate_pairs.union(best_pairs.drop("rank")), k
        )

        is_true_neighbour = F.expr("int(distance <= reach + 1e-7)")
        measured_recall = (
            best_pairs.join(kth_distances, "place_id")
            .agg(F.avg(is_true_neighbour))
            .first()[0]
            or 0
        )
        logger.info(
            "Recall is %.3f after %d orders of %d blocks",
            measured_recall,
            seeds.stop,
            num_blocks,
        )
        if measured_recall >= recall or probes.stop >= num_blocks - 1:
            return best_pairs.select("place_id", "rank", "similar_place_id", "distance")
        seeds, probes = (
            range(previous.stop, 2 * previous.stop) for previous in (seeds, probes)
        )
