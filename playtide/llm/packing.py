"""Bin-pack pieces into training sequences using best fit and a swap-based local search.

Best-fit decreasing produces the initial packing. Underfull sequences then exchange pieces through
single moves and one-for-one or one-for-two swaps, always in favour of the fuller sequence. This
increases the sum of squared loads and shrinks the emptiest sequences until they can be dropped
(Fleszar and Hindi, 2002).
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.scale.limits import SHUFFLE_PARTITIONS
from playtide.scale.shared import ScratchTables, cut_lineage

# Allowed swaps, as (outgoing, incoming) piece counts for the fuller bin.
_SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))

Bin = list[int]


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 16_384) -> DataFrame:
    """Assign each row of ``pieces(length, ...)`` a ``sequence_id`` and a contiguous ``offset``.

    A full-length piece gets its own sequence. The rest are hash-partitioned into pools of about
    ``pool_size``, regardless of source, and each pool is packed in one task using only lengths.

    Every row is assigned, including duplicates; pieces of equal length are interchangeable. A null
    length counts as 0, and a piece over capacity gets its own sequence. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows_by_length = defaultdict(list)
        for piece in pool.sort_by("row").to_pylist():
            rows_by_length[piece["length"]].append(piece["row"])
        assignments = {"row": [], "sequence_id": [], "offset": []}
        for lengths in swap_search(
            best_fit_decreasing(pool["length"].to_pylist(), capacity), capacity
        ):
            rows = [rows_by_length[length].pop() for length in lengths]
            assignments["row"] += rows
            assignments["sequence_id"] += rows[:1] * len(rows)
            assignments["offset"] += accumulate(lengths[:-1], initial=0)
        return pa.table(assignments)

    pieces = pieces.drop("sequence_id", "offset")
    with ScratchTables(pieces.sparkSession) as scratch:
        indexed = scratch.table(
            pieces.selectExpr(
                "monotonically_increasing_id() AS row", "struct(*) AS whole"
            )
        )
        length = F.zeroifnull("whole.length").cast("long")
        short_pieces = indexed.filter(length < capacity).select(
            "row", length.alias("length")
        )
        num_pools = max(1, math.ceil(short_pieces.count() / pool_size))
        assignments = (
            short_pieces.withColumn(
                "pool", F.pmod(F.xxhash64("row"), F.lit(num_pools)).cast("int")
            )
            .repartitionById(
                min(num_pools, SHUFFLE_PARTITIONS.of(pieces.sparkSession)), "pool"
            )
            .groupBy("pool")
            .applyInArrow(pack_pool, "row BIGINT, sequence_id BIGINT, offset BIGINT")
        )
        return cut_lineage(
            indexed.join(assignments, "row", "left").select(
                "whole.*",
                F.coalesce("sequence_id", "row").alias("sequence_id"),
                F.zeroifnull("offset").alias("offset"),
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)`` training rows.

    Expects the output of ``tokenize_into_pieces`` after it has been through ``pack_pieces``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class _BinIndex:
    """Index of bins by integer key, with a bitset of the keys in use for fast floor lookups."""

    def __init__(self) -> None:
        self._bins: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, key: int, bin_id: int) -> None:
        self._bins[key][bin_id] = None
        self._in_use |= 1 << key

    def discard(self, key: int, bin_id: int) -> None:
        self._bins[key].pop(bin_id, None)
        if not self._bins[key]:
            self._in_use &= ~(1 << key)

    def greatest(self, limit: int) -> int:
        """Return the largest key in use that is at most ``limit``, or -1 if there is none."""
        return (self._in_use & ((2 << limit) - 1)).bit_length() - 1

    def newest(self, key: int) -> int:
        """Return the id of the bin most recently added under ``key``."""
        return next(reversed(self._bins[key]))


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins, bins_by_load = [], _BinIndex()
    for length in sorted(lengths, reverse=True):
        load = bins_by_load.greatest(capacity - length)
        if load < 0:
            load, bin_id = 0, len(bins)
            bins.append([])
        else:
            bin_id = bins_by_load.newest(load)
            bins_by_load.discard(load, bin_id)
        bins[bin_id].append(length)
        bins_by_load.add(load + length, bin_id)
    return bins


def swap_search(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until no swap increases the sum of squared loads."""
    bins = [list(lengths) for lengths in bins]
    while _run_swap_pass(
        [lengths for lengths in bins if 0 < sum(lengths) < capacity], capacity
    ):
        bins = [lengths for lengths in bins if lengths]
    return bins


def _distinct_combinations(lengths: Bin, size: int) -> Iterator[tuple[int, ...]]:
    """Yield the distinct combinations of ``size`` lengths from a bin, for a size of 0, 1 or 2."""
    for combo in combinations_with_replacement(sorted(set(lengths)), size):
        if size < 2 or combo[0] != combo[1] or lengths.count(combo[0]) > 1:
            yield combo


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Swap items between each bin, fullest first, and unvisited bins. Return True on any swap."""
    indexes_by_size = {1: _BinIndex(), 2: _BinIndex()}
    heap, visited, swapped = [], set(), False

    def enqueue_bin(bin_id: int) -> None:
        heapq.heappush(heap, (-sum(bins[bin_id]), bin_id))
        for size, index in indexes_by_size.items():
            for combo in _distinct_combinations(bins[bin_id], size):
                index.add(sum(combo), bin_id)

    def unindex_bin(bin_id: int) -> None:
        for size, index in indexes_by_size.items():
            for combo in _distinct_combinations(bins[bin_id], size):
                index.discard(sum(combo), bin_id)

    for bin_id in sorted(range(len(bins)), key=lambda bin_id: -sum(bins[bin_id])):
        enqueue_bin(bin_id)
    while heap:
        negated_load, bin_id = heapq.heappop(heap)
        current_bin = bins[bin_id]
        if bin_id in visited or -negated_load != sum(current_bin):
            continue
        visited.add(bin_id)
        unindex_bin(bin_id)
        while slack := capacity - sum(current_bin):
            gain, outgoing, size = max(
                (
                    indexes_by_size[num_in].greatest(sum(outgoing) + slack)
                    - sum(outgoing),
                    outgoing,
                    num_in,
                )
                for num_out, num_in in _SWAP_SIZES
                for outgoing in _distinct_combinations(current_bin, num_out)
            )
            if gain <= 0:
                break
            incoming_sum = sum(outgoing) + gain
            other_id = indexes_by_size[size].newest(incoming_sum)
            incoming = next(
                combo
                for combo in _distinct_combinations(bins[other_id], size)
                if sum(combo) == incoming_sum
            )
            unindex_bin(other_id)
            _move_items(outgoing, current_bin, bins[other_id])
            _move_items(incoming, bins[other_id], current_bin)
            enqueue_bin(other_id)
            swapped = True
    return swapped


def _move_items(lengths: Iterable[int], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)
