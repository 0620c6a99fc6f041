"""Build equally sized shards with histogram sort, using only DataFrame operations.

Each pass counts the exact bytes below a set of probe keys, and the next pass refines only the
splitters that are still out of tolerance (Kale and Krishnan, ICPP 1993). Passes read only each
row's key and size. The full rows are shuffled once, at the end.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.corpus import text_or_empty
from playtide.scale.limits import SHUFFLE_PARTITIONS
from playtide.scale.shared import ScratchTables

ROW_OVERHEAD_BYTES = 16
_PROBES_PER_SPLITTER = 8
_ID_BITS = 23


class _SplitPoint(NamedTuple):
    """The exact number of rows and bytes at or below a key."""

    key: int
    rows: int
    size: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Shuffle documents into shards of equal byte size, adding ``size``, ``shard`` and ``slot``.

    A document's size is its UTF-8 length (0 for null or empty text) plus 16 bytes. Rows are sorted
    by text hash and then id hash, so duplicate texts are adjacent but can still be split across
    shards for balance. Rows with the same id (including null) and text go to the same shard.
    See ``shard_by_bytes`` for oversized rows, column name collisions and empty input.
    """
    text_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text_or_empty(docs)), _ID_BITS + 1), _ID_BITS
    )
    sort_key = text_bits + F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS))
    sized_df = docs.withColumn(
        "size", F.octet_length(text_or_empty(docs)).cast("long") + ROW_OVERHEAD_BYTES
    )
    return shard_by_bytes(
        sized_df, sort_key, F.col("size"), num_shards, tolerance, ties=["doc_id"]
    )


def shard_by_bytes(
    df: DataFrame,
    sort_key: Column,
    size: Column,
    num_shards: int,
    tolerance: float = 0.001,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Sort rows by a non-negative integer key and split them into shards of equal total ``size``.

    Adds ``shard`` and ``slot``, the consecutive row index within the shard. Both are zero-based and
    replace existing columns of the same name. Each boundary is within ``tolerance`` (a fraction of
    the shard size) of its ideal position. If a single row or key is larger than that, the boundary
    falls at its nearer end, which can leave a shard empty. The ``ties`` columns break ties between
    equal keys. A null key or size is treated as 0, and empty input gives empty output. The input is
    read twice and must be identical both times.

    Each shard is subdivided into range partitions, one per task, with slot offsets derived from the
    row counts, so the number of shards does not limit parallelism.
    """
    sort_key = F.zeroifnull(sort_key.cast("long"))
    size = F.zeroifnull(size.cast("long"))
    ranges_per_shard = math.ceil(SHUFFLE_PARTITIONS.of(df.sparkSession) / num_shards)
    num_ranges = num_shards * ranges_per_shard
    tolerances = [
        0.25 / num_ranges if i % ranges_per_shard else tolerance / num_shards
        for i in range(1, num_ranges)
    ]
    with ScratchTables(df.sparkSession) as scratch:
        splitters = _find_splitters(
            scratch.table(df.select(sort_key.alias("key"), size.alias("size"))),
            tolerances,
        )

    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        row_offsets[i] - row_offsets[i - i % ranges_per_shard]
        for i in range(num_ranges)
    ]
    key_col, range_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "range"))
    row_index = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, *ties)) - 1
    )
    return (
        df.withColumn(key_col, sort_key)
        .withColumn(
            range_col,
            _count_below(F.col(key_col), [splitter.key for splitter in splitters]),
        )
        .repartitionById(num_ranges, range_col)
        .withColumn("shard", (F.col(range_col) / ranges_per_shard).cast("int"))
        .withColumn(
            "slot", F.get(_long_array(slot_offsets), F.col(range_col)) + row_index
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet partitioned by ``shard``, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    sizes_df: DataFrame, tolerances: Sequence[float]
) -> list[_SplitPoint]:
    """Find evenly spaced splitters, each within its tolerance (a fraction of the total bytes)."""
    known_points = {_SplitPoint(-1, 0, 0)}
    probes = set()
    while True:
        known_points.update(_compute_histogram(sizes_df, sorted(probes)))
        points = sorted(known_points)
        sizes = [point.size for point in points]
        total_size = points[-1].size
        splitters, probes_per_interval = [], Counter()
        for i, tolerance in enumerate(tolerances, 1):
            target = total_size * i // (len(tolerances) + 1)
            upper_index = bisect_right(sizes, target)
            low = points[upper_index - 1]
            high = points[min(upper_index, len(points) - 1)]
            splitters.append(low if target - low.size <= high.size - target else high)
            if (
                abs(splitters[-1].size - target) > tolerance * total_size
                and high.key - low.key > 1
            ):
                probes_per_interval[low.key, high.key] += _PROBES_PER_SPLITTER
        if not probes_per_interval:
            return splitters
        probes = {
            start + (end - start) * step // num_steps
            for (start, end), num_steps in probes_per_interval.items()
            for step in range(num_steps + 1)
        }


def _compute_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[_SplitPoint]:
    """Bucket rows by the probes and return the split points bounding each bucket's keys."""
    histogram_df = sizes_df.groupBy(
        _count_below(F.col("key"), probes).alias("interval")
    ).agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    points, total_rows, total_size = [], 0, 0
    for _, min_key, max_key, bucket_rows, bucket_size in sorted(histogram_df.collect()):
        points.append(_SplitPoint(min_key - 1, total_rows, total_size))
        total_rows = total_rows + bucket_rows
        total_size = total_size + bucket_size
        points.append(_SplitPoint(max_key, total_rows, total_size))
    return points


def _count_below(key: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted bounds that are less than the key, using binary search."""
    bounds_array = _long_array(bounds)
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(F.get(bounds_array, acc + step - 1) < key, acc + step).otherwise(
            acc
        )

    return F.aggregate(steps, F.lit(0), advance)


def _long_array(values: Sequence[int]) -> Column:
    """Build a BIGINT array literal in a single JVM call, regardless of its length."""
    return F.expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
    )
