"""Build a word-level suffix tree over a corpus as subtrees that each fit in a task's memory.

The tree is partitioned top-down: a prefix is extended until few enough suffixes start with it, and
the resulting subtrees are packed into groups. Each group is built level by level, reading more
words per step as the suffixes diverge (Mansour et al., "ERA", VLDB 2011).

Construction stops at a given depth. Any deeper internal node descends from one at that depth, so
the leaves under those nodes give the starts of all repeats of at least that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    iter_chunk_slices,
    ranges_to_mask,
    dense_ids,
    extend_hash,
    iter_run_slices,
)
from playtide.scale.limits import SHUFFLE_PARTITIONS

# A path is a suffix's leading words, each followed by a space. An empty path marks a known duplicate.
_LEAF_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "path": pa.binary(),
    }
)
_CELLS_PER_GROUP = 16
_MAX_CELLS = 1 << 20
_CROWDED = 4
_TEXT_BYTES_AT_ONCE = 2 << 20
_LEAVES_AT_ONCE = 1 << 16
_TARGET_BATCH_BYTES = 20 << 20


@dataclass(frozen=True)
class _SuffixBatch:
    """Selected suffixes of a chunk of documents, stored as offsets into its flat word array."""

    keys: pa.StructArray
    words: WordBatch
    places: np.ndarray

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch], depth: int
    ) -> Iterator[_SuffixBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_AT_ONCE):
                words = WordBatch.of(batch["text"][chunk])
                ranges = batch["starts"][chunk]
                is_candidate = spans_to_word_mask(words, ranges) & (
                    words.remaining() >= depth
                )
                yield cls(batch["key"][chunk], words, np.flatnonzero(is_candidate))

    def prefix_hashes(self, depth: int) -> np.ndarray:
        """Return non-negative prefix hashes, with a row per branch depth and a column per suffix."""
        word_hashes = self.words.hashes()
        hashes = np.zeros(len(self.places), np.uint64)
        hashes_by_depth = []
        for length in range(1, depth + 1):
            hashes = extend_hash(hashes, word_hashes[self.places + length - 1])
            if length in _branch_depths(depth):
                hashes_by_depth.append((hashes >> np.uint64(1)).view(np.int64))
        return np.array(hashes_by_depth)

    def leaves(self, depth: int) -> Iterator[tuple[slice, pa.RecordBatch]]:
        """Yield the suffixes as leaf records, in batches of bounded size."""
        delimited_words = pc.binary_join_element_wise(self.words.flat, b"", b" ")
        offsets = lengths_to_offsets(pc.binary_length(delimited_words).to_numpy())
        # Paths that start depth words apart are contiguous, so these zero-copy views cover all paths.
        path_views = [
            _to_binary_array(delimited_words.buffers()[2], offsets[shift::depth])
            for shift in range(depth)
        ]
        for chunk_start in range(0, len(self.places), _LEAVES_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _LEAVES_AT_ONCE)
            positions = self.places[chunk]
            rows, shifts = np.divmod(positions, depth)
            paths_by_shift = [
                view.take(rows[shifts == shift])
                for shift, view in enumerate(path_views)
            ]
            paths = pa.concat_arrays(paths_by_shift).take(
                np.argsort(np.argsort(shifts, kind="stable"))
            )
            doc_indices = (
                np.searchsorted(self.words.bounds, positions, side="right") - 1
            )
            starts = (positions - self.words.bounds[doc_indices]).astype(np.int32)
            yield chunk, pa.record_batch(
                [*self.keys.take(doc_indices).flatten(), starts, paths], _LEAF_SCHEMA
            )


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Assigns each suffix to a group by its shortest prefix that is not in a hot bucket.

    Prefixes are counted in hash buckets (``cells``). A collision can only extend a prefix early,
    which is harmless. The hot bucket mask (``crowded``) has at most about a million entries per
    branch depth.
    """

    depth: int
    groups: int
    cells: int
    crowded: np.ndarray | None = None

    def groups_of(self, suffixes: _SuffixBatch) -> np.ndarray:
        hashes = suffixes.prefix_hashes(self.depth)
        is_eligible = ~np.take_along_axis(self.crowded, hashes % self.cells, axis=1)
        is_eligible[-1] = True
        return (
            hashes[is_eligible.argmax(axis=0), np.arange(hashes.shape[1])] % self.groups
        )


def find_repeated_starts(
    candidates_df: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Find the suffixes whose first ``depth`` words match those of an earlier suffix.

    ``candidates_df(key, text, starts)`` is a materialized table with one row per key, where
    ``starts`` holds the word offset ranges of the suffixes to check. Returns ``(key, starts)`` with
    individual word offsets, possibly in several rows per document. Each group holds about
    ``group_size`` suffixes.
    """
    partitioner = _build_partitioner(candidates_df, depth, group_size)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        leaves = (
            leaf_batch
            for suffixes in _SuffixBatch.read(batches, depth)
            for leaf_batch in _partition_leaves(suffixes, partitioner)
        )
        return map(_compress_leaves, _coalesce_batches(leaves, _TARGET_BATCH_BYTES))

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        )
        repeats = (
            repeat_batch
            for _, group in groupby(blocks, lambda block: block[0].as_py())
            for repeat_batch in _find_repeats_in_group(
                (_decompress_leaves(payload) for _, payload in group), depth
            )
        )
        return map(_group_by_document, _coalesce_batches(repeats, _TARGET_BATCH_BYTES))

    num_partitions = min(
        partitioner.groups, SHUFFLE_PARTITIONS.of(candidates_df.sparkSession)
    )
    return (
        candidates_df.mapInArrow(partition_suffixes, "subtrees INT, leaves BINARY")
        .repartitionById(num_partitions, "subtrees")
        .sortWithinPartitions("subtrees")
        .mapInArrow(find_repeats, "doc_id BIGINT, text_hash BIGINT, starts ARRAY<INT>")
        .select(F.struct("doc_id", "text_hash").alias("key"), "starts")
    )


def spans_to_word_mask(words: WordBatch, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words in each text's ``(start, end)`` spans; a null list counts as empty."""
    doc_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        words.bounds[doc_indices]
        + np.minimum(offsets.to_numpy(), words.counts[doc_indices])
        for offsets in spans.flatten().flatten()
    )
    return ranges_to_mask(len(words.flat), starts, ends)


def find_full_depth_nodes(
    paths: pa.BinaryArray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree of the paths; return the leaves under full-depth internal nodes and their node ids."""
    data = np.frombuffer(paths.buffers()[2], np.uint8, paths.total_values_length)
    word_ends = (np.flatnonzero(data == ord(" ")) + 1).reshape(len(paths), depth)
    branch_depths = _branch_depths(depth)
    edge_labels = _to_binary_array(
        paths.buffers()[2], np.append(0, word_ends[:, np.array(branch_depths) - 1])
    )
    leaves = np.arange(len(paths))
    node_ids = np.zeros(len(paths), np.int64)
    for level in range(len(branch_depths)):
        edge_ids = dense_ids(edge_labels.take(leaves * len(branch_depths) + level))
        node_ids = dense_ids(node_ids * len(paths) + edge_ids)
        is_internal = np.bincount(node_ids)[node_ids] > 1
        leaves = leaves[is_internal]
        node_ids = node_ids[is_internal]
    return leaves, node_ids


def _branch_depths(depth: int) -> list[int]:
    """Return the depths at which the tree branches: 1, 2, 4 and so on, then the full depth."""
    return [1 << power for power in range((depth // 2).bit_length())] + [depth]


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    offsets_buffer = pa.py_buffer(np.append(offsets, 0).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), max(len(offsets) - 1, 0), [None, offsets_buffer, data]
    )


def _build_partitioner(
    candidates_df: DataFrame, depth: int, group_size: int
) -> _PrefixPartitioner:
    """Build a partitioner from prefix counts, computed for all branch depths in one pass."""
    suffix_count_expr = (
        "aggregate(starts, 0L, (total, span) -> total + span.end - span.start)"
    )
    num_suffixes = candidates_df.selectExpr(f"sum({suffix_count_expr})").first()[0] or 0
    num_groups = max(1, math.ceil(num_suffixes / group_size))
    partitioner = _PrefixPartitioner(
        depth, num_groups, min(num_groups * _CELLS_PER_GROUP, _MAX_CELLS)
    )
    shape = (len(_branch_depths(depth)), partitioner.cells)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for suffixes in _SuffixBatch.read(batches, depth):
            for level_counts, hashes in zip(
                counts, suffixes.prefix_hashes(depth), strict=True
            ):
                level_counts += np.bincount(
                    hashes % partitioner.cells, minlength=partitioner.cells
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonempty_buckets, "suffixes": counts.ravel()[nonempty_buckets]}
        )

    partial_counts_df = candidates_df.mapInArrow(
        count_prefixes, "cell BIGINT, suffixes BIGINT"
    )
    bucket_counts_df = partial_counts_df.groupBy("cell").sum("suffixes")
    is_hot = np.zeros(shape, bool)
    hot_buckets_df = bucket_counts_df.filter(
        F.col("sum(suffixes)") > _CROWDED * num_suffixes / partitioner.cells
    )
    is_hot.ravel()[hot_buckets_df.toArrow()["cell"].to_numpy()] = True
    return replace(partitioner, crowded=is_hot)


def _mark_duplicate_leaves(leaves: pa.RecordBatch, depth: int) -> np.ndarray:
    """Flag all but the first leaf per full-depth node, ordered by id (nulls last), text hash and start."""
    leaf_indices, node_ids = find_full_depth_nodes(leaves["path"], depth)
    sort_keys = leaves.drop_columns("path").take(leaf_indices)
    order = pc.sort_indices(
        sort_keys, [(key, "ascending") for key in sort_keys.column_names]
    ).to_numpy()
    _, first_indices = np.unique(node_ids[order], return_index=True)
    is_duplicate = np.zeros(len(leaves), bool)
    is_duplicate[np.delete(leaf_indices[order], first_indices)] = True
    return is_duplicate


def _partition_leaves(
    suffixes: _SuffixBatch, partitioner: _PrefixPartitioner
) -> Iterator[pa.RecordBatch]:
    """Assign each leaf a ``group`` after detecting duplicates within its batch.

    Known duplicates have their path cleared and are partitioned by document. This limits skew:
    however common a passage is, its group receives only one leaf for it per batch.
    """
    prefix_groups = partitioner.groups_of(suffixes)
    for chunk, leaves in suffixes.leaves(partitioner.depth):
        is_duplicate = _mark_duplicate_leaves(leaves, partitioner.depth)
        doc_hashes = (
            leaves["text_hash"].to_numpy() ^ leaves["doc_id"].fill_null(0).to_numpy()
        )
        group_ids = np.where(
            is_duplicate, doc_hashes % partitioner.groups, prefix_groups[chunk]
        )
        leaves = leaves.set_column(
            3, "path", pc.if_else(is_duplicate, b"", leaves["path"])
        )
        yield leaves.append_column("group", pa.array(group_ids, pa.int32()))


def _compress_leaves(leaves: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize and compress the leaves into one block per ``group``."""
    group_ids, leaves = leaves["group"].to_numpy(), leaves.drop_columns("group")
    order = np.argsort(group_ids, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    indices_by_group = [order[run] for run in iter_run_slices(group_ids[order])]
    return pa.record_batch(
        {
            "subtrees": group_ids[[indices[0] for indices in indices_by_group]],
            "leaves": [
                compressor.compress(leaves.take(indices).serialize())
                for indices in indices_by_group
            ],
        }
    )


def _decompress_leaves(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(
        pa.py_buffer(zstandard.decompress(payload.as_buffer())), _LEAF_SCHEMA
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _find_repeats_in_group(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate leaves in a group's subtrees, processing skewed groups incrementally."""
    unique_leaves = pa.RecordBatch.from_pylist([], _LEAF_SCHEMA)
    for batch in _coalesce_batches(batches, _TARGET_BATCH_BYTES):
        is_known_duplicate = pc.binary_length(batch["path"]).to_numpy() == 0
        yield batch.drop_columns("path").filter(is_known_duplicate)
        leaves = pa.concat_batches([unique_leaves, batch.filter(~is_known_duplicate)])
        is_duplicate = _mark_duplicate_leaves(leaves, depth)
        yield leaves.drop_columns("path").filter(is_duplicate)
        unique_leaves = leaves.filter(~is_duplicate)


def _group_by_document(repeats: pa.RecordBatch) -> pa.RecordBatch:
    grouped = pa.table(repeats).group_by(["doc_id", "text_hash"], use_threads=False)
    starts_by_doc = grouped.aggregate([("start", "list")]).rename_columns(
        {"start_list": "starts"}
    )
    return pa.concat_batches(starts_by_doc.to_batches())
