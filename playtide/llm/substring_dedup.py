"""Deduplicate repeated substrings across a corpus using a partitioned suffix tree.

Shuffling every suffix to its subtree would move ``min_words`` times the corpus size, so suffixes
known to be unique within that depth are filtered out first. Winnowing selects one n-gram
fingerprint per window based only on its content (Schleimer, Wilkerson and Aiken, SIGMOD 2003), and
a window whose fingerprint is selected nowhere else cannot repeat. The suffix tree checks the
remaining windows for exact matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    iter_chunk_slices,
    dense_ids,
    extend_hash,
    map_chunks,
    set_default_arrow_batch_size,
)
from playtide.llm.corpus import document_key, text_or_empty
from playtide.llm.suffix_trees import find_repeated_starts, spans_to_word_mask
from playtide.scale.joins import broadcast_if_small
from playtide.scale.shared import ScratchTables, cut_lineage

_TEXT_BYTES_PER_CHUNK = 4 << 20
_FINGERPRINT_SCHEMA = "place BIGINT, is_witness BOOLEAN, is_shared BOOLEAN, owner BIGINT, start INT, end INT"


def find_repeated_spans(
    docs: DataFrame, min_words: int = 20, group_size: int = 100_000
) -> DataFrame:
    """Find each document's maximal word spans that duplicate earlier text.

    A word is in a span if it is covered by a window of ``min_words`` words that also occurs in a
    document with a lower id, or earlier in the same one. Words are split on ASCII whitespace and
    compared without normalization. Returns ``(doc_id, text_hash, spans)`` for documents with at
    least one span. Spans are ``(start, end)`` zero-based word offsets, end exclusive. A task holds
    about ``group_size`` suffixes.

    Null text has no words. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document, not as duplicates of each other.
    Other columns are not read. The input is read twice and must not change between reads.
    """
    set_default_arrow_batch_size()
    texts = docs.select(
        document_key(docs).alias("key"), text_or_empty(docs).alias("text")
    )
    with ScratchTables(docs.sparkSession) as scratch:
        keyed_df = texts.withColumn("owner", F.xxhash64("key"))
        ranges_df = scratch.table(_find_candidate_starts(keyed_df, min_words))
        # Co-locate texts that share passages so most duplicates are resolved before the shuffle.
        candidates_df = scratch.table(
            keyed_df.join(broadcast_if_small(ranges_df), "owner")
            .dropDuplicates(["key"])
            .hint("rebalance", "least_phrase")
            .sortWithinPartitions("least_phrase")
            .select("key", "text", "starts")
        )
        spans_expr = (
            f"transform(starts, start -> struct(start, start + {min_words} AS end))"
        )
        spans_df = scratch.table(
            find_repeated_starts(candidates_df, min_words, group_size)
            .groupBy("key")
            .agg(F.sort_array(F.flatten(F.collect_list("starts"))).alias("starts"))
            .select("key", F.expr(spans_expr).alias("spans"))
            .select("key.*", _merge_spans(F.col("spans")).alias("spans"))
        )
        return cut_lineage(spans_df)


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 20, group_size: int = 100_000
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, keeping each passage's first occurrence.

    Returns ``(doc_id, spans, n_words, n_removed, text)`` for every input row, with the remaining
    words joined by single spaces. Null or blank text becomes empty. Empty input gives empty output.
    """
    repeats_df = find_repeated_spans(docs, min_words, group_size)
    spans_df = broadcast_if_small(
        repeats_df.select(F.struct("doc_id", "text_hash").alias("key"), "spans")
    )
    result_schema = "n_words BIGINT, n_removed BIGINT, text STRING"
    return (
        docs.select(document_key(docs).alias("key"), text_or_empty(docs).alias("text"))
        .join(spans_df, "key", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn(
            "cut",
            map_chunks(
                lambda: _remove_spans, result_schema, F.col("text"), F.col("spans")
            ),
        )
        .select("key.doc_id", "spans", "cut.*")
    )


def _find_candidate_starts(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, per ``owner``, the start offset ranges of windows whose fingerprint is not unique.

    A fingerprint selected twice within a chunk is already known to be shared. Only its first
    occurrence in the chunk (``is_witness``) uses it as the partition key (``place``). The others
    are salted, so very common passages do not cause skew.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
                words = WordBatch.of(batch["text"][chunk])
                fingerprints, run_starts, run_ends = _winnow(words, min_words)
                doc_indices = (
                    np.searchsorted(words.bounds, run_starts, side="right") - 1
                )
                doc_hashes = batch["owner"][chunk].to_numpy()[doc_indices]
                fingerprint_ids = dense_ids(fingerprints)
                is_first = (
                    np.diff(np.maximum.accumulate(fingerprint_ids), prepend=-1) > 0
                )
                starts = (run_starts - words.bounds[doc_indices]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "place": np.where(
                            is_first, fingerprints, fingerprints ^ doc_hashes ^ starts
                        ),
                        "is_witness": is_first,
                        "is_shared": np.bincount(fingerprint_ids)[fingerprint_ids] > 1,
                        "owner": doc_hashes,
                        "start": starts,
                        "end": (run_ends - words.bounds[doc_indices]).astype(np.int32),
                    }
                )

    ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    fingerprint = F.expr("IF(is_witness, place, place ^ owner ^ start)")
    return (
        texts.select("owner", "text")
        .mapInArrow(compute_fingerprints, _FINGERPRINT_SCHEMA)
        .withColumn("picks", F.count("*").over(Window.partitionBy("place")))
        .filter("is_shared OR picks > 1")
        .groupBy("owner")
        .agg(ranges.alias("starts"), F.min(fingerprint).alias("least_phrase"))
        .withColumn("starts", _merge_spans(F.col("starts")))
    )


def _winnow(
    words: WordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum n-gram hash in each window as its fingerprint, taking the leftmost on ties.

    Returns each fingerprint, and the start and end of the run of windows that selected it.
    """
    ngram_size = max(1, window_size * 2 // 5)
    ngram_hashes = word_hashes = words.hashes()
    for offset in range(1, ngram_size):
        ngram_hashes = extend_hash(ngram_hashes[:-1], word_hashes[offset:])
    starts = np.flatnonzero(words.remaining() >= window_size)
    if not len(starts):
        return starts, starts, starts
    windows = np.lib.stride_tricks.sliding_window_view(
        ngram_hashes, window_size - ngram_size + 1
    )
    chunks = np.array_split(windows, len(windows) // 8192 + 1)
    min_positions = (
        starts + np.concatenate([chunk.argmin(axis=1) for chunk in chunks])[starts]
    )
    first_in_run = np.flatnonzero(np.diff(min_positions, prepend=-1))
    last_in_run = np.append(first_in_run[1:], len(starts)) - 1
    return (
        ngram_hashes[min_positions[first_in_run]].view(np.int64),
        starts[first_in_run],
        starts[last_in_run] + 1,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["end"] < span["start"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = WordBatch.of(texts)
    keep_mask = ~spans_to_word_mask(words, spans)
    offsets = lengths_to_offsets(keep_mask)[words.bounds]
    remaining_words = pa.ListArray.from_arrays(
        offsets.astype(np.int32), words.flat.filter(keep_mask)
    )
    deduped_texts = pc.binary_join(remaining_words, b" ").view("utf8")
    columns = [words.counts, words.counts - np.diff(offsets), deduped_texts]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])
