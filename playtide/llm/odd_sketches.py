"""Shingling, MinHash LSH bands and odd sketches for estimating set similarity.

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel out in the XOR of
their sketches, so the Hamming distance reflects only the samples that differ. This makes a 64-byte
sketch accurate at high similarity (Mitzenmacher, Pagh and Pham, WWW 2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playtide.llm.batches import (
    GOLDEN_RATIO_64,
    WordBatch,
    lengths_to_offsets,
    dense_ids,
    extend_hash,
)

SAMPLES, SKETCH_BITS = 256, 512
SIGNATURE_SCHEMA = (
    "n_shingles BIGINT, fingerprint BINARY, sketch BINARY, bands ARRAY<BIGINT>"
)
_SHINGLES_PER_BATCH = 512


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between sketches."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(parity_bias))


def hamming_distance(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the number of bits in which each sketch differs from ``other``."""
    return np.bitwise_count(sketches ^ other).sum(axis=-1)


def as_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert binary sketches to a matrix with one row of 64-bit words per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        len(sketches), -1
    )


class Sketcher:
    """Computes signatures and compares texts for a given shingle width and similarity threshold.

    The LSH bands and the sketch cutoff are each chosen so that a pair exactly at the threshold is
    missed with probability at most ``miss_rate``. More similar pairs are missed far less often.
    """

    def __init__(self, shingle_words: int, threshold: float, miss_rate: float):
        if not 0.1 <= threshold < 1:
            raise ValueError(
                "The similarity threshold must be at least 0.1 and below 1"
            )
        self._width = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        band_shapes = (
            (rows, math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows))))
            for rows in range(1, 33)
        )
        self.rows, self.bands = max(
            shape for shape in band_shapes if math.prod(shape) <= SAMPLES
        )
        self.cutoff = _compute_hamming_cutoff(threshold, miss_rate)
        seeds = np.arange(1, SAMPLES + 1, dtype=np.uint64)
        self._salts = extend_hash(extend_hash(seeds, seeds), seeds)
        self._factors = (self._salts >> np.uint64(32)).astype(np.uint32)[
            :, None
        ] | np.uint32(1)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SIGNATURE_SCHEMA`` struct for each text.

        Identical shingle sets have the same 128-bit fingerprint.
        """
        sets = self._hashed_sets(texts)
        minhashes = np.full((len(sets), SAMPLES), np.iinfo(np.uint32).max, np.uint32)
        for samples, shingles in zip(minhashes, sets, strict=True):
            odd_hashes = (shingles * GOLDEN_RATIO_64 >> np.uint64(32)).astype(
                np.uint32
            ) | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    self._factors * odd_hashes[start : start + _SHINGLES_PER_BATCH]
                )
                np.minimum(samples, permuted.min(axis=1), out=samples)

        salted = (
            extend_hash(extend_hash(minhashes + self._salts, self._salts), self._salts)
            * GOLDEN_RATIO_64
        )
        bit_indices = (salted >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
        bit_indices += np.arange(len(sets))[:, None] * SKETCH_BITS
        parity = np.bincount(bit_indices.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
        sketches = np.packbits(parity.astype(bool)).reshape(len(sets), -1)
        bands = salted[:, : self.bands * self.rows].reshape(-1, self.rows).sum(axis=1)
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            "sketch": pa.array([sketch.tobytes() for sketch in sketches]),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1, dtype=np.int32) * self.bands,
                bands.view(np.int64),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as a list of 64-bit hashes."""
        sets = self._hashed_sets(texts)
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    def by_sketch(self, tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a filter that keeps potential matches based on ``sketch`` and ``n_shingles``."""
        sketches = as_matrix(tile["sketch"])
        sizes = tile["n_shingles"].to_numpy()

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            size, other_sizes = sizes[row], sizes[candidates]
            candidates = candidates[
                self._reaches(
                    np.minimum(size, other_sizes), np.maximum(size, other_sizes)
                )
            ]
            return candidates[
                hamming_distance(sketches[candidates], sketches[row]) <= self.cutoff
            ]

        return filter_candidates

    def by_full_sets(self, tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a filter that verifies sketch matches against the unhashed shingles of ``text``."""
        filter_candidates = self.by_sketch(tile)
        words = WordBatch.of(pc.ascii_lower(tile["text"].combine_chunks()))
        base = len(words.flat) + 1
        sets = self._shingle_sets(
            words,
            dense_ids(words.flat) + 1,
            lambda prefix_id, word_id: dense_ids(prefix_id * base + word_id),
        )
        sizes = np.array([len(shingles) for shingles in sets])
        in_row_set = np.zeros(base, bool)

        def filter_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            if not len(candidates := filter_candidates(row, candidates)):
                return candidates
            in_row_set[sets[row]] = True
            hits = in_row_set[
                np.concatenate([sets[candidate] for candidate in candidates.tolist()])
            ]
            in_row_set[sets[row]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return candidates[
                self._reaches(overlap, sizes[row] + sizes[candidates] - overlap)
            ]

        return filter_similar

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = WordBatch.of(pc.ascii_lower(texts))
        return self._shingle_sets(words, words.hashes(), extend_hash)

    def _shingle_sets(
        self, words: WordBatch, word_ids: np.ndarray, combine: Callable
    ) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles, padding short texts to one shingle."""
        remaining = words.remaining()
        is_start = remaining >= self._width
        is_start[words.bounds[:-1][words.counts > 0]] = True
        shingles = word_ids
        for offset in range(1, self._width):
            shingles = combine(
                shingles, np.roll(word_ids, -offset) * (remaining > offset)
            )
        sets = np.split(
            shingles[is_start], lengths_to_offsets(is_start)[words.bounds[1:-1]]
        )
        return [_distinct(text_shingles) for text_shingles in sets]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _compute_hamming_cutoff(similarity: float, miss_rate: float) -> int:
    """Return the ``1 - miss_rate`` quantile of sketch Hamming distance at the given similarity.

    Each sample differs with probability ``1 - similarity``, in which case it flips two random bits.
    """
    set_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def flip_bit(probs: np.ndarray) -> np.ndarray:
        return np.roll(probs * (1 - set_fraction), 1) + np.roll(
            probs * set_fraction, -1
        )

    probs = (set_fraction == 0).astype(float)
    for _ in range(SAMPLES):
        probs = similarity * probs + (1 - similarity) * flip_bit(flip_bit(probs))
    return int(np.searchsorted(np.cumsum(probs), 1 - miss_rate))
