"""Helpers for processing Arrow text batches in size-bounded chunks within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Odd hash multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def set_default_arrow_batch_size() -> None:
    """Limit the session's Arrow batches to 4 MB unless a size is already configured.

    Spark defaults to 64 MB, and the Python worker and its executor hold several copies of a batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each covering at most ``chunk_bytes`` bytes plus one text."""
    return iter_run_slices(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        )


def map_chunks(
    init_task: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply a vectorized function to chunks of non-null texts and any extra columns.

    ``init_task`` runs once per task, e.g. to load a model, and returns the per-chunk function.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_task()
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(columns[0]):
                yield process_chunk(*(column[chunk] for column in columns))

    return _apply_arrow_udf(
        process_batches, return_type, F.struct(text, *extra_columns)
    )


def map_rows(
    func: Callable[..., object], return_type: str, *columns: Column | str
) -> Column:
    """Apply a function to each row's Python values, using Arrow batches for serialization."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunk_rows = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), chunk_rows):
                values = (
                    column.to_pylist()
                    for column in batch[start : start + chunk_rows].flatten()
                )
                yield pa.array(list(map(func, *values)), arrow_type)

    return _apply_arrow_udf(process_batches, return_type, F.struct(*columns))


def _apply_arrow_udf(func: Callable, return_type: str, inputs: Column) -> Column:
    set_default_arrow_batch_size()
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in each pushed-down filter.
    return F.arrow_udf(func, return_type).asNondeterministic()(inputs)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any of the half-open ranges."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each sequence's 64-bit hash with one more hashed symbol."""
    mixed = hashes * GOLDEN_RATIO_64
    return (mixed ^ (mixed >> np.uint64(29))) + symbols


@dataclass(frozen=True)
class WordBatch:
    """Flattened words of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten().cast(pa.binary())
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return cls(
            tokens.filter(is_word),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.flat))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.flat.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return vocabulary_hashes[encoded.indices.to_numpy()]


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense zero-based ids, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
