"""Compute exact token counts for every prefix of a text using dynamic programming.

Truncating a text can change the merges in its last word, so prefix counts cannot be derived from
the full text's tokens. However, a sequence of pieces is a valid byte-pair encoding (BPE) if and only
if every adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023). Of the
pieces that end a prefix, therefore, only one can follow the last piece of the preceding prefix, and

    count[end] = count[end - len(that piece)] + 1

Once the counts are stored, token budget and truncation queries are just column lookups.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playtide.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    code_points,
    map_chunks,
)
from playtide.llm.corpus import text_or_empty

_SPACE_MARK = "▁"
_NUM_CODE_POINTS = 0x110000
# Bit width of a code point or automaton state. Three such values fit in an int64.
_BITS = 21
_LOW_BITS_MASK = (1 << _BITS) - 1
_CACHE_BITS = 19
_CHARS_PER_BATCH = 1 << 19
# Below this many active segments, a vectorized step is slower than a scalar loop.
_SEGMENT_COUNT_THRESHOLD = 24


def with_prefix_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add a ``prefix_tokens`` array whose entry ``k`` is the token count of the first ``k`` characters.

    Counts match SentencePiece without BOS or EOS tokens. The model is read on the submitting
    machine and must be a BPE model with byte fallback and no text normalisation.

    Null or empty text yields ``[0]``, and long text is never truncated. Rows are processed
    independently, so null ids, duplicate rows and other columns are preserved. An existing
    ``prefix_tokens`` column is overwritten. Empty input yields empty output. No shuffle is required.
    """
    vocabulary = _VocabularyAutomaton(Path(model_file).read_bytes())
    counts = map_chunks(
        lambda: _PrefixCounter(vocabulary).count,
        "ARRAY<INT>",
        F.make_valid_utf8(text_or_empty(docs)),
    )
    return docs.withColumn("prefix_tokens", counts)


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_tokens, -1)


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    return F.get(prefix_tokens, F.least(F.lit(num_chars), F.size(prefix_tokens) - 1))


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a non-negative token budget.

    Appending a character can reduce the token count, so the search runs backwards from the end.
    """
    within_budget = F.transform(
        F.reverse(prefix_tokens), lambda num_tokens: num_tokens <= budget
    )
    position_from_end = F.when(
        total_tokens(prefix_tokens) > budget, F.array_position(within_budget, True)
    )
    return F.size(prefix_tokens) - F.coalesce(position_from_end, F.lit(1))


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Truncate text to the longest prefix that encodes to at most ``budget`` tokens."""
    return F.left(text, longest_prefix_within(prefix_tokens, budget))


class _VocabularyAutomaton:
    """Automaton whose states are the prefixes of a model's pieces. State 0 is the empty prefix."""

    def __init__(self, model: bytes):
        tokenizer = SentencePieceProcessor(model_proto=model)
        piece_ids = range(tokenizer.get_piece_size())
        if tokenizer.normalize(" ﬁ  A ") != "▁▁ﬁ▁▁A▁" or not any(
            map(tokenizer.is_byte, piece_ids)
        ):
            raise ValueError(
                "Expected a model with byte fallback that leaves text as it is"
            )
        reserved_checks = (
            tokenizer.is_byte,
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
        )
        pieces = {
            tokenizer.id_to_piece(i)
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }

        self.model = model
        self.states = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        self.state_of = {text: state for state, text in enumerate(self.states)}

        def find_longest_suffix_state(text: str) -> int:
            suffixes = (text[start:] for start in range(len(text)))
            return self.state_of[
                next((suffix for suffix in suffixes if suffix in pieces), "")
            ]

        self.length = np.array([len(text) for text in self.states])
        self.longest = np.array(
            [find_longest_suffix_state(text) for text in self.states]
        )
        self.shorter = np.array(
            [find_longest_suffix_state(text[1:]) for text in self.states]
        )

        # Out-of-vocabulary characters fall back to one token per UTF-8 byte.
        self.alone = np.digitize(
            np.arange(_NUM_CODE_POINTS), [0, 0x80, 0x800, 0x10000]
        ).astype(np.int8)
        self.alone[[ord(piece) for piece in pieces if len(piece) == 1]] = 1

        bigrams = np.array(
            [(ord(a), ord(b)) for piece in pieces for a, b in pairwise(piece)]
        )
        alphabet = np.unique(bigrams)
        self.letter = np.zeros(_NUM_CODE_POINTS, np.uint16)
        self.letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self.joinable = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self.joinable[self.letter[bigrams[:, 0]], self.letter[bigrams[:, 1]]] = True


class _VectorizedCache:
    """Fixed-size memoization cache with vectorized lookups for a function of two small integers."""

    def __init__(self, func: Callable[[int, int], int]):
        self.one = lru_cache(1 << 16)(func)
        self._entries = np.full(1 << _CACHE_BITS, -1, np.int64)

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << _BITS | second
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._entries[slots]
        misses = np.flatnonzero(entries >> _BITS != keys)
        if misses.size:
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values = np.array(
                [
                    self.one(key >> _BITS, key & _LOW_BITS_MASK)
                    for key in missing_keys.tolist()
                ]
            )
            self._entries[slots[misses]] = entries[misses] = (
                missing_keys << _BITS | values
            )[inverse]
        return entries & _LOW_BITS_MASK


class _PrefixCounter:
    """Evaluate the token count recurrence, vectorized across segments that no piece can cross."""

    def __init__(self, vocabulary: _VocabularyAutomaton):
        tokenizer = SentencePieceProcessor(model_proto=vocabulary.model)
        # An out-of-vocabulary sentinel stops the implicit leading space mark from merging with the pair.
        sentinel = chr(_NUM_CODE_POINTS - 1)
        num_sentinel_tokens = len(tokenizer.encode(sentinel))

        def get_next_state(state: int, code: int) -> int:
            text = vocabulary.states[state] + chr(code)
            while text not in vocabulary.state_of:
                text = text[1:]
            return vocabulary.state_of[text]

        def is_valid_pair(previous_piece: int, piece: int) -> int:
            if not piece:
                raise ValueError("The model does not encode by merging pairs")
            pair = [
                vocabulary.states[state] for state in (previous_piece, piece) if state
            ]
            return int(
                tokenizer.encode(sentinel + "".join(pair), out_type=str)[
                    num_sentinel_tokens:
                ]
                == pair
            )

        self._vocabulary = vocabulary
        self._step = _VectorizedCache(get_next_state)
        self._may_follow = _VectorizedCache(is_valid_pair)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of every prefix of each text."""
        vocabulary = self._vocabulary
        padded_texts = [f" {text}" for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded_texts])
        codes = code_points("".join(padded_texts).replace(" ", _SPACE_MARK))
        char_ids = vocabulary.letter[codes]
        can_merge = np.zeros(len(codes) + 1, bool)
        can_merge[1:-1] = vocabulary.joinable[char_ids[:-1], char_ids[1:]]
        can_merge[offsets] = False

        # Process long texts in batches of whole segments to bound the size of the working arrays.
        counts, start = np.empty(len(codes), np.int32), 0
        while start < len(codes):
            end = min(start + _CHARS_PER_BATCH, len(codes))
            end += can_merge[end:].argmin()
            batch = codes[start:end].astype(np.int64), can_merge[start : end + 1]
            counts[start:end], start = self._segment_counts(*batch), end
        counts[1:] -= counts[:-1] * can_merge[1:-1]
        totals = np.cumsum(counts, dtype=np.int32)
        totals -= np.repeat((totals - counts)[offsets[:-1]], np.diff(offsets))
        totals[offsets[:-1]] = 0
        return pa.ListArray.from_arrays(offsets.astype(np.int32), totals)

    def _segment_counts(self, codes: np.ndarray, can_merge: np.ndarray) -> np.ndarray:
        """Count the tokens from the start of each character's segment through that character."""
        vocabulary = self._vocabulary
        last_pieces = np.zeros(len(codes), np.int64)
        counts = vocabulary.alone[codes].astype(np.int32)
        positions = np.flatnonzero(~can_merge[:-1] & can_merge[1:])
        last_pieces[positions] = states = self._step.many(
            np.zeros_like(positions), codes[positions]
        )
        while len(positions) >= _SEGMENT_COUNT_THRESHOLD:
            positions = positions + 1
            states = self._step.many(states, codes[positions])
            ends = positions
            pieces = vocabulary.longest[states]
            while len(ends):
                last_pieces[ends] = pieces
                previous_ends = ends - vocabulary.length[pieces]
                previous_pieces = (
                    last_pieces[previous_ends] * can_merge[previous_ends + 1]
                )
                rejected = np.flatnonzero(
                    self._may_follow.many(previous_pieces, pieces) == 0
                )
                ends = ends[rejected]
                pieces = vocabulary.shorter[pieces[rejected]]
            previous_ends = positions - vocabulary.length[last_pieces[positions]]
            counts[positions] = counts[previous_ends] * can_merge[previous_ends + 1] + 1
            active = np.flatnonzero(can_merge[positions + 1])
            positions = positions[active]
            states = states[active]

        for end, state in zip(positions.tolist(), states.tolist(), strict=True):
            self._finish_segment(
                end, state, *map(memoryview, (codes, can_merge, last_pieces, counts))
            )
        return counts

    def _finish_segment(self, end: int, state: int, *arrays: memoryview) -> None:
        """Evaluate the same recurrence in a scalar loop over the remainder of one long segment."""
        codes, can_merge, last_pieces, counts = arrays
        vocabulary = self._vocabulary
        length, longest, shorter = map(
            memoryview, (vocabulary.length, vocabulary.longest, vocabulary.shorter)
        )
        while can_merge[end := end + 1]:
            state = self._step.one(state, codes[end])
            piece = longest[state]
            previous_end = end - length[piece]
            while not self._may_follow.one(
                last_pieces[previous_end] * can_merge[previous_end + 1], piece
            ):
                piece = shorter[piece]
                previous_end = end - length[piece]
            last_pieces[end], counts[end] = (
                piece,
                counts[previous_end] * can_merge[previous_end + 1] + 1,
            )
