"""Detect benchmark contamination in a corpus with spaced seeds, using only DataFrame operations.

A seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates
substitutions there. Corpus seeds are joined to benchmark seeds, and each candidate match is
verified against the surrounding words. A mask family is lossless if every allowed overlap contains
an unchanged seed (Kucherov, Noé and Roytberg, 2005); results then match an exhaustive comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.corpus import document_key, text_or_empty

# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
# A seed's cell index in a Bloom filter of at most 2**20 cells, and its three-bit mask in that cell.
_BLOOM_INDEX_EXPR = "shiftrightunsigned(seed, 44)"
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Shorter items must match over their full length, with only as many substitutions as the masks
    are guaranteed to tolerate at that length. Items with fewer than ``min_words`` words are too
    short to indicate contamination and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if not self.shortest_mask <= self.min_words <= self.window <= 32:
            raise ValueError("Expected shortest mask <= min_words <= window <= 32")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                "These masks would miss some overlaps with that many substitutions"
            )

    @property
    def shortest_mask(self) -> int:
        """Minimum number of words needed to generate a seed."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window containing it, in words."""
        return self.window - self.shortest_mask

    def tolerance(self, length: int) -> int:
        """Return the substitution limit for ``length`` words that guarantees an intact seed."""
        seeds = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for n_substitutions in range(1, self.substitutions + 1):
            for positions in combinations(range(length), n_substitutions):
                if not any(seed.isdisjoint(positions) for seed in seeds):
                    return n_substitutions - 1
        return self.substitutions


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Find all overlapping pairs of a document and an item in ``benchmark_df(item_id, text)``.

    Text is tokenized into lowercase runs of letters and digits, ignoring case and punctuation.
    Returns ``(doc_id, text_hash, item_id, start_word, end_word, n_windows, substitutions)``: the
    document's word range covering the overlaps (zero-based, end exclusive), the number of matched
    item windows, and the minimum substitution count among them.

    Uncontaminated documents are omitted. Null and empty texts never match, and long texts are
    searched in full. Null IDs are preserved, and duplicate rows on either side count once. Other
    columns are ignored. If either input is empty, the result is empty.

    The corpus is not shuffled: only seeds that pass the benchmark's Bloom filter are, along with
    their context words. The filter's size is bounded, so it is safe to broadcast. Spark splits
    skewed join partitions when many documents share a seed.
    """
    rule = rule or OverlapRule()
    item_seeds_df = _generate_seeds(benchmark_df, benchmark_df["item_id"], rule)
    bloom_df = item_seeds_df.groupBy(F.expr(_BLOOM_INDEX_EXPR).alias("cell")).agg(
        F.bit_or(F.expr(_BLOOM_MASK_EXPR)).alias("bits")
    )
    might_contain = F.expr(
        f"{_BLOOM_INDEX_EXPR} = cell AND (({_BLOOM_MASK_EXPR}) & ~bits) = 0"
    )
    doc_contexts_df = (
        _generate_seeds(docs_df, document_key(docs_df), rule)
        .join(F.broadcast(bloom_df), might_contain, "left_semi")
        .select(
            "seed",
            F.col("owner").alias("key"),
            "position",
            _seed_context(rule).alias("ours"),
        )
    )
    item_contexts_df = item_seeds_df.select(
        "seed",
        F.col("owner").alias("item_id"),
        F.col("position").alias("item_position"),
        F.least(F.size("words"), F.lit(rule.window)).alias("length"),
        _seed_context(rule).alias("theirs"),
    ).distinct()
    return (
        _verify_windows(doc_contexts_df.join(item_contexts_df, "seed"), rule)
        .groupBy("key", "item_id")
        .agg(
            F.min("start").alias("start_word"),
            F.max(F.col("start") + F.col("length")).alias("end_word"),
            F.count_distinct("item_start").alias("n_windows"),
            F.min("substitutions").alias("substitutions"),
        )
        .select(
            "key.*", "item_id", "start_word", "end_word", "n_windows", "substitutions"
        )
    )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _generate_seeds(df: DataFrame, key_col: Column, rule: OverlapRule) -> DataFrame:
    """Emit one row per word position and mask. Codegen passes ``words`` through without copying."""
    seed_exprs = (
        f"IF(position + {len(mask)} <= size(words), xxhash64({mask_index}, "
        f"{', '.join(f'get(words, position + {offset})' for offset in _mask_offsets(mask))}), NULL)"
        for mask_index, mask in enumerate(rule.masks)
    )
    words = F.regexp_extract_all(F.lower(text_or_empty(df)), F.lit(_WORD_PATTERN), 0)
    max_start = F.size("words") - rule.shortest_mask
    return (
        df.select(key_col.alias("owner"), words.alias("words"))
        .withColumn(
            "position",
            F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start))),
        )
        .withColumn("seed", F.explode(F.array(*map(F.expr, seed_exprs))))
        .filter("seed IS NOT NULL")
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the words of all windows that could contain the seed, left-padded with nulls.

    A single slice instead of per-word lookups keeps the generated method small enough to compile.
    """
    n_before = F.least("position", F.lit(rule.reach))
    padding = F.array_repeat(F.lit(None).cast("string"), rule.reach - n_before)
    return F.concat(
        padding,
        F.slice("words", F.col("position") - n_before + 1, n_before + rule.window),
    )


def _verify_windows(candidates_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Encode context mismatches as bitmasks and keep the sliding windows that satisfy the rule."""

    def build_bitmask(condition: str) -> Column:
        positions = range(rule.reach + rule.window)
        return F.expr(
            " | ".join(f"IF({condition.format(i)}, {1 << i}L, 0L)" for i in positions)
        )

    tolerances = F.lit(
        [rule.tolerance(n) for n in range(rule.min_words, rule.window + 1)]
    )
    return (
        candidates_df.filter(F.col("length") >= rule.min_words)
        .withColumn(
            "outside",
            build_bitmask("get(ours, {0}) IS NULL OR get(theirs, {0}) IS NULL"),
        )
        .withColumn("changed", build_bitmask("get(ours, {0}) <> get(theirs, {0})"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(rule.reach))))
        .withColumn("frame", F.expr("shiftleft(shiftleft(1L, length) - 1, shift)"))
        .withColumn("substitutions", F.expr("bit_count(changed & frame)"))
        .filter("(outside & frame) = 0")
        .filter(
            F.col("substitutions")
            <= F.get(tolerances, F.col("length") - rule.min_words)
        )
        .withColumn("start", F.expr(f"position + shift - {rule.reach}"))
        .withColumn("item_start", F.expr(f"item_position + shift - {rule.reach}"))
    )
