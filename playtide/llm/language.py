"""Language identification from averaged embeddings of hashed subwords.

Each text is represented by the mean embedding of its words' character n-grams and classified by a
linear softmax layer (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
Temperature scaling on held-out documents calibrates the probabilities, which are used to reject
low-confidence predictions.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.batches import code_points, map_rows
from playtide.llm.corpus import text_or_empty
from playtide.scale.joins import broadcast_if_small
from playtide.scale.shared import cut_lineage

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.6

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = np.uint32(ord(" "))
_CHARS_PER_CHUNK = 1 << 12

_SHINGLE_WORDS = 5
_CALIBRATION_SHARE = 10
_TEMPERATURES = np.geomspace(0.05, 20, 41).tolist()
_STEPS = 1500
_BATCH_TEXTS = 32
_LEARNING_RATE = 0.5
# Subwords sampled per text at each step. A small sample helps the model handle short texts too.
_EXCERPT_SUBWORDS = 48


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings and softmax weights, about 8 MB regardless of corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray | None:
        """Return one logit per language using all subwords, or None if the text has no letters."""
        total, count = np.zeros(_EMBEDDING_DIM), 0
        for buckets in subword_buckets(text):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total @ self.weights / (count * self.temperature) if count else None


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash the n-grams of 1 to 4 characters in each lowercased word, including word boundaries.

    Buckets are yielded one chunk at a time to limit memory use on long texts.
    """
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        yield _hash_subwords(
            padded[start : start + _CHARS_PER_CHUNK + _MAX_SUBWORD_LENGTH - 1]
        )


def _hash_subwords(chunk: str) -> np.ndarray:
    """Hash the subwords in a chunk, excluding those that start in its overlap with the next."""
    codes = code_points(chunk)
    in_chunk = slice(_CHARS_PER_CHUNK)
    is_letter = np.char.isalpha(codes.view("<U1"))
    codes = np.where(is_letter, codes, _WORD_BOUNDARY)
    hashes = codes * _HASH_FACTOR
    ngram_hashes = [hashes[in_chunk][is_letter[in_chunk]]]
    in_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_FACTOR
        ngram_hashes.append(hashes[in_chunk][in_word[in_chunk]])
        in_word = in_word[:-1] & is_letter[offset:-1]
    return np.concatenate(ngram_hashes) >> np.uint32(32 - _BUCKET_BITS)


def predict_language(
    text: Column, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Predict ``struct(lang, score, rejected)`` from the text alone, without truncating it.

    ``score`` is the calibrated probability of the most likely language, with ties broken by name.
    Texts scoring below ``min_confidence`` are rejected. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected. A model with no languages also labels all other texts
    ``und``, but does not reject them. The column works on any DataFrame and needs no shuffle.
    """

    def predict(text: str) -> tuple[str, float, bool]:
        logits = model.logits(text)
        if logits is None or not model.languages:
            return UNDETERMINED, 0.0, logits is None
        score = float(_softmax(logits).max())
        return model.languages[logits.argmax()], score, score < min_confidence

    valid_text = F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))
    return map_rows(predict, "lang STRING, score DOUBLE, rejected BOOLEAN", valid_text)


def train_language_model(
    docs_df: DataFrame,
    sample_size: int = 4000,
    subwords_per_text: int = 1024,
    seed: int = 0,
) -> LanguageModel:
    """Train on the rows of ``docs_df(text, lang)`` with a language label and at least one letter.

    Training uses at most ``sample_size`` texts, balanced across languages, and at most
    ``subwords_per_text`` subwords sampled throughout each text. For languages with 20 or more
    texts, a tenth is held out first, and the entire holdout set is used for calibration.

    Duplicate rows, duplicate texts and most near-duplicates count once, so many copies of a
    mislabelled page have little effect on the model. Other columns are ignored, and empty input
    returns a model with no languages.
    """
    labelled_df = (
        docs_df.filter(docs_df["lang"].isNotNull())
        .select(
            F.make_valid_utf8(text_or_empty(docs_df)).alias("text"),
            docs_df["lang"].cast("string"),
        )
        .withColumn("text_hash", F.xxhash64("text"))
    )
    counts_df = cut_lineage(
        labelled_df.groupBy("lang").agg(F.count_distinct("text_hash").alias("size"))
    )
    labelled_df = labelled_df.join(broadcast_if_small(counts_df), "lang")
    is_holdout = F.expr(f"size >= 20 AND pmod(text_hash, {_CALIBRATION_SHARE}) = 0")

    def extract_features(text: str) -> tuple[int, np.ndarray]:
        stride = _MAX_SUBWORD_LENGTH * (len(text) + 1) // subwords_per_text + 1
        samples = [
            buckets[::stride].astype(np.int32) for buckets in subword_buckets(text)
        ]
        downsampled = np.concatenate(samples)[
            :: sum(map(len, samples)) // subwords_per_text + 1
        ]
        return _compute_minhash(text), downsampled

    features = map_rows(extract_features, "family BIGINT, buckets ARRAY<INT>", "text")
    # "turn" approximates a random rank within each language, so the lowest form a balanced sample.
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text_hash"), 11) / (
        1 << 53
    )
    sample_df = (
        labelled_df.withColumn("turn", F.col("size") * uniform_hash)
        .filter(
            ~is_holdout & (F.col("turn") < sample_size) & F.col("text").rlike(r"\p{L}")
        )
        .select("turn", "lang", "text")
        .distinct()
        .select("turn", "lang", features.alias("example"))
        .select("turn", "lang", "example.*")
        .filter(F.size("buckets") > 0)
        .orderBy("turn", "lang")
        .limit(sample_size)
    )
    table = cut_lineage(sample_df).toArrow()
    dedup_keys = zip(
        table["lang"].to_pylist(), table["family"].to_pylist(), strict=True
    )
    deduplicated = dict(zip(dedup_keys, table["buckets"], strict=True))
    examples = [buckets.values.to_numpy() for buckets in deduplicated.values()]
    model = _fit_sgd(
        examples, [lang for lang, _ in deduplicated], np.random.default_rng(seed)
    )
    return _calibrate_temperature(model, labelled_df.filter(is_holdout))


def _compute_minhash(text: str) -> int:
    """Compute the MinHash of a text's word shingles, which most of its near-duplicates share."""
    words = (match[0] for match in re.finditer(rb"\S+", text.encode()))
    shingle = deque(islice(words, _SHINGLE_WORDS), _SHINGLE_WORDS)
    min_hash = xxhash.xxh3_64_intdigest(b" ".join(shingle))
    for word in words:
        shingle.append(word)
        min_hash = min(min_hash, xxhash.xxh3_64_intdigest(b" ".join(shingle)))
    return min_hash >> 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    examples: list[np.ndarray], labels: list[str], rng: np.random.Generator
) -> LanguageModel:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero, so unseen subwords only shrink a text's logits.
    """
    languages = tuple(sorted(set(labels)))
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 1, (_EMBEDDING_DIM, len(languages))).astype(np.float32)
    if len(languages) < 2:
        return LanguageModel(languages, embeddings, weights)

    targets = np.eye(len(languages), dtype=np.float32)[
        [languages.index(lang) for lang in labels]
    ]
    subwords = np.concatenate(examples)
    lengths = np.array([len(example) for example in examples])
    starts = np.cumsum(lengths) - lengths
    for step in range(_STEPS):
        batch = rng.integers(len(examples), size=_BATCH_TEXTS)
        positions = rng.integers(lengths[batch], size=(_EXCERPT_SUBWORDS, _BATCH_TEXTS))
        buckets = subwords[starts[batch] + positions]
        hidden = embeddings[buckets].mean(axis=0)
        error = (
            (_softmax(hidden @ weights) - targets[batch])
            * _LEARNING_RATE
            * (1 - step / _STEPS)
        )
        flat_indices = buckets[..., None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        updates = np.broadcast_to(
            error @ weights.T / _EXCERPT_SUBWORDS, flat_indices.shape
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ error / _BATCH_TEXTS
    return LanguageModel(languages, embeddings, weights)


def _calibrate_temperature(
    model: LanguageModel, holdout_df: DataFrame
) -> LanguageModel:
    """Select the temperature that minimizes cross-entropy over the entire holdout set.

    Each MinHash group contributes one text, with its loss averaged over its duplicates' labels.
    As in Platt scaling, labels are smoothed to a weight of (n + 1) / (n + 2) for n examples.
    Otherwise a small holdout set with no errors would make the model overconfident.
    """
    if len(model.languages) < 2:
        return model

    def compute_logit_gaps(
        text: str, lang: str
    ) -> tuple[int, list[float], float] | None:
        logits = model.logits(text)
        if logits is None or lang not in model.languages:
            return None
        gaps = (logits - logits.max()).tolist()
        return _compute_minhash(text), gaps, gaps[model.languages.index(lang)]

    schema = "family BIGINT, gaps ARRAY<DOUBLE>, label_gap DOUBLE"
    scores = map_rows(compute_logit_gaps, schema, "text", "lang")
    log_sum_exp = (
        "ln(aggregate(gaps, 0D, (total, gap) -> total + exp(gap / temperature)))"
    )
    best = (
        holdout_df.select("text_hash", scores.alias("judged"))
        .filter("judged.gaps IS NOT NULL")
        .groupBy("judged.family", "text_hash")
        .agg(
            F.first("judged.gaps").alias("gaps"),
            F.avg("judged.label_gap").alias("label_gap"),
        )
        .groupBy("family")
        .agg(F.min_by(F.struct("gaps", "label_gap"), "text_hash").alias("vote"))
        .select("vote.*")
        .withColumn(
            "mean_gap", F.expr("aggregate(gaps, 0D, (a, b) -> a + b) / size(gaps)")
        )
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("log_total", F.expr(log_sum_exp))
        .withColumn("if_right", F.expr("log_total - label_gap / temperature"))
        .withColumn("if_any", F.expr("log_total - mean_gap / temperature"))
        .groupBy("temperature")
        .agg(F.expr("sum(if_right) * (count(*) + 1) + sum(if_any)").alias("loss"))
        .orderBy("loss", "temperature")
        .first()
    )
    return replace(model, temperature=best.temperature) if best else model
