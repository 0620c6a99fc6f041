"""Detect credentials in text with regex rules, plus a character-level network for what they miss.

Rules match secrets with a known format. Broader patterns generate candidates, which the network
scores along with their context. Scores are calibrated on held-out findings, and the thresholds are
chosen to meet a target recall on that set.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.batches import map_rows
from playtide.llm.char_network import CharNetwork, encode, fit_network, sigmoid
from playtide.llm.corpus import text_or_empty
from playtide.scale.shared import ScratchTables, cut_lineage

# Each pattern's capture group is the secret. Spans with the same start are listed in this order.
SECRET_PATTERNS = {
    "assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f][0-9a-f]{23,})",
}
CANDIDATE_PATTERNS = {
    "value": r"[:=] *[\"']?([^\s\"']+)",
    "opaque": r"(?<![\w+/.=-])([\w+/.=-]{16,})",
}
MIN_SECRET_LENGTH = 6
CONTEXT_CHARS = 24
FINDINGS_SCHEMA = (
    "kind STRING, before STRING, value STRING, after STRING, is_secret BOOLEAN"
)

_CALIBRATION_SHARE = 4
# Logits are clipped to +/- this limit and quantized to 1/16 to bound the calibration table's size.
_LOGIT_STEPS, _LOGIT_LIMIT = 16, 64
# A candidate kind with fewer calibration secrets uses the threshold computed over all kinds.
_MIN_SECRETS = 50

# (kind, secret start, secret end, start of the full regex match)
Span = tuple[str, int, int, int]


@dataclass(frozen=True)
class SecretModel:
    """A network with its Platt scaling parameters and per-kind probability thresholds."""

    network: CharNetwork
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, before: str, value: str, after: str) -> float:
        """Return the calibrated probability that the value is a secret."""
        logit = _quantized_logit(self.network, before, value, after)
        return float(sigmoid(self.slope * logit + self.intercept))


def with_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, match_start, probability)``, sorted by start.

    Offsets are in characters, end exclusive. ``start`` is the offset of the secret itself and
    ``match_start`` that of the full match, which for an assignment includes the variable name.

    Every rule match is included regardless of its score. A candidate is added if it meets the
    threshold for its kind and is not contained in an already detected span. Without a model only
    the rules apply, and the probability is null.

    Null or empty text has no secrets, and long text is scanned in full. Rows are independent, so
    null ids, duplicate rows and other columns pass through; an existing ``secrets`` column is
    replaced. Empty input gives empty output. No shuffle is required.
    """

    def scan_text(text: str) -> list[tuple[str, int, int, int, float | None]]:
        def score_span(span: Span) -> tuple[str, int, int, int, float | None]:
            return *span, model and model.probability(*_extract_context(text, span))

        secrets = [score_span(span) for span in _find_matches(text, SECRET_PATTERNS)]
        for kind, pattern in CANDIDATE_PATTERNS.items() if model else ():
            is_covered = _make_containment_check(secrets)
            candidates = (
                score_span(span)
                for span in _find_matches(text, {kind: pattern})
                if not is_covered(span)
            )
            secrets += [
                span for span in candidates if span[-1] >= model.thresholds[kind]
            ]
        return sorted(secrets, key=lambda span: span[1])

    return_type = "ARRAY<STRUCT<kind STRING, start INT, end INT, match_start INT, probability DOUBLE>>"
    return docs.withColumn(
        "secrets",
        map_rows(scan_text, return_type, F.make_valid_utf8(text_or_empty(docs))),
    )


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret span in the text with the mask, merging overlapping spans."""

    def make_state(redacted: Column, position: Column) -> Column:
        return F.struct(redacted.alias("done"), position.alias("position"))

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc.position + 1, span.start - acc.position)
        is_disjoint = span.start >= acc.position
        redacted = F.when(
            is_disjoint, F.concat(acc.done, gap_text, F.lit(mask))
        ).otherwise(acc.done)
        return make_state(redacted, F.greatest(acc.position, span.end))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.done, F.substr(text, acc.position + 1))

    return F.aggregate(
        secrets, make_state(F.lit(""), F.lit(0)), mask_span, append_remainder
    )


def label_findings_by_rules(docs: DataFrame) -> DataFrame:
    """Return every rule match and candidate as ``(kind, before, value, after, is_secret)``.

    Provides weak labels when no reviewed findings exist: a span contained in a rule match is a
    secret. Candidates that only partially overlap a match are dropped, and the rest are negatives.
    """

    def label_findings(text: str) -> list[tuple[str, str, str, str, bool]]:
        rule_matches = list(_find_matches(text, SECRET_PATTERNS))
        secret_mask = np.zeros(len(text), bool)
        for _, start, end, _ in rule_matches:
            secret_mask[start:end] = True
        is_secret = _make_containment_check(rule_matches)
        return [
            (span[0], *_extract_context(text, span), is_secret(span))
            for span in (*rule_matches, *_find_matches(text, CANDIDATE_PATTERNS))
            if is_secret(span) or not secret_mask[span[1] : span[2]].any()
        ]

    return_type = f"ARRAY<STRUCT<{FINDINGS_SCHEMA}>>"
    findings = map_rows(
        label_findings, return_type, F.make_valid_utf8(text_or_empty(docs))
    )
    return docs.select(findings.alias("findings")).select(F.inline("findings"))


def train_secret_model(
    findings_df: DataFrame,
    min_recall: float = 0.99,
    sample_per_class: int = 2000,
    max_value_length: int = 512,
    seed: int = 0,
) -> SecretModel | None:
    """Train and calibrate a model on labelled ``(kind, before, value, after, is_secret)`` findings.

    Training uses at most ``sample_per_class`` distinct findings per class, with values of at most
    ``max_value_length`` characters. A quarter of the values is held out, and all their findings are
    used for calibration. Each threshold is 0.5, lowered as needed to meet ``min_recall``.

    Unlabelled findings are ignored and null strings are treated as empty. Returns ``None`` if the
    training sample has no positives or no negatives, as with empty input.
    """
    text_cols = ("before", "value", "after")
    labelled_df = findings_df.filter("is_secret IS NOT NULL").select(
        "kind", *text_cols, "is_secret"
    )
    with ScratchTables(findings_df.sparkSession) as scratch:
        labelled_df = scratch.table(labelled_df.fillna("").distinct())
        is_holdout = F.pmod(F.xxhash64("value"), F.lit(_CALIBRATION_SHARE)) == 0
        train_df = labelled_df.filter(
            ~is_holdout & (F.length("value") <= max_value_length)
        ).select(
            F.right("before", F.lit(CONTEXT_CHARS)).alias("before"),
            "value",
            F.left("after", F.lit(CONTEXT_CHARS)).alias("after"),
            "is_secret",
        )

        def collect_sample(condition: str) -> list[tuple[str, str, str]]:
            randomized_df = (
                train_df.filter(condition)
                .select(*text_cols)
                .orderBy(F.xxhash64(F.lit(seed), *text_cols))
            )
            return sorted(
                map(tuple, cut_lineage(randomized_df.limit(sample_per_class)).collect())
            )

        positives = collect_sample("is_secret")
        negatives = collect_sample("NOT is_secret")
        if not positives or not negatives:
            return None
        network = fit_network(positives, negatives, seed)
        logit = map_rows(
            lambda *finding: _quantized_logit(network, *finding), "DOUBLE", *text_cols
        )
        counts_df = (
            labelled_df.filter(is_holdout)
            .select("kind", "is_secret", logit.alias("logit"))
            .groupBy("logit", "kind")
            .agg(F.count_if("is_secret"), F.count_if(~F.col("is_secret")))
        )
        return _calibrate_model(
            network, sorted(map(tuple, counts_df.collect())), min_recall
        )


def _find_matches(text: str, patterns: Mapping[str, str]) -> Iterator[Span]:
    """Yield each pattern's leftmost, non-overlapping matches that meet ``MIN_SECRET_LENGTH``."""
    has_assignment = ":" in text or "=" in text
    for kind, pattern in patterns.items():
        if has_assignment or "[:=]" not in pattern:
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= MIN_SECRET_LENGTH:
                    yield kind, *match.span(1), match.start()


def _make_containment_check(spans: list[tuple]) -> Callable[[Span], bool]:
    """Return a predicate that checks whether a span is contained in any of ``spans``."""
    ranges = sorted(span[1:3] for span in spans)
    starts = [start for start, _ in ranges]
    max_ends = list(accumulate((end for _, end in ranges), max, initial=0))
    return lambda span: max_ends[bisect_right(starts, span[1])] >= span[2]


def _extract_context(text: str, span: Span) -> tuple[str, str, str]:
    _, start, end, _ = span
    before = text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + CONTEXT_CHARS]
    return before, text[start:end], after


def _quantized_logit(
    network: CharNetwork, before: str, value: str, after: str
) -> float:
    logit = network.logit(encode(before[-CONTEXT_CHARS:], value, after[:CONTEXT_CHARS]))
    return (
        round(min(max(logit, -_LOGIT_LIMIT), _LOGIT_LIMIT) * _LOGIT_STEPS)
        / _LOGIT_STEPS
    )


def _calibrate_model(
    network: CharNetwork, counts: list[tuple], min_recall: float
) -> SecretModel:
    """Fit Platt scaling and thresholds to ``(logit, kind, positives, negatives)``, sorted by logit."""
    logits, kinds, positives, negatives = (
        np.array([row[i] for row in counts]) for i in range(4)
    )
    if not positives.any() or not negatives.any():
        return SecretModel(network, 1.0, 0.0, dict.fromkeys(CANDIDATE_PATTERNS, 0.5))
    slope, intercept = _fit_platt_scaling(logits, positives, negatives)

    def compute_threshold(kind: str) -> float:
        kind_positives = positives * (kinds == kind)
        false_negatives = np.cumsum(
            kind_positives if kind_positives.sum() >= _MIN_SECRETS else positives
        )
        cutoff_logit = logits[
            np.argmax(false_negatives > (1 - min_recall) * false_negatives[-1])
        ]
        return min(0.5, float(sigmoid(slope * cutoff_logit + intercept)))

    return SecretModel(
        network,
        slope,
        intercept,
        {kind: compute_threshold(kind) for kind in CANDIDATE_PATTERNS},
    )


def _fit_platt_scaling(
    logits: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[float]:
    """Fit a logistic regression of the labels on the logit, with Platt's smoothed targets (1999)."""
    totals = positives + negatives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    features = np.stack([logits, np.ones_like(logits)])
    coefs = np.zeros(2)
    for _ in range(200):
        probs = sigmoid(coefs @ features)
        hessian = (
            features * totals * probs * (1 - probs)
        ) @ features.T + 1e-6 * np.eye(2)
        coefs -= 0.5 * np.linalg.solve(hessian, features @ (totals * probs - targets))
    return coefs.tolist()
