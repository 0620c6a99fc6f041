"""Secret scanning tests. All credentials are fake, and most are randomly generated."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtide.llm.char_network import CharNetwork, encode, compute_gradients
from playtide.llm.queries import secret_spans
from playtide.llm.secret_scan import (
    FINDINGS_SCHEMA,
    label_findings_by_rules,
    redact,
    train_secret_model,
    with_secrets,
)
from playtide.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.rows import collect_records, collect_tuples

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SYLLABLES = "ta ri mo len sha ver tion ing ble or".split()


def find_rule_spans(text, group=2):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    candidates = [("assign", 6, m.span(group)) for m in assignments if len(m[2]) >= 6]
    candidates += [("access", 20, m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    candidates += [("hex", 24, m.span()) for m in re.finditer("[0-9a-f]+", text)]
    spans = [
        (kind, start, end)
        for kind, min_length, (start, end) in candidates
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_secret_spans(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]


def generate_random_key(rng):
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(24, 40))
    )


def generate_long_word(rng):
    return rng.choice(["", "_", "/"]).join(
        rng.choices(SYLLABLES, k=rng.randrange(8, 12))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        ("opaque", "sign in with ", generate_random_key(rng), " please", True)
        for _ in range(400)
    ]
    rows += [
        ("opaque", "we read of ", generate_long_word(rng), " today", False)
        for _ in range(1200)
    ]
    rows += [(None, None, None, None, False), ("opaque", "", "unlabelled", "", None)]
    return train_secret_model(
        create_literal_df(spark, rows, FINDINGS_SCHEMA), sample_per_class=250
    )


def test_query_reports_rule_matches(spark, sample_dir, sample_documents):
    results = collect_records(secret_spans(spark, sample_dir))
    assert len(results) == len(sample_documents) and any(
        row["spans"] for row in results
    )
    for row in results:
        spans = find_rule_spans(sample_documents[row["doc_id"]]["text"], group=0)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"] == serialized_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == serialized_spans.count(kind)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'🌊 Token = "{"ab12" * 6}" passwd=short'
    create_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = collect_tuples(
        secret_spans(spark, str(tmp_path)), "n_assign", "spans", "base_sha256"
    )
    assert results == [
        (count, serialized_spans, hashlib.sha256(serialized_spans.encode()).hexdigest())
        for count, serialized_spans in enumerate(["", "assign:2:35,hex:11:35"])
    ]


def test_rule_matches_are_reported_with_and_without_model(spark, model):
    rng = random.Random(2)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "toKen",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "🌊",
        "abc",
    ]
    fragments += ["AKIA", "MADEUP00", "0123456789ab", "é"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    docs_df = create_documents_df(
        spark,
        [*enumerate(texts), *EDGE_CASE_ROWS, (-1, "far " * 300_000 + "f" * 100_000)],
    )
    for scan_model in (None, model):
        results = collect_records(with_secrets(docs_df, scan_model))
        assert len(results) == len(texts) + len(EDGE_CASE_ROWS) + 1
        for row in results:
            rule_spans = [
                span
                for span in get_secret_spans(row)
                if span[0] in ("assign", "access", "hex")
            ]
            assert rule_spans == find_rule_spans(row["text"] or "")
            assert scan_model or rule_spans == get_secret_spans(row)


def test_model_detects_unseen_keys_missed_by_rules(spark, model):
    rng = random.Random(3)
    rows = [(1, f"then use {generate_random_key(rng)} here") for _ in range(300)]
    rows += [(0, f"then use {generate_long_word(rng)} here") for _ in range(300)]
    flagged_df = with_secrets(create_documents_df(spark, rows), model).filter(
        "size(secrets) > 0"
    )
    labels = [label for (label,) in collect_tuples(flagged_df, "doc_id")]
    assert labels.count(1) >= 0.97 * 300 and labels.count(0) <= 3


def test_high_min_recall_lowers_threshold_when_classes_overlap(spark):
    rng = random.Random(4)
    rows = [("opaque", "", generate_random_key(rng), "", True) for _ in range(600)]
    rows += [
        ("opaque", "", generate_long_word(rng), "", rng.random() < 0.1)
        for _ in range(2000)
    ]
    high_recall_model = train_secret_model(
        create_literal_df(spark, rows, FINDINGS_SCHEMA), min_recall=0.95
    )
    assert high_recall_model.thresholds["opaque"] < 0.3
    probabilities = [
        high_recall_model.probability("", generate_long_word(rng), "")
        for _ in range(500)
    ]
    assert np.mean(probabilities) == pytest.approx(0.1, abs=0.05)
    assert (
        0.75
        + 0.25
        * np.mean(np.array(probabilities) >= high_recall_model.thresholds["opaque"])
        >= 0.9
    )


def test_gradients_agree_with_finite_differences(model):
    network = CharNetwork(*(weights.astype(float) for weights in model.network))
    batch = [encode("key ", "Zq81x", " é"), encode("", "tarimo", "")]
    labels = np.array([0.0, 1.0])

    def compute_loss():
        logits = np.array([network.logit(symbols) for symbols in batch])
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradients in zip(
        network, compute_gradients(network, batch, labels), strict=True
    ):
        max_grad_index = np.abs(gradients).argmax()
        baseline_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradients.flat[max_grad_index], rel=1e-3
        )


def test_redaction_merges_overlapping_spans(spark):
    text = f'🌊 token = "{"ab12" * 8}" and AKIA{"MADEUP00" * 2}.'
    scanned_df = with_secrets(
        create_documents_df(spark, [(1, text), (2, "clean"), (3, None)]), None
    )
    assert collect_tuples(
        scanned_df.select("doc_id", redact(F.col("text"), F.col("secrets"), "#"))
    ) == [
        (1, '🌊 token = "#" and #.'),
        (2, "clean"),
        (3, None),
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_training_returns_none_without_findings(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert train_secret_model(label_findings_by_rules(docs_df)) is None
    assert collect_tuples(with_secrets(docs_df, None), "secrets") == [([],)] * len(rows)
