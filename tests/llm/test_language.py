"""Language identification tests using two synthetic languages built from syllables."""

import random
import zlib

import numpy as np
import pytest

from playtide.llm.language import (
    predict_language,
    subword_buckets,
    train_language_model,
)
from playtide.llm.queries import predicted_languages
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, mutate_text
from tests.rows import collect_records, collect_tuples, write_rows

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
SYLLABLES = {"aa": "ka lo mi ta re nu".split(), "bb": "sch ung ter ei ta re".split()}


def generate_sentence(rng, lang, num_words=30):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def generate_corpus(rng, wrong_share=0.0):
    flipped_labels = {"aa": "bb", "bb": "aa"}
    return [
        (
            doc_id,
            generate_sentence(rng, lang),
            flipped_labels[lang] if rng.random() < wrong_share else lang,
        )
        for doc_id, lang in enumerate(["aa", "aa", "bb"] * 500)
    ]


def collect_predictions(spark, model, rows):
    docs_df = create_documents_df(spark, rows)
    predictions_df = docs_df.select(
        "doc_id", predict_language(docs_df["text"], model).alias("guess")
    )
    return collect_records(predictions_df.select("doc_id", "guess.*"))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(*row, lang) for row in EDGE_CASE_ROWS for lang in (None, "aa")]
    rows = generate_corpus(random.Random(1)) + edge_case_rows
    return train_language_model(
        create_documents_df(spark, rows, LABELLED_SCHEMA), sample_size=300
    )


@pytest.mark.parametrize("indent", range(8))
def test_long_text_subwords_match_per_word_subwords(indent):
    def get_sorted_buckets(*texts):
        return sorted(
            np.concatenate([chunk for text in texts for chunk in subword_buckets(text)])
        )

    text = " " * indent + generate_sentence(random.Random(5), "bb", 1500).title()
    for end in (*range(4093, 4099), len(text)):
        assert get_sorted_buckets(text[:end]) == get_sorted_buckets(*text[:end].split())


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_documents):
    predictions = collect_records(predicted_languages(spark, sample_dir))
    assert len(predictions) == len(sample_documents) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    is_correct = [
        row["lang_pred"] == sample_documents[row["doc_id"]]["lang"] for row in held_out
    ]
    assert (
        np.mean(is_correct) >= 0.99
        and np.mean([row["rejected"] for row in predictions]) <= 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang if zlib.crc32(b"%d" % doc_id) % 5 else "hidden",
        }
        for doc_id, text, lang in generate_corpus(random.Random(2))
    ]
    write_rows(tmp_path / "documents.parquet", rows, LABELLED_SCHEMA)
    assert {
        *collect_tuples(predicted_languages(spark, str(tmp_path)), "lang_pred")
    } == {("aa",), ("bb",)}


def test_rejects_non_alphabetic_and_unknown_language_texts(spark, model):
    rng = random.Random(3)
    mixed_language_text = generate_sentence(rng, "aa", 5_000) + generate_sentence(
        rng, "bb", 100_000
    )
    texts = [None, "", "12 + 3 🌊", "совсем другой язык"]
    texts += [generate_sentence(rng, "aa", 5).upper(), mixed_language_text]
    predictions = sorted(
        collect_predictions(spark, model, [*enumerate(texts)]),
        key=lambda row: row["doc_id"],
    )
    assert [row["rejected"] for row in predictions] == [True] * 4 + [False] * 2
    assert [(row["lang"], row["score"]) for row in predictions[:3]] == [("und", 0)] * 3
    assert predictions[3]["lang"] in SYLLABLES and [
        row["lang"] for row in predictions[4:]
    ] == ["aa", "bb"]
    assert len(collect_predictions(spark, model, EDGE_CASE_ROWS)) == len(EDGE_CASE_ROWS)


def test_scores_are_calibrated_under_label_noise(spark):
    rng = random.Random(4)
    noisy_model = train_language_model(
        create_documents_df(
            spark, generate_corpus(rng, wrong_share=0.2), LABELLED_SCHEMA
        )
    )
    predictions = collect_predictions(
        spark, noisy_model, [row[:2] for row in generate_corpus(rng)]
    )
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        0.8, abs=0.07
    )


@pytest.mark.parametrize(
    "role", ["pmod(xxhash64(text), 10) = 0", "pmod(xxhash64(text), 10) > 0"]
)
def test_training_is_robust_to_mislabelled_duplicates(spark, role):
    rng = random.Random(6)
    candidates_df = create_documents_df(
        spark, [(doc_id, generate_sentence(rng, "aa")) for doc_id in range(100)]
    )
    duplicate_text = candidates_df.filter(role).orderBy("doc_id").first().text
    rows = generate_corpus(rng) + [
        (doc_id, duplicate_text, "bb") for doc_id in range(2000, 2750)
    ]
    noisy_model = train_language_model(
        create_documents_df(spark, rows, LABELLED_SCHEMA)
    )
    clean_rows = generate_corpus(rng)
    predictions = collect_predictions(
        spark, noisy_model, [row[:2] for row in clean_rows]
    )
    assert sum(row["rejected"] for row in predictions) == 0
    assert {row["doc_id"]: row["lang"] for row in predictions} == {
        doc_id: lang for doc_id, _, lang in clean_rows
    }
    assert min(row["score"] for row in predictions) > 0.9


def test_training_is_robust_to_mislabelled_near_duplicates(spark):
    rng = random.Random(7)
    base_text = generate_sentence(rng, "aa", 150)
    rows = generate_corpus(rng) + [
        (doc_id, mutate_text(rng, base_text, 1), "bb") for doc_id in range(2000, 2750)
    ]
    noisy_model = train_language_model(
        create_documents_df(spark, rows, LABELLED_SCHEMA)
    )
    clean_rows = generate_corpus(rng)
    predictions = collect_predictions(
        spark, noisy_model, [row[:2] for row in clean_rows]
    )
    assert sum(row["rejected"] for row in predictions) == 0
    assert {row["doc_id"]: row["lang"] for row in predictions} == {
        doc_id: lang for doc_id, _, lang in clean_rows
    }
    assert min(row["score"] for row in predictions) > 0.9


def test_model_without_labels_rejects_only_non_alphabetic_texts(spark):
    model = train_language_model(create_documents_df(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        collect_predictions(spark, model, [(1, "words"), (2, "123")])
    ) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
    assert collect_predictions(spark, model, []) == []
