import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playtide.llm.queries import (
    COUNTING_MODEL,
    document_token_counts,
    get_tokenizer_path,
)
from playtide.llm.token_counts import (
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
    with_prefix_tokens,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.rows import collect_records, collect_tuples


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(COUNTING_MODEL))


def compute_prefix_token_counts(spark, rows):
    return with_prefix_tokens(
        create_documents_df(spark, rows), get_tokenizer_path(COUNTING_MODEL)
    )


def test_query_token_counts_match_sentencepiece(
    spark, sample_dir, sample_documents, library
):
    expected = [
        (
            doc_id,
            len(row["text"].encode()),
            num_tokens := len(library.encode(row["text"])),
            num_tokens > 4096,
        )
        for doc_id, row in sample_documents.items()
    ]
    result_df = document_token_counts(spark, sample_dir)
    assert (
        sorted(collect_tuples(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit"))
        == expected
    )


def test_prefix_counts_match_encoding_each_prefix_separately(spark, library):
    rng = random.Random(1)
    vocab_pieces = [
        library.id_to_piece(i).replace("▁", " ")
        for i in range(library.get_piece_size())
    ]
    edge_cases = [
        " ",
        "  ",
        " " * 15,
        "\n",
        "▁",
        "<s>",
        "</s>",
        "=",
        "====",
        "aa",
        "🌊",
        "ก",
        "12",
    ]
    texts = [
        "".join(
            rng.choice(vocab_pieces if rng.random() < vocab_fraction else edge_cases)
            for _ in range(12)
        )
        for vocab_fraction in (1, 0.5, 0)
        for _ in range(400)
    ]
    results = collect_records(
        compute_prefix_token_counts(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    assert len(results) == len(texts) + len(EDGE_CASE_ROWS)
    for row in results:
        prefixes = [
            (row["text"] or "")[:end] for end in range(len(row["text"] or "") + 1)
        ]
        assert row["prefix_tokens"] == [
            len(library.encode(prefix)) for prefix in prefixes
        ]


def test_counts_tokens_in_long_texts_with_and_without_word_breaks(spark, library):
    texts = ["tide " * 300_000, "a" * 200_001, " " * 100_003, "international" * 10_000]
    total_tokens_col = total_tokens(F.col("prefix_tokens"))
    result_df = compute_prefix_token_counts(spark, [*enumerate(texts)]).select(
        "doc_id", total_tokens_col
    )
    assert collect_tuples(result_df) == [
        (i, len(library.encode(text))) for i, text in enumerate(texts)
    ]


def test_truncation_and_prefix_lookup_use_precomputed_counts(spark, library):
    text = "Internationalization  of tokenizers, 海辺 🌊!"
    prefix_counts = F.col("prefix_tokens")
    budget = F.col("doc_id").cast("int")
    result_df = compute_prefix_token_counts(
        spark, [(budget, text) for budget in range(50)]
    ).select(
        budget,
        truncate_to_budget(F.col("text"), prefix_counts, budget),
        tokens_in_prefix(prefix_counts, budget),
    )
    for limit, truncated_text, num_tokens in result_df.collect():
        prefixes = (text[:end] for end in range(len(text) + 1))
        assert truncated_text == max(
            prefix for prefix in prefixes if len(library.encode(prefix)) <= limit
        )
        assert num_tokens == len(library.encode(text[:limit]))


def test_handles_empty_input(spark):
    assert compute_prefix_token_counts(spark, []).collect() == []
