import random

import pytest

from playtide.llm.queries import repeated_passage_removal
from playtide.llm.sql import REPEATED_PASSAGE_REMOVAL
from playtide.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    id_sort_key,
    create_documents_df,
    generate_text,
    run_sql,
    split_words,
)
from tests.rows import assert_same_rows, collect_records


def brute_force_substring_dedup(rows, window_size):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_sort_key(row[0])):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen_windows:
                removed_indices.update(range(start, start + window_size))
            seen_windows.add(window)
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_indices),
            "text": " ".join(
                word for index, word in enumerate(words) if index not in removed_indices
            ),
        }
    return [results[row] for row in rows]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(REPEATED_PASSAGE_REMOVAL, sample_dir)
    assert_same_rows(repeated_passage_removal(spark, sample_dir), expected)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 5000), (7, 4), (20, 2)])
def test_matches_brute_force_with_small_subtrees_and_frequent_passage(
    spark, as_if_huge, width, vocabulary
):
    rng = random.Random(width)
    shared_passage = generate_text(rng, 30)
    texts = [generate_text(rng, rng.randrange(80), vocabulary) for _ in range(400)]
    texts[::3] = [f"{text}\n{shared_passage}" for text in texts[::3]]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (0, texts[0]), (None, shared_passage)]
    result_df = remove_repeated_spans(
        create_documents_df(spark, rng.sample(rows, len(rows))), width, group_size=50
    )
    assert_same_rows(result_df.drop("spans"), brute_force_substring_dedup(rows, width))


def test_removes_repeated_spans_within_long_texts(spark):
    long_text = generate_text(random.Random(1), 150_000)
    rows = [
        (1, "la " * 200_000),
        (2, f"{long_text} and {long_text}"),
        (3, "x" * 1_000_000),
    ]
    assert_same_rows(
        remove_repeated_spans(create_documents_df(spark, rows)).drop("spans"),
        brute_force_substring_dedup(rows, 20),
    )


def test_spans_are_maximal_and_require_full_window_match(spark):
    rows = [(1, "a b c d e f"), (2, "x a b c d y d e f A b c"), (3, "a b z e f")]
    (result,) = collect_records(
        find_repeated_spans(create_documents_df(spark, rows), min_words=3)
    )
    assert result["doc_id"] == 2
    assert result["spans"] == [{"start": 1, "end": 5}, {"start": 6, "end": 9}]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
