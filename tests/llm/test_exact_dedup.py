import hashlib
import random
from collections import defaultdict

import pytest

from playtide.llm.exact_dedup import find_exact_duplicates
from playtide.llm.queries import exact_duplicate_groups
from playtide.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    id_sort_key,
    create_documents_df,
    run_sql,
    split_words,
)
from tests.rows import assert_same_rows

pytestmark = pytest.mark.usefixtures("without_python")


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": ids[0],
            "group_size": len(ids),
            "kept": rank == 0,
            "text_sha256": hashlib.sha256(normalized_text.encode()).hexdigest(),
        }
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(EXACT_DUPLICATE_GROUPS, sample_dir)
    assert_same_rows(exact_duplicate_groups(spark, sample_dir), expected)


def test_groups_stay_distinct_with_hash_collisions_and_skew(spark, as_if_huge):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab ", k=rng.randrange(14))) for _ in range(600)]
    rows = [*enumerate(texts + ["abab baba abba"] * 300), *EDGE_CASE_ROWS]
    result = find_exact_duplicates(
        create_documents_df(spark, rows), block_bytes=4, buckets=7
    )
    assert_same_rows(result.drop("text_hash"), brute_force_exact_dedup(rows))


def test_long_texts_differing_by_one_character_are_not_duplicates(spark):
    long_text = "wave " * 200_000
    rows = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text + " a"),
        (4, "b" + long_text),
        (5, long_text + "a "),
    ]
    result = find_exact_duplicates(
        create_documents_df(spark, rows), block_bytes=1 << 17
    )
    assert_same_rows(result.drop("text_hash"), brute_force_exact_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
