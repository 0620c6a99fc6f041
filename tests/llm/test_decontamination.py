import random
import re
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from playtide.llm.decontamination import OverlapRule, find_benchmark_overlaps
from playtide.llm.queries import contaminated_documents
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.rows import collect_tuples

pytestmark = pytest.mark.usefixtures("without_python")
ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def run_overlap_detection(spark, docs, items):
    overlaps = find_benchmark_overlaps(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, ITEMS_SCHEMA),
    )
    return collect_tuples(overlaps.drop("text_hash"))


def brute_force_overlaps(docs, items):
    for (doc_id, text), (item_id, passage) in product(set(docs), set(items)):
        doc_words, item_words = tokenize_words(text), tokenize_words(passage)
        ngram_size = min(13, len(item_words))
        max_mismatches = OverlapRule().tolerance(ngram_size) if ngram_size >= 8 else -1
        matches = [
            (i, j, mismatches)
            for i, j in product(
                range(len(doc_words) - ngram_size + 1),
                range(len(item_words) - ngram_size + 1),
            )
            if (
                mismatches := sum(
                    doc_words[i + k] != item_words[j + k] for k in range(ngram_size)
                )
            )
            <= max_mismatches
        ]
        if matches:
            doc_starts, item_starts, mismatches = zip(*matches, strict=True)
            span = min(doc_starts), max(doc_starts) + ngram_size
            yield doc_id, item_id, *span, len(set(item_starts)), min(mismatches)


def test_query_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_documents
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    passages = {
        item["item_id"]: " ".join(tokenize_words(item["text"])) for item in items
    }
    texts = {
        doc_id: " ".join(tokenize_words(row["text"]))
        for doc_id, row in sample_documents.items()
    }
    expected = [
        (doc_id, item_id)
        for doc_id, item_id in product(texts, passages)
        if passages[item_id] in texts[doc_id]
    ]
    result = contaminated_documents(spark, sample_dir)
    assert sorted(collect_tuples(result, "doc_id", "item_id")) == expected
    assert expected


def test_random_overlaps_with_small_vocabulary_match_brute_force(spark, as_if_huge):
    rng = random.Random(1)
    docs = [
        *enumerate(
            generate_text(rng, rng.randrange(40), vocabulary=2) for _ in range(150)
        ),
        *EDGE_CASE_ROWS,
    ]
    items = [
        *enumerate(generate_text(rng, size, 2) for size in range(5, 20)),
        (None, docs[0][1]),
    ]
    items += [(99, None), (98, ""), items[-2]]
    docs += [docs[1], (None, items[10][1])]
    expected = sorted(brute_force_overlaps(docs, items), key=repr)
    assert (
        sorted(run_overlap_detection(spark, docs, items), key=repr) == expected
        and len(expected) > 100
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    words = [f"word{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            doc_id,
            "!! ".join(
                "x" if i in positions else word.upper() for i, word in enumerate(words)
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    assert sorted(run_overlap_detection(spark, docs, [(7, " ".join(words))])) == [
        (doc_id, 7, 0, 13, 1, 2) for doc_id in range(78)
    ]


def test_detects_overlap_at_end_of_long_text_and_in_cjk_text(spark):
    passage = generate_text(random.Random(2), 15)
    cjk_passage = "春の海ひねもすのたりのたりかな"
    docs = [(1, "filler " * 300_000 + passage), (2, f"彼は{cjk_passage}と書いた")]
    assert run_overlap_detection(spark, docs, [(1, passage), (2, cjk_passage)]) == [
        (1, 1, 300_000, 300_015, 3, 0),
        (2, 2, 2, 17, 3, 0),
    ]


def test_codegen_method_size_stays_below_jit_limit(spark, sample_dir):
    result = contaminated_documents(spark, sample_dir)
    result.collect()
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    code = debug.codegenString(result._jdf.queryExecution().executedPlan())
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_empty_input_returns_no_rows(spark):
    rows = [(1, generate_text(random.Random(3), 20))]
    assert (
        run_overlap_detection(spark, [], rows)
        == run_overlap_detection(spark, rows, [])
        == []
    )
