import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playtide.llm.linking import SCATTERED_BLOCKS, find_spanning_edges
from playtide.llm.near_dedup import find_near_duplicates
from playtide.llm.odd_sketches import (
    Sketcher,
    as_matrix,
    hamming_distance,
    estimate_similarity,
)
from playtide.llm.queries import near_duplicate_groups
from playtide.llm.rare_shingles import rare_shingle_buckets
from playtide.scale.shared import ScratchTables
from playtide.session import create_literal_df, session_setting
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    id_sort_key,
    create_documents_df,
    mutate_text,
    generate_text,
    split_words,
)
from tests.rows import assert_same_rows, collect_tuples


def build_shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        " ".join(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {""}


def brute_force_near_dedup(rows, shingle_size, threshold_pct=80):
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    shingle_sets, roots = [
        build_shingles(text, shingle_size) for _, text in rows
    ], list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted([len(a), len(b)])
        if (
            roots[i] != roots[j]
            and min_size
            and 100 * min_size >= threshold_pct * max_size
        ):
            if 100 * (overlap := len(a & b)) >= threshold_pct * (
                min_size + max_size - overlap
            ):
                min_root, max_root = sorted([roots[i], roots[j]])
                roots = [min_root if root == max_root else root for root in roots]
    component_sizes = Counter(roots)
    return [
        {
            "doc_id": rows[i][0],
            "n_shingles": len(shingle_sets[i]),
            "component_id": rows[root][0],
            "group_size": component_sizes[root],
            "kept": i == root,
        }
        for i, root in enumerate(roots)
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_near_dedup(
        [(doc_id, row["text"]) for doc_id, row in sample_documents.items()], 2
    )
    result_df = near_duplicate_groups(spark, sample_dir)
    assert collect_tuples(result_df) == collect_tuples(expected, *result_df.columns)


def test_groups_clusters_chains_and_borderline_duplicates_across_small_blocks(
    spark, as_if_huge
):
    rng = random.Random(1)
    cluster_text = generate_text(rng, 100)
    borderline_text = generate_text(rng, 200)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [
        mutate_text(rng, cluster_text, rng.choice([0, 1, 1, 1, 3])) for _ in range(200)
    ]
    texts += [mutate_text(rng, borderline_text, rng.choice([2, 3])) for _ in range(80)]
    rows = [
        *enumerate(rng.sample(texts + chain, 293)),
        *EDGE_CASE_ROWS,
        (None, cluster_text.upper()),
    ]
    result_df = find_near_duplicates(create_documents_df(spark, rows), block_size=16)
    assert_same_rows(result_df.drop("text_hash"), brute_force_near_dedup(rows, 5))


def test_rebucketing_templated_pages_preserves_components(spark, monkeypatch):
    def spy_rare_shingle_buckets(members_df, *args):
        rebucketed_counts.append(members_df.count())
        return rare_shingle_buckets(members_df, *args)

    rng, rebucketed_counts = random.Random(4), []
    template = generate_text(rng, 104)
    footer = generate_text(rng, 70)
    texts = [
        f"{template} {generate_text(rng, rng.randrange(8, 24))}" for _ in range(150)
    ]
    texts += [f"{generate_text(rng, 35)} {footer}" for _ in range(350)]
    texts += [mutate_text(rng, text, rng.choice([1, 2, 3])) for text in texts[::5]]
    rows = [*enumerate(rng.sample(texts, len(texts))), *EDGE_CASE_ROWS]
    monkeypatch.setattr(
        "playtide.llm.near_dedup.rare_shingle_buckets", spy_rare_shingle_buckets
    )
    with session_setting(spark, SCATTERED_BLOCKS.key, 2):
        result_df = find_near_duplicates(
            create_documents_df(spark, rows), block_size=16
        )
    assert_same_rows(result_df.drop("text_hash"), brute_force_near_dedup(rows, 5))
    assert sum(rebucketed_counts) > 500


def test_rare_shingle_buckets_cover_similar_pairs_and_skip_template_only_overlap(
    spark, as_if_huge
):
    rng = random.Random(5)
    template = generate_text(rng, 80, vocabulary=10**9)
    texts = [
        generate_text(rng, rng.randrange(1, 25), vocabulary=14) for _ in range(300)
    ]
    pages = [
        f"{template} {generate_text(rng, 11, vocabulary=10**9)}" for _ in range(200)
    ]
    shingle_sets = [build_shingles(text, 1) for text in texts + pages]
    rows = [
        (node, len(shingle_sets[node]), text) for node, text in enumerate(texts + pages)
    ]
    members_df = create_literal_df(
        spark, rows, "node BIGINT, n_shingles BIGINT, text STRING"
    )
    buckets = defaultdict(set)
    with ScratchTables(spark) as scratch:
        for node, group in collect_tuples(
            rare_shingle_buckets(members_df, Sketcher(1, 0.8, 1e-6), scratch)
        ):
            buckets[node].add(group)
    threshold_margins = {
        (i, j): 5 * len(a & b) - 4 * len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets[: len(texts)]), 2)
    }
    assert max(buckets) < len(texts) and 0 in threshold_margins.values()
    assert all(
        buckets[i] & buckets[j]
        for (i, j), margin in threshold_margins.items()
        if margin >= 0
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    prefix = generate_text(rng, 100_000)
    suffix = generate_text(rng, 50_000)
    texts = [
        "a b c d e f",
        "a b c d e",
        "a b c d e x",
        "p q r s",
        "p q r s t",
        "É",
        "é",
        "Z",
        "z",
    ]
    rows = [
        *enumerate(
            [
                *texts,
                prefix,
                f"{prefix} {suffix}",
                f"{prefix} {mutate_text(rng, suffix, 500)}",
            ]
        )
    ]
    result_df = find_near_duplicates(create_documents_df(spark, rows), shingle_words=2)
    components = [
        component
        for _, component in sorted(collect_tuples(result_df, "doc_id", "component_id"))
    ]
    assert components == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9, 10, 10]


@pytest.mark.parametrize("changes", [10, 50, 111])
def test_odd_sketches_estimate_high_similarity_accurately(changes):
    rng = random.Random(3)
    sketcher = Sketcher(1, 0.8, 1e-6)
    texts = [generate_text(rng, 1000, vocabulary=10**9) for _ in range(200)]
    original_sigs, mutated_sigs = (
        sketcher.sign(pa.array(batch))
        for batch in (texts, [mutate_text(rng, text, changes) for text in texts])
    )
    distances = hamming_distance(
        as_matrix(original_sigs.field("sketch")),
        as_matrix(mutated_sigs.field("sketch")),
    )
    errors = estimate_similarity(distances) - (1000 - changes) / (1000 + changes)
    assert (
        abs(errors.mean()) < 0.007
        and errors.std() < 0.035
        and distances.max() <= sketcher.cutoff
    )
    band_pairs = zip(
        original_sigs.field("bands").to_pylist(),
        mutated_sigs.field("bands").to_pylist(),
        strict=True,
    )
    assert all(set(left) & set(right) for left, right in band_pairs)


def test_links_large_cluster_with_about_one_comparison_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(row, candidates):
        comparisons.add(len(candidates))
        return np.asarray(candidates)

    members_df = spark.range(20_000).selectExpr(
        "0L AS `group`", "id AS node", "100L AS blocks"
    )
    with ScratchTables(spark) as scratch:
        edges_df = find_spanning_edges(members_df, lambda tile: match_all, scratch)
        assert edges_df.selectExpr(
            "count(DISTINCT a)", "count(DISTINCT b)"
        ).first() == (19_999, 1)
    assert comparisons.value < 25_000


def test_tile_size_is_bounded_for_large_cluster_with_outlier(spark):
    def make_matcher_excluding_outlier(tile):
        assert len(tile) < 200
        nodes = tile["node"].to_numpy()
        return lambda row, candidates: candidates[
            (nodes[candidates] != 7) & (nodes[row] != 7)
        ]

    members_df = spark.range(20_000).selectExpr(
        "0L AS `group`", "id AS node", "300L AS blocks"
    )
    with ScratchTables(spark) as scratch:
        edges_df = find_spanning_edges(
            members_df, make_matcher_excluding_outlier, scratch
        )
        assert edges_df.selectExpr(
            "count(DISTINCT a)", "count(DISTINCT b)"
        ).first() == (19_998, 1)


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
