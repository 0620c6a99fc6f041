"""Tests that skew-resistant operators match their standard equivalents and keep tasks small."""

import random
import subprocess
import sys
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from playtide.models import neighbours
from playtide.operators import trends
from playtide.scale.chunks import (
    CHUNK_COLUMN,
    ChunkedWindow,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
)
from playtide.scale.components import connected_components
from playtide.scale.joins import broadcast_if_small, join_lookup
from playtide.scale.limits import BROADCAST_BYTES
from playtide.scale.ranking import compute_exact_median, with_rank
from playtide.scale.shared import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    ensure_checkpoint_root,
)
from playtide.schemas import SERIES_KEY
from playtide.session import create_literal_df, session_setting
from tests.rows import assert_same_rows, at, collect_tuples


def series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy("ts")


@pytest.fixture
def bursty(spark):
    """Return one long series with bursts of 1 to 40 rows per minute, plus two short series."""
    rng = random.Random(3)
    rows = [
        (
            place_id,
            "idle",
            at("2026-01-05") + timedelta(minutes=7 * step, seconds=second),
        )
        for place_id, steps in ((1, 120), (2, 1), (3, 2))
        for step in range(steps)
        for second in range(rng.choice([1, 1, 1, 2, 7, 15, 40]) if place_id == 1 else 2)
    ]
    schema = "place_id BIGINT, category STRING, ts TIMESTAMP, n BIGINT"
    return create_literal_df(
        spark, [(*row, rng.choice([1, 1, 1, 1, 9])) for row in rows], schema
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("depth", [1, 7, 30])
def test_chunked_lookback_matches_unchunked_window(as_if_huge, bursty, depth):
    def with_trailing_values(df, window):
        return df.withColumn(
            "trail", F.collect_list("n").over(window.rowsBetween(-depth, 0))
        )

    chunked_df = ChunkedWindow(bursty).look_back(depth, with_trailing_values)
    assert_same_rows(chunked_df, with_trailing_values(bursty, series_window()))


def test_with_next_matches_lead_across_chunks(as_if_huge, bursty):
    expected_df = bursty.withColumn("next_ts", F.lead("ts").over(series_window()))
    assert_same_rows(ChunkedWindow(bursty).with_next({"next_ts": "ts"}), expected_df)


def test_chunk_size_is_bounded_for_long_series(as_if_huge, bursty):
    def with_chunk_size(df, _):
        return df.withColumn(
            "size", F.count("*").over(Window.partitionBy(*SERIES_KEY, CHUNK_COLUMN))
        )

    sizes_df = ChunkedWindow(bursty).look_back(1, with_chunk_size)
    assert sizes_df.count() == bursty.count() > 1000
    assert sizes_df.agg(F.max("size")).first()[0] <= 16 + 3 * 40


@pytest.mark.parametrize("newest_first", [False, True])
def test_running_aggregates_carry_across_chunks(as_if_huge, bursty, newest_first):
    aggregates = {
        "sum": sum_aggregate("n"),
        "last": max_aggregate("ts"),
        "first": min_aggregate("ts"),
    }
    frame = (
        (1, Window.unboundedFollowing)
        if newest_first
        else (Window.unboundedPreceding, -1)
    )
    window = series_window().rowsBetween(*frame)
    expected_df = bursty.withColumns(
        {
            "sum": F.zeroifnull(F.sum("n").over(window)),
            "last": F.max("ts").over(window),
            "first": F.min("ts").over(window),
        }
    )
    actual_df = ChunkedWindow(bursty).fold_earlier(
        aggregates, newest_first=newest_first
    )
    assert_same_rows(actual_df, expected_df)


def test_consecutive_row_groups_can_span_many_chunks(as_if_huge, bursty):
    flagged_df = bursty.withColumn("late", F.col("ts") >= at("2026-01-05 07:00"))
    segments_df = ChunkedWindow(flagged_df).stretches(
        "late",
        lambda previous, current: previous == current,
        {"count": sum_aggregate(F.lit(1))},
    )
    expected_df = flagged_df.groupBy(
        *SERIES_KEY, F.expr("IF(late, 2L, 1L)").alias("stretch")
    ).count()
    assert_same_rows(segments_df, expected_df)


@pytest.mark.parametrize("groups", [[], ["place_id"]])
def test_ranks_equal_row_numbers_even_when_most_values_tie(as_if_huge, bursty, groups):
    order = [F.desc("n"), "ts", "place_id"]
    ranked_df = with_rank(bursty, groups, order)
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    assert_same_rows(
        ranked_df.select(*bursty.columns, "rank"),
        bursty.withColumn("rank", row_number.cast("long")),
    )
    assert get_max_partition_rows(ranked_df) < 0.7 * bursty.count()


def test_exact_median_of_odd_even_and_tied_groups(spark, as_if_huge):
    groups = {
        "odd": [3, 1, 2],
        "even": [1, 2, 4, 9],
        "tied": [1, 1, 1, 5],
        "split": [1, 1, 5, 5],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    medians_df = compute_exact_median(
        create_literal_df(spark, rows, "g STRING, x DOUBLE"), ["g"], "x", "median"
    )
    assert dict(collect_tuples(medians_df)) == {
        "odd": 2,
        "even": 3,
        "tied": 1,
        "split": 3,
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, as_if_huge, bursty, how
):
    tags = [(1, "a"), (1, "b"), (2, None), (9, "c")]
    lookup_df = create_literal_df(spark, tags, "place_id INT, tag STRING")
    joined_df = join_lookup(bursty, lookup_df, ["place_id"], how)
    assert_same_rows(joined_df, bursty.join(lookup_df, "place_id", how))
    assert get_max_partition_rows(joined_df) < 0.4 * joined_df.count()


def test_string_length_counts_towards_broadcast_limit(spark):
    def has_broadcast_hint(length):
        df = broadcast_if_small(
            create_literal_df(spark, [("x" * length,)], "text STRING")
        )
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    with session_setting(spark, BROADCAST_BYTES.key, 1000):
        assert has_broadcast_hint(900)
        assert not has_broadcast_hint(1100)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(300, 400))]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    roots_df = connected_components(
        create_literal_df(spark, edges, "a BIGINT, b BIGINT")
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )
    assert sorted(collect_tuples(roots_df)) == sorted(
        (expected | {501: 500, 502: 500}).items()
    )


def test_query_planning_stays_fast_across_iterations_on_long_chain(spark):
    roots_df = connected_components(
        spark.range(40_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_tuples(roots_df.groupBy("root").count()) == [(0, 40_000)]


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        [
            trends._find_optimal_changepoints,
            trends._solve_linear_recurrence,
            neighbours._find_nearest_neighbours,
        ]
    )
    script = "import pickle, sys; sys.modules['playtide'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
