"""Full-history jobs stay within their per-row read and shuffle budgets."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playtide.jobs.ingest import load_history, run_ingest
from playtide.operators.samples import samples, partition_samples_by_day
from playtide.plans.catalog import get_named_queries
from playtide.scale.joins import (
    repartition_by_keys,
    find_hot_keys,
    split_by_hot_keys,
    count_rows_by_key,
)
from playtide.scale.limits import CHUNK_ROWS, TASK_ROWS
from playtide.schemas import SERIES_KEY
from playtide.session import session_setting
from tests.rows import (
    assert_same_rows,
    at,
    make_daily_series,
    make_poll,
    rule,
    make_snapshot,
    collect_tuples,
)

GAMES, DAYS = 400, 30


@pytest.fixture
def history(make_tables):
    rows = [
        row
        for game in range(1, GAMES + 1)
        for row in make_daily_series(
            game, range(600 + game, 600 + game + DAYS), universe_id=game
        )
    ]
    rows.sort(key=lambda row: row["ts"])
    snapshots = [
        {**row, "snapshot_id": snapshot_id} for snapshot_id, row in enumerate(rows, 1)
    ]
    return make_tables(snapshots=snapshots, rules=[rule("idle")])


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    """Return a context manager that counts rows shuffled and read, using a dedicated event log."""

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        sc = spark._jsc.sc()
        jvm = spark._jvm
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield (metrics := SimpleNamespace(rows=0, read=0))
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "block").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics.rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.read += task_metrics["Input Metrics"]["Records Read"]

    return capture_metrics


@pytest.fixture
def shuffles_per_row(spark, history, shuffled):
    def measure(query_name):
        with shuffled() as metrics:
            get_named_queries()[query_name](spark, history.data_dir).toArrow()
        return metrics.rows / (GAMES * DAYS)

    return measure


@pytest.fixture
def reads_per_row(spark, history, shuffled):
    def measure(query_name):
        with shuffled() as metrics:
            get_named_queries()[query_name](spark, history.data_dir).toArrow()
        return metrics.read / (GAMES * DAYS)

    return measure


def test_streaming_reports_share_input_scans(reads_per_row):
    # Two reads per row to replay it and two to store it, plus scans for hot series, runs and movers.
    assert reads_per_row("stream_movers_reports") < 7.5


def test_hot_key_scan_prunes_other_partitions(spark, tmp_path, shuffled):
    df = spark.range(200).selectExpr(
        "IF(id < 100, 7, id) AS place_id", "IF(id < 100, 'idle', 'pets') AS category"
    )
    df.write.partitionBy("category").parquet(path := str(tmp_path / "rows"))
    with session_setting(spark, CHUNK_ROWS.key, 16):
        _, hot_df = split_by_hot_keys(spark.read.parquet(path), SERIES_KEY)
    with shuffled() as metrics:
        assert hot_df.count() == 100
    assert metrics.read == 100


@pytest.mark.parametrize(("places", "hot_rows"), [(1, 0), (3, 4), (1500, 2998)])
def test_null_keys_are_not_hot_regardless_of_hot_key_count(spark, places, hot_rows):
    df = spark.range(2 * places).selectExpr(
        "nullif(id DIV 2, 0) AS place_id", "'' AS category"
    )
    with session_setting(spark, CHUNK_ROWS.key, 1):
        regular_df, hot_df = split_by_hot_keys(df, SERIES_KEY)
    assert collect_tuples(regular_df) == [(None, "")] * 2 and hot_df.count() == hot_rows


def test_precomputed_key_counts_determine_hot_keys_and_partition_count(spark):
    df = spark.range(1000).selectExpr("greatest(id, 899) AS key")
    key_counts = count_rows_by_key(df, ["key"])
    with session_setting(spark, CHUNK_ROWS.key, 100), session_setting(
        spark, TASK_ROWS.key, 4
    ):
        assert collect_tuples(find_hot_keys(key_counts, ["key"])) == [(899, 9)]
        assert (
            repartition_by_keys(df, ["key"], key_counts).rdd.getNumPartitions() == 250
        )
        assert repartition_by_keys(df.limit(0), ["key"], key_counts.limit(0)).isEmpty()


def test_streaming_reports_shuffle_by_series_once(shuffles_per_row):
    assert shuffles_per_row("stream_movers_reports") < 4


def test_repair_shuffles_once_to_fill_and_once_to_write(shuffles_per_row):
    assert shuffles_per_row("store_repair") < 2.5


def test_streaming_windows_do_not_shuffle_each_game_per_window(shuffles_per_row):
    assert shuffles_per_row("stream_category_windows") < 6


def test_streaming_alerts_shuffle_by_series_once(shuffles_per_row):
    assert shuffles_per_row("stream_surge_alerts") < 3


def test_alerts_count_series_in_one_scan(reads_per_row):
    assert reads_per_row("surge_alerts") == 2
    # Two reads per row to replay it and two to store it, plus scans for series and alerts.
    assert reads_per_row("stream_surge_alerts") < 6.5


def test_load_history_shuffles_once_and_writes_one_file_per_day(
    history, warehouse, shuffled
):
    with shuffled() as metrics:
        load_history(history.snapshots, warehouse)
    assert metrics.rows < 1.2 * GAMES * DAYS
    assert len(warehouse.store.read().inputFiles()) == DAYS


def test_load_history_scans_once_to_count_and_once_to_load(
    history, warehouse, shuffled
):
    with shuffled() as metrics:
        load_history(history.snapshots, warehouse)
    assert metrics.read == 2 * GAMES * DAYS


def test_long_series_with_few_rows_per_day_needs_no_extra_scan(
    spark, make_tables, shuffled
):
    df = make_tables(snapshots=make_daily_series(1, range(40))).snapshots
    with session_setting(spark, CHUNK_ROWS.key, 16), shuffled() as metrics:
        assert len(partition_samples_by_day(df).collect()) == 40
    assert metrics.read == 2 * 40


def test_hot_key_rows_are_deduplicated_before_shuffle(spark, make_tables, shuffled):
    df = make_tables(
        snapshots=[make_snapshot(1, "2026-03-01", n) for n in range(3000)]
    ).snapshots
    with session_setting(spark, CHUNK_ROWS.key, 16), shuffled() as metrics:
        assert collect_tuples(partition_samples_by_day(df), "player_count") == [(0,)]
    assert metrics.rows < 100 and metrics.read <= 3 * 3000


def test_partitioning_by_day_preserves_samples_with_null_keys_and_duplicates(
    make_tables, as_if_huge
):
    nullable_columns = ("snapshot_id", "category", "place_id", "ts", "name")
    null_rows = [
        {**make_snapshot(place, "2026-03-01", 5), column: None}
        for place, column in enumerate(nullable_columns)
    ]
    df = make_tables(snapshots=null_rows * 20).snapshots
    assert_same_rows(partition_samples_by_day(df), samples(df))
    assert partition_samples_by_day(make_tables().snapshots).isEmpty()


def test_load_history_writes_each_sample_once_when_days_span_tasks(
    awkward, warehouse, as_if_huge
):
    with session_setting(warehouse.spark, TASK_ROWS.key, 20):
        load_history(awkward.snapshots, warehouse)
    expected_df = samples(awkward.snapshots)
    assert_same_rows(warehouse.store.read().select(expected_df.columns), expected_df)


def test_forward_fill_adds_partitions_to_bound_partition_size(
    spark, history, shuffles_per_row
):
    assert shuffles_per_row("daily_series_filled") < 1.2
    with session_setting(spark, TASK_ROWS.key, 500):
        filled_df = get_named_queries()["daily_series_filled"](spark, history.data_dir)
    partition_sizes = filled_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 1000


def test_onboarding_shuffles_once_to_load_and_once_to_seed(shuffles_per_row):
    assert shuffles_per_row("category_onboarding") < 3


def test_ingest_selects_pending_runs_without_extra_shuffle(
    make_tables, warehouse, shuffled
):
    games = {str(game): [f"Game {game}", game] for game in range(1, 201)}
    polls = [make_poll(at(f"2026-05-{day}"), games) for day in range(10, 20)]
    tables = make_tables(polls=polls, rules=[rule("idle", ["game"])])
    no_broadcast = session_setting(
        warehouse.spark, "spark.sql.autoBroadcastJoinThreshold", -1
    )
    with no_broadcast, shuffled() as metrics:
        run_ingest(tables.feeds, tables.rules, warehouse)
    # Each candidate is shuffled for ranking, the universe join, the details join and the write.
    assert warehouse.store.read().count() == 2000 and metrics.rows < 4.5 * 2000
