"""Tests that streams match batch results despite out-of-order data, redelivery, crashes and restarts."""

import random
import re
import shutil
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtide import schemas
from playtide.plans.sql import load_sql
from playtide.plans.streams import stream_movers_reports
from playtide.sources.outbox import Outbox
from playtide.sources.upserts import UpsertTable
from playtide.streaming import snapshots
from playtide.streaming.ingest import stream_ingest
from playtide.streaming.landing import Landing, replay
from tests.brute_force import build_expected_daily_message, group_by_series
from tests.rows import (
    assert_same_rows,
    at,
    make_daily_series,
    collect_records,
    rule,
    run_sql,
    make_snapshot,
    collect_tuples,
    write_rows,
)


@pytest.fixture
def deliver(tmp_path, warehouse):
    """Write rows to a new landing file, then run a streaming job over all available input."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_and_run(job, rows, schema=schemas.GAME_SNAPSHOTS_SCHEMA):
        write_rows(landing_dir / f"{next(file_ids)}.parquet", rows, schema)
        job(
            Landing(str(landing_dir), max_files_per_batch=1), warehouse=warehouse
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def deliver_roughly(deliver, monkeypatch):
    """Deliver rows in random order with duplicates, and crash once after a batch is written."""

    def crash_after(write):
        def write_then_crash(*args):
            write(*args)
            raise OSError("made-up crash before the batch is committed")

        return write_then_crash

    def run(job, rows, schema=schemas.GAME_SNAPSHOTS_SCHEMA):
        rows = random.Random(2).sample(rows, len(rows))
        third = len(rows) // 3
        deliver(job, rows[:third], schema)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            for sink_cls in (UpsertTable, Outbox):
                patch.setattr(sink_cls, "upsert", crash_after(sink_cls.upsert))
            deliver(job, rows[third // 2 : 2 * third], schema)
        deliver(job, rows[2 * third :] + rows[-3:], schema)

    return run


def assert_one_message_per_run(outbox_df, data_dir):
    series = group_by_series(run_sql("FROM game_snapshots", data_dir))
    rules = {
        row["category"]: row
        for row in collect_records(run_sql("FROM category_rules", data_dir))
    }
    runs = {
        (key[0], row["ts"])
        for key, rows in series.items()
        if key[0] in rules
        for row in rows
    }
    assert sorted(collect_tuples(outbox_df, "category", "as_of", "text")) == sorted(
        (category, as_of, build_expected_daily_message(series, rules[category], as_of))
        for category, as_of in runs
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (snapshots.stream_game_metrics, "metrics", "dashboard_game_metrics"),
        (snapshots.stream_latest_snapshots, "latest", "latest_snapshots"),
        (snapshots.stream_surge_alerts, "alerts", "surge_alerts"),
        (snapshots.stream_category_windows, "windows", "category_windows"),
        (snapshots.stream_presence_sessions, "sessions", "presence_sessions"),
    ],
)
def test_streaming_tables_converge_to_batch_result(
    awkward, warehouse, deliver_roughly, job, table, sql
):
    deliver_roughly(job, collect_records(awkward.snapshots))
    expected = run_sql(load_sql(sql), awkward.data_dir)
    assert_same_rows(
        getattr(warehouse, table).read().select(*expected.column_names), expected
    )


def test_movers_stream_writes_one_message_per_run(awkward, warehouse, deliver_roughly):
    job = partial(snapshots.stream_movers_reports, rules=awkward.rules)
    deliver_roughly(job, collect_records(awkward.snapshots))
    assert_one_message_per_run(warehouse.outbox.read(), awkward.data_dir)


def test_rows_with_null_snapshot_id_or_place_id_still_create_runs(
    make_tables, warehouse, deliver
):
    job = partial(
        snapshots.stream_movers_reports, rules=make_tables(rules=[rule("idle")]).rules
    )
    deliver(job, [{**make_snapshot(1, "2026-03-01 12:00", 1000), "snapshot_id": None}])
    duplicate_rows = [make_snapshot(1, "2026-03-02 12:00", 2000)] * 2
    rows_without_rule = [
        make_snapshot(1, "2026-03-02 14:00", 9000, category=name)
        for name in ("pets", None)
    ]
    deliver(
        job,
        [
            *duplicate_rows,
            {**make_snapshot(1, "2026-03-02 13:00", 9000), "place_id": None},
            *rows_without_rule,
        ],
    )
    messages = collect_tuples(warehouse.outbox.read(), "as_of", "text")
    assert sorted((as_of, "+100.0%" in text) for as_of, text in messages) == [
        (at("2026-03-01 12:00"), False),
        (at("2026-03-02 12:00"), True),
        (at("2026-03-02 13:00"), True),
    ]


@pytest.mark.parametrize(("arrival", "batches"), [("nullif(id, 5)", 3), ("7", 1)])
def test_replay_delivers_every_row_once_in_order(spark, warehouse, arrival, batches):
    source_df = spark.range(90).selectExpr("id", f"bigint({arrival}) AS arrival")
    received = []

    def start_query(landing):
        stream_df = landing.read(spark, "id BIGINT, arrival BIGINT")
        return landing.start(
            stream_df,
            lambda batch_df, _: received.append(collect_tuples(batch_df)),
            warehouse,
            "t",
        )

    replay(
        source_df, source_df["arrival"], Landing(warehouse.path("landing")), start_query
    )
    assert len(received) == batches
    assert [row_id for batch in received for row_id, _ in sorted(batch)] == list(
        range(90)
    )
    assert not list(Path(warehouse.root).glob("landing.*"))


def test_sample_history_replay_writes_one_message_per_run(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_one_message_per_run(stream_movers_reports(spark, data_dir), data_dir)


def test_ingest_stores_each_poll_once(awkward, warehouse, deliver_roughly):
    job = partial(stream_ingest, tables=awkward)
    deliver_roughly(job, collect_records(awkward.polls), schemas.CATALOG_POLLS_SCHEMA)
    for actual_df, sql in [
        (warehouse.store.samples(), "ingest_snapshots"),
        (warehouse.run_log.read(), "ingest_run_stats"),
    ]:
        assert_same_rows(actual_df, run_sql(load_sql(sql), awkward.data_dir))


def test_alert_is_emitted_immediately_then_updated_and_retracted(warehouse, deliver):
    def deliver_and_read_growth(*rows):
        deliver(snapshots.stream_surge_alerts, rows)
        return collect_tuples(warehouse.alerts.read(), "growth")

    surge_rows = make_snapshot(1, "2026-03-01 12:00", 1000), make_snapshot(
        1, "2026-03-02 12:00", 2000
    )
    assert deliver_and_read_growth(*surge_rows) == [(100.0,)]
    assert deliver_and_read_growth() == [(100.0,)]
    assert deliver_and_read_growth(make_snapshot(1, "2026-03-01 06:00", 1250)) == [
        (60.0,)
    ]
    assert deliver_and_read_growth(make_snapshot(1, "2026-03-01 00:00", 1900)) == []


def test_null_keys_and_duplicate_rows_emit_no_extra_alerts(
    warehouse, deliver, as_if_huge
):
    def make_rows_with_nulls(ts, players):
        nullable_columns = enumerate(("snapshot_id", "name", "category", "place_id"))
        return [
            {**make_snapshot(place_id, ts, players), column: None}
            for place_id, column in nullable_columns
        ] * 10

    deliver(
        snapshots.stream_surge_alerts, make_rows_with_nulls("2026-03-01 12:00", 1000)
    )
    deliver(
        snapshots.stream_surge_alerts, make_rows_with_nulls("2026-03-02 12:00", 2000)
    )
    alerts = collect_tuples(warehouse.alerts.read(), "place_id", "name", "growth")
    assert alerts == [(0, "Game 0", 100.0), (1, None, 100.0)]

    files_before = set(Path(warehouse.path("alerts")).rglob("*.parquet"))
    deliver(
        snapshots.stream_surge_alerts, make_rows_with_nulls("2026-03-02 13:00", 3000)
    )
    assert set(Path(warehouse.path("alerts")).rglob("*.parquet")) == files_before


def test_late_row_merges_two_sessions(warehouse, deliver):
    def deliver_and_read_sessions(*timestamps):
        deliver(
            snapshots.stream_presence_sessions,
            [make_snapshot(1, ts, 5) for ts in timestamps],
        )
        return collect_tuples(
            warehouse.sessions.read(), "first_ts", "last_ts", "samples"
        )

    first, last = at("2026-03-01"), at("2026-03-05")
    assert deliver_and_read_sessions(first, last) == [
        (first, first, 1),
        (last, last, 1),
    ]
    assert len(deliver_and_read_sessions("2026-03-03 00:00:00.000001")) == 2
    assert deliver_and_read_sessions("2026-03-03", first) == [(first, last, 4)]


def test_session_state_stores_only_deduplicated_ids_and_keys(warehouse, deliver):
    rows = make_daily_series(1, [5, 6, 7])
    for batch in (rows[:2], rows[1:]):
        deliver(snapshots.stream_presence_sessions, batch)
    arrivals_df = warehouse.spark.read.parquet(
        warehouse.path("streams/sessions/arrivals")
    )
    assert set(arrivals_df.columns) == {"snapshot_id", *schemas.SAMPLE_KEY, "day"}
    assert arrivals_df.count() == 3


def test_sessions_recover_from_checkpoint_loss(warehouse, deliver):
    deliver(snapshots.stream_presence_sessions, [make_snapshot(1, "2026-03-01", 5)])
    shutil.rmtree(warehouse.path("streams/sessions/progress"))
    deliver(
        lambda landing, warehouse: snapshots.stream_presence_sessions(
            Landing(landing.path), warehouse
        ),
        [make_snapshot(1, "2026-03-02", 5)],
    )
    assert collect_tuples(warehouse.sessions.read(), "last_ts", "samples") == [
        (at("2026-03-02"), 2)
    ]


def test_stream_with_trigger_interval_stays_active(warehouse, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    query = snapshots.stream_game_metrics(
        Landing(str(landing_dir), "1 second"), warehouse
    )
    try:
        for file_id, row in enumerate(make_daily_series(1, [100, 150])):
            write_rows(landing_dir / "_landing", [row], schemas.GAME_SNAPSHOTS_SCHEMA)
            (landing_dir / "_landing").rename(landing_dir / f"{file_id}.parquet")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(warehouse.metrics.read(), "growth_24h") == [(50.0,)]


def test_per_series_state_stays_bounded(awkward, warehouse, deliver):
    rows = collect_records(awkward.snapshots)
    for batch in (rows[::2], rows[1::2]):
        deliver(snapshots.stream_game_metrics, batch)
    assert warehouse.metrics.read().selectExpr("max(size(history))").first()[0] == 60


@pytest.mark.parametrize(
    ("job", "table", "rewritten"),
    [
        (snapshots.stream_game_metrics, "metrics", 1),
        (snapshots.stream_presence_sessions, "sessions", 1),
        (snapshots.stream_surge_alerts, "alerts", 1),
        (snapshots.stream_category_windows, "windows", 4),
        (snapshots.stream_movers_reports, "outbox", 2),
    ],
)
def test_late_row_reads_and_rewrites_only_affected_data(
    spark, make_tables, warehouse, deliver, job, table, rewritten
):
    if table == "outbox":
        job = partial(job, rules=make_tables(rules=[rule("idle"), rule("pets")]).rules)
    category_by_place = {1: "idle", 2: "idle", 3: "pets"}
    counts = [600, 1000] * 4
    deliver(
        job,
        [
            row
            for p, c in category_by_place.items()
            for row in make_daily_series(p, counts, category=c)
        ],
    )

    # Corrupt every file unrelated to the late row, so that any unnecessary read fails.
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    corrupted_count = 0
    for path in files_before:
        stored = pq.ParquetFile(path).read().to_pydict()
        in_nearby_partition = re.search(r"category=idle/day=2026-05-1[234]", str(path))
        in_other_bucket = "bucket=" in str(path) and 1 not in stored["place_id"]
        if in_other_bucket or ("category=" in str(path) and not in_nearby_partition):
            corrupted_count += path.write_bytes(b"x")
    deliver(job, [make_snapshot(1, "2026-05-13 20:00", 5000)])

    new_files = set(Path(warehouse.path(table)).rglob("*.parquet")) - files_before
    assert (
        corrupted_count
        and spark.read.parquet(*map(str, new_files)).count() == rewritten
    )
