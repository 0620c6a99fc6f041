"""Tests for the snapshot store and upsert tables: round trips, reruns and interrupted writes."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from playtide.jobs.ingest import import_legacy, load_history
from playtide.jobs.upkeep import compact_history, repair_history, update_id_map
from playtide.operators.metrics import compute_game_metrics
from playtide.operators.movers import DAILY, WEEKLY, rank_top_movers
from playtide.operators.upkeep import downsample_history
from playtide.plans.defaults import KEEP_FULL_HISTORY_FROM, REPORT_AS_OF
from playtide.plans.upkeep import import_legacy_stores
from playtide.scale.limits import GAME_BUCKETS
from playtide.schemas import LEGACY_SNAPSHOTS_SCHEMA, SNAPSHOT_COLUMNS
from playtide.session import create_literal_df, session_setting
from playtide.sources.separate_stores import read_configured_history, union_categories
from playtide.sources.upserts import UpsertTable
from tests.rows import (
    assert_same_rows,
    at,
    make_daily_series,
    make_lookup,
    rule,
    make_snapshot,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "k INT, v STRING"


def read_data_files(warehouse):
    return {path: path.read_bytes() for path in Path(warehouse.root).rglob("*.parquet")}


def test_missing_store_reads_as_empty_with_same_schema(make_tables, warehouse):
    empty_df = warehouse.store.read()
    assert empty_df.isEmpty() and not Path(warehouse.root).exists()
    load_history(make_tables(snapshots=make_daily_series(1, [5])).snapshots, warehouse)
    assert empty_df.dtypes == warehouse.store.read().dtypes


def test_arbitrary_category_names_round_trip(make_tables, warehouse):
    names = [
        "007",
        "7",
        "",
        "a/b",
        "50%20",
        "x=y",
        "*",
        "{a,b}",
        " 海 ",
        "2026-01-01",
        "null",
    ]
    snapshots_df = make_tables(
        snapshots=[make_snapshot(1, "2026-03-01", 5, name) for name in names]
    ).snapshots
    load_history(snapshots_df, warehouse)
    load_history(snapshots_df, warehouse)
    assert_same_rows(warehouse.store.samples(), snapshots_df.select(*SNAPSHOT_COLUMNS))
    for name in names:
        assert collect_tuples(warehouse.store.read([name]), "category") == [(name,)]


def test_read_scans_only_requested_partitions(make_tables, warehouse):
    rows = make_daily_series(1, [1, 2, 3], "2026-03-03") + [
        make_snapshot(1, "2026-03-02", 4, "pets")
    ]
    load_history(make_tables(snapshots=rows).snapshots, warehouse)
    filtered_df = warehouse.store.read(
        ["idle", "unheard of"], date(2026, 3, 2), date(2026, 3, 2)
    )
    assert collect_tuples(filtered_df, "player_count") == [(2,)]
    assert len(filtered_df.inputFiles()) == 1


def test_append_leaves_existing_rows_unchanged(make_tables, warehouse):
    load_history(
        make_tables(snapshots=make_daily_series(1, [1, 2])).snapshots, warehouse
    )
    files_before = read_data_files(warehouse)
    load_history(
        make_tables(snapshots=make_daily_series(1, [7, 8, 9])).snapshots, warehouse
    )
    assert collect_tuples(warehouse.store.read(), "player_count") == [(1,), (2,), (7,)]
    assert files_before.items() <= read_data_files(warehouse).items()


def test_rerun_does_not_commit_files_staged_by_killed_append(make_tables, warehouse):
    snapshots_df = make_tables(snapshots=make_daily_series(1, [1, 2])).snapshots
    scratch_warehouse = type(warehouse)(warehouse.spark, warehouse.path("rehearsal"))
    load_history(snapshots_df, scratch_warehouse)
    staging_path = warehouse.path(
        "snapshots/_temporary/0/task_202601010000_0001_m_000000"
    )
    shutil.copytree(scratch_warehouse.path("snapshots"), staging_path)
    load_history(snapshots_df, warehouse)
    assert warehouse.store.read().count() == 2


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["k"], max_revisions=3
    )


def test_upsert_inserts_updates_and_deletes(spark, table):
    assert table.read().isEmpty() and not table.exists()
    table.upsert(
        create_literal_df(
            spark, [(1, "a"), (2, "b"), (2, "c"), (3, "d")], KEY_VALUE_SCHEMA
        )
    )
    replaced_keys_df = create_literal_df(spark, [(2,), (3,)], "k INT")
    table.upsert(
        create_literal_df(spark, [(2, None), (4, "e")], KEY_VALUE_SCHEMA),
        replaced_keys_df,
    )
    assert collect_tuples(table.read()) == [(1, "a"), (2, None), (4, "e")]


def test_revision_compaction_preserves_rows(spark, table):
    for key in range(5):
        table.upsert(
            create_literal_df(spark, [(key, "own"), (9, str(key))], KEY_VALUE_SCHEMA)
        )
    assert collect_tuples(table.read()) == [
        *((key, "own") for key in range(5)),
        (9, "4"),
    ]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2


def test_compacts_only_hot_buckets_and_scans_only_requested_buckets(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], bucket="k % 2", max_revisions=2
    )
    table.upsert(
        create_literal_df(
            spark, [(0, "quiet"), (1, "gone"), (3, "old")], KEY_VALUE_SCHEMA
        )
    )
    table.upsert(
        create_literal_df(spark, [(3, "new")], KEY_VALUE_SCHEMA),
        create_literal_df(spark, [(1,)], "k INT"),
    )
    table.upsert(create_literal_df(spark, [(5, "added")], KEY_VALUE_SCHEMA))
    assert [path.name for path in tmp_path.glob("*-folded/bucket=*")] == ["bucket=1"]
    assert collect_tuples(table.read()) == [(0, "quiet"), (3, "new"), (5, "added")]
    filtered_df = table.read(create_literal_df(spark, [(1,), (3,)], "k INT"))
    assert (
        collect_tuples(filtered_df) == [(3, "new")]
        and len(filtered_df.inputFiles()) == 1
    )


def test_game_table_keeps_bucket_count_when_setting_changes(spark, warehouse):
    def upsert_with_buckets(num_buckets, value):
        with session_setting(spark, GAME_BUCKETS.key, num_buckets):
            table = warehouse.table_by_game(
                "games", "place_id BIGINT, v STRING", "place_id"
            )
        table.upsert(spark.range(100).selectExpr("id AS place_id", f"'{value}' AS v"))
        return table

    upsert_with_buckets(5, "old")
    filtered_df = upsert_with_buckets(64, "new").read(
        create_literal_df(spark, [(7,)], "place_id BIGINT")
    )
    assert (
        len({path.name for path in Path(warehouse.root).glob("games/*/bucket=*")}) == 4
    )
    assert (
        collect_tuples(filtered_df) == [(7, "new")]
        and len(filtered_df.inputFiles()) == 2
    )


def test_write_without_success_marker_is_ignored(spark, table, tmp_path):
    table.upsert(create_literal_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    table.replace(create_literal_df(spark, [(2, "half written")], KEY_VALUE_SCHEMA))
    next(tmp_path.glob("table/*-full/_SUCCESS")).unlink()
    assert collect_tuples(table.read()) == [(1, "old")]
    table.upsert(create_literal_df(spark, [(3, "new")], KEY_VALUE_SCHEMA))
    assert collect_tuples(table.read()) == [(1, "old"), (3, "new")]


def test_history_compaction_preserves_dashboard_and_reports(awkward, warehouse):
    before_df = awkward.snapshots
    partially_compacted_df = downsample_history(
        before_df, KEEP_FULL_HISTORY_FROM
    ).filter("place_id < 8")
    warehouse.store.append(partially_compacted_df, "history")
    compact_history(before_df, warehouse.store, KEEP_FULL_HISTORY_FROM)
    after_df = warehouse.store.read().checkpoint()

    assert (
        after_df.count()
        == downsample_history(before_df, KEEP_FULL_HISTORY_FROM).count()
        < before_df.count()
    )
    assert (
        downsample_history(after_df, KEEP_FULL_HISTORY_FROM).count() == after_df.count()
    )
    assert_same_rows(compute_game_metrics(after_df), compute_game_metrics(before_df))
    for period in (DAILY, WEEKLY):
        assert_same_rows(
            *(rank_top_movers(df, REPORT_AS_OF, period) for df in (after_df, before_df))
        )


def test_legacy_import_is_idempotent_and_quarantines_invalid_timestamps(
    spark, make_tables, warehouse
):
    def make_legacy_store(*timestamps):
        rows = [
            {
                **make_snapshot(1, None, 10 + row_id, up_votes=3),
                "row_id": row_id,
                "ts": ts,
            }
            for row_id, ts in enumerate(timestamps)
        ]
        return f"{make_tables(legacy=rows).data_dir}/legacy_snapshots.parquet"

    noon_utc = "2026-01-01T12:00:00Z"
    noon_with_offset = "2026-01-01T06:00:00-06:00"
    stores = {
        "idle": make_legacy_store(noon_utc, "01/02/2026 09.00"),
        "pets": make_legacy_store(noon_utc, noon_with_offset),
    }
    stores["seasonal"] = warehouse.path("never made")
    data_dir = make_tables(
        snapshots=[make_snapshot(1, "2026-01-01 12:00", 99)]
    ).data_dir

    outcomes_df = import_legacy_stores(spark, data_dir, warehouse.root, stores)
    assert collect_tuples(outcomes_df, "category", "row_id", "outcome") == [
        ("idle", 0, "already_stored"),
        ("idle", 1, "bad_ts"),
        ("pets", 0, "imported"),
        ("pets", 1, "repeat"),
    ]
    import_legacy(union_categories(spark, stores, LEGACY_SNAPSHOTS_SCHEMA), warehouse)
    stored = collect_tuples(
        warehouse.store.read(), "category", "player_count", "up_votes", "origin"
    )
    assert stored == [("idle", 99, None, "history"), ("pets", 10, 3, "legacy")]
    assert collect_tuples(warehouse.legacy_quarantine.read(), "ts") == [
        ("01/02/2026 09.00",)
    ]


def test_id_map_merge_is_idempotent(make_tables, warehouse):
    early, late = at("2026-01-01"), at("2026-03-01")
    tables = make_tables(
        snapshots=[
            make_snapshot(place_id, "2026-02-01", 1, universe_id=10)
            for place_id in (1, 2, 3, 4)
        ],
        lookups=[
            make_lookup(late, 1, 10),
            make_lookup(late, 2, 20),
            make_lookup(early, 3, 30),
            make_lookup(late, 4, 40, status=500),
            make_lookup(early, 5, 50),
        ],
    )
    for _ in range(2):
        update_id_map(tables.snapshots, tables.lookups, warehouse)
        assert collect_tuples(
            warehouse.id_map.read(), "place_id", "universe_id", "change"
        ) == [
            (1, 10, "confirmed"),
            (2, 20, "moved"),
            (3, 10, "untouched"),
            (4, 10, "untouched"),
            (5, 50, "inserted"),
        ]


def test_only_existing_stores_with_a_rule_are_combined(make_tables, tmp_path):
    duplicate_rows = [make_snapshot(1, "2026-01-01", 5, "any") for _ in range(2)]
    tables = make_tables(
        rules=[rule("idle"), rule("pets"), rule("quiz")], snapshots=duplicate_rows
    )
    store_path = f"{tables.data_dir}/game_snapshots.parquet"
    stores = {"idle": store_path, "Pets": store_path, "quiz": str(tmp_path / "absent")}
    combined_df = read_configured_history(tables.rules, stores)
    assert (
        collect_tuples(combined_df, "category", "label", "player_count")
        == [("idle", "Idle", 5)] * 2
    )
    assert not (tmp_path / "absent").exists()
    empty_df = read_configured_history(tables.rules, {})
    assert empty_df.isEmpty() and empty_df.dtypes == combined_df.dtypes


def test_repair_forward_fills_only_stored_values_and_overwrites_on_rerun(
    make_tables, warehouse
):
    repair_history(
        make_tables(snapshots=make_daily_series(9, [0, 4])).snapshots, warehouse
    )
    rows = [
        make_snapshot(1, "2026-01-01", 1),
        make_snapshot(1, "2026-01-02", 2, "pets", universe_id=7, visits=0, favorites=0),
        make_snapshot(2, "2026-01-03", 3, universe_id=7, visits=30),
        make_snapshot(1, "2026-01-03", 4, favorites=44),
        make_snapshot(2, "2026-01-04", 0, universe_id=7, visits=99),
        make_snapshot(1, "2026-01-05", 5, universe_id=0),
    ]
    fill_counts_df = repair_history(make_tables(snapshots=rows).snapshots, warehouse)
    value_columns = ("player_count", "universe_id", "visits", "favorites")
    assert collect_tuples(warehouse.repaired_store.read(), *value_columns) == [
        (1, None, None, None),
        (2, 7, None, 0),
        (3, 7, 30, 0),
        (4, 7, 30, 44),
        (5, 7, 30, 0),
    ]
    assert collect_tuples(fill_counts_df, "filled") == [(1,), (2,), (3,)]
    assert collect_tuples(warehouse.false_counts.read(), "place_id", "visits") == [
        (2, 99)
    ]
