"""End-to-end CLI tests, from raw polls to printed reports."""

import json
from pathlib import Path

import pytest

from playtide import schemas
from playtide.cli import main
from playtide.plans.catalog import get_named_queries
from playtide.sources.warehouse import Warehouse
from tests.rows import (
    at,
    make_daily_series,
    make_poll,
    rule,
    make_snapshot,
    collect_tuples,
    write_rows,
)


@pytest.fixture
def run(spark, make_tables, warehouse):
    tables = make_tables(
        rules=[rule("idle", ["idle"])],
        snapshots=make_daily_series(1, [800, 1000]),
        polls=[make_poll(at("2026-05-17 09:00"), {1: ["Idle Farm", 1300]})],
    )
    path_args = ["--data", tables.data_dir, "--warehouse", warehouse.root]
    return lambda *args: main([*args, *path_args], spark)


def test_ingest_export_and_report_run_end_to_end(run, warehouse, capsys):
    assert run("load-history") == 0
    assert run("ingest", "--category", "idle") == 0
    assert (
        run("export", "--updated-at", "2026-05-17T12:00+02:00", "--url-prefix", "/g/")
        == 0
    )
    assert run("report", "--weekly", "--as-of", "2026-05-17T10:00") == 0

    document = json.loads(Path(warehouse.dashboard_path).read_text())
    (game,) = document["categories"]["idle"]["games"]
    assert document["updated_at"] == "2026-05-17T10:00:00+00:00"
    assert (game["growth_24h"], game["url"]) == (30.0, "/g/1")
    assert "🚀 *Idle Farm*\n   ` 1,300` jugadores (+62.5%)" in capsys.readouterr().out


def test_example_rules_can_assign_game_to_both_categories(
    spark, make_tables, warehouse
):
    games = {
        1: ["Escape the Fog", 3000],
        2: ["Escape the Fog", 1000],
        3: ["Escape the Fog", 669],
    }
    data_dir = make_tables(polls=[make_poll(at("2026-05-17"), games)]).data_dir
    rules_path = str(Path(__file__).parents[1] / "examples" / "category_rules.json")
    main(
        [
            "ingest",
            "--data",
            data_dir,
            "--warehouse",
            warehouse.root,
            "--rules",
            rules_path,
        ],
        spark,
    )
    stored_rows = collect_tuples(warehouse.store.read(), "category", "place_id")
    assert stored_rows == [("brainrot", 1), ("horror", 1), ("horror", 2)]


def test_import_legacy_loads_each_dump_under_its_category(run, warehouse, tmp_path):
    dump_path = str(tmp_path / "dump.parquet")
    row = {**make_snapshot(5, None, 9), "row_id": 1, "ts": "2026-01-01T00:00:00Z"}
    write_rows(
        dump_path,
        [row],
        schemas.LEGACY_SNAPSHOTS_SCHEMA.replace("category STRING,", ""),
    )
    missing_dump_args = ["--dump", "quiz", str(tmp_path / "absent")]
    assert (
        run(
            "import-legacy",
            "--dump",
            "idle",
            dump_path,
            "--dump",
            "pets",
            dump_path,
            *missing_dump_args
        )
        == 0
    )
    assert collect_tuples(warehouse.store.read(), "category", "place_id") == [
        ("idle", 5),
        ("pets", 5),
    ]


def test_compaction_preserves_row_origin(spark, run, tmp_path):
    assert run("load-history") == run("cycle") == 0
    assert (
        run("compact", "--into", str(tmp_path / "thin"), "--keep-from", "2026-06-01")
        == 0
    )
    compacted_df = Warehouse(spark, str(tmp_path / "thin")).store.read()
    assert collect_tuples(compacted_df, "origin") == [
        ("history",),
        ("history",),
        ("polls",),
    ]


def test_onboarded_category_is_backfilled_once_and_included_in_later_cycles(
    run, warehouse
):
    assert run("load-history") == 0
    for _ in range(2):
        assert (
            run(
                "onboard", "farms", "--keywords", "game", "farm", "--min-players", "900"
            )
            == 0
        )
    assert (
        run("onboard", "huge", "--keywords", "game")
        == run("cycle")
        == run("repair")
        == 0
    )
    rules = collect_tuples(warehouse.rules.read(), "ordinal", "category")
    assert rules == [(0, "idle"), (1, "farms"), (2, "huge")]
    categories = json.loads(Path(warehouse.dashboard_path).read_text())["categories"]
    assert [
        point["players"] for point in categories["farms"]["games"][0]["history"]
    ] == [1000, 1300]
    assert (
        categories["huge"]["games"] == []
        and warehouse.repaired_store.read().count() == 5
    )


def test_invalid_arguments_print_error_and_exit_nonzero(run, capsys):
    assert run("ingest", "--category", "nope") == 1
    assert run("query", "leaderboard", "--set", "colour=red") == 1
    stderr = capsys.readouterr().err
    assert "No rule for 'nope'" in stderr and "no option 'colour'" in stderr


def test_query_accepts_options_and_writes_output(spark, run, tmp_path):
    output_path = str(tmp_path / "result")
    as_of = "as_of=2026-05-16T10:00"
    assert (
        run("query", "top_movers_daily", "--set", as_of, "--output", output_path) == 0
    )
    assert collect_tuples(spark.read.parquet(output_path), "growth") == [(25.0,)]


def test_stream_processes_available_data_and_stops(run, warehouse, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_rows(
        landing_dir / "0.parquet",
        make_daily_series(1, [3, 4]),
        schemas.GAME_SNAPSHOTS_SCHEMA,
    )
    assert run("stream", "latest", "--landing", str(landing_dir)) == 0
    assert collect_tuples(warehouse.latest.read(), "player_count") == [(4,)]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(get_named_queries())
