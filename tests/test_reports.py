"""Tests for top movers, report messages and the scheduled cycle that publishes them."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from playtide.jobs import cycle
from playtide.jobs.ingest import load_history
from playtide.jobs.reports import backfill_movers, publish_reports
from playtide.operators.movers import WEEKLY, Period, rank_top_movers
from playtide.operators.reports import render_reports
from playtide.operators.rules import UnknownCategoryError
from playtide.operators.run_movers import rank_movers_by_run, number_runs
from playtide.plans.dashboard import scheduled_cycle
from playtide.plans.sql import load_sql
from tests.brute_force import build_expected_daily_message, group_by_series
from tests.rows import (
    at,
    make_daily_series,
    make_poll,
    collect_records,
    rule,
    run_sql,
    collect_tuples,
)

AS_OF = at("2026-05-16 09:05")


@pytest.fixture
def worked(make_tables):
    return make_tables(
        rules=[rule("idle", ["idle"]), rule("seasonal", label="Snow_*")],
        snapshots=[
            *make_daily_series(
                1, [1100, 1200, 1000, 1500, 2000, 2000, 1600, 1800], name="*Big*_Tower"
            ),
            *make_daily_series(2, [700]),
            *make_daily_series(3, [800, 802]),
            *make_daily_series(4, [1000, 1200, 900]),
            *make_daily_series(5, [500, 1_234_567]),
        ],
        polls=[make_poll(at("2026-05-17 09:00"), {2: ["Idle", 1400]})],
    )


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        (Period(24), [(1, 1, 12.5), (2, 3, 0.3), (3, 4, -25.0)]),
        (Period(24, "exact"), []),
        (Period(168), [(1, 1, 63.6), (2, 3, 0.3), (3, 4, -10.0)]),
        (Period(168, "exact"), [(1, 1, 50.0), (2, 3, 0.3), (3, 4, -10.0)]),
    ],
)
def test_top_movers_match_hand_computed_values(worked, period, expected):
    movers_df = rank_top_movers(worked.snapshots, AS_OF, period)
    assert collect_tuples(movers_df, "rank", "place_id", "growth") == expected


def test_message_text(worked, warehouse):
    publish_reports(worked.snapshots, worked.rules, warehouse, AS_OF)
    assert dict(collect_tuples(warehouse.outbox.read(), "category", "text")) == {
        "idle": "🎮 *Idle — Top movers (últimas 24h)*\n\n"
        "📈 *Big Tower*\n   ` 1,800` jugadores (+12.5%)\n"
        "➡️ *Game 3*\n   `   802` jugadores (+0.3%)\n"
        "📉 *Game 4*\n   `   900` jugadores (-25.0%)",
        "seasonal": "*Snow_* — Top movers (últimas 24h)*\n\n"
        "Sin datos suficientes todavía. Necesitas al menos 2 snapshots.",
    }


def test_rerun_replaces_only_its_own_messages(worked, warehouse):
    for as_of, period in [
        (AS_OF, WEEKLY),
        (at("2026-05-15"), Period(24)),
        (AS_OF, Period(24)),
    ]:
        publish_reports(worked.snapshots, worked.rules, warehouse, as_of, period)
    publish_reports(
        worked.snapshots, worked.rules, warehouse, AS_OF, category="idle", chat_id="b"
    )
    outbox_df = warehouse.outbox.read()
    assert outbox_df.count() == 6
    replaced = collect_tuples(
        outbox_df.filter("chat_id = 'b'"), "category", "as_of", "period_hours"
    )
    assert replaced == [("idle", AS_OF, 24)]


def test_unknown_category_fails_before_any_write(worked, warehouse):
    with pytest.raises(UnknownCategoryError):
        publish_reports(
            worked.snapshots, worked.rules, warehouse, AS_OF, category="music"
        )
    assert not Path(warehouse.root).exists()


def test_backfill_overwrites_date_range_even_with_empty_result(make_tables, warehouse):
    backfill_movers(
        make_tables(snapshots=make_daily_series(1, [600, 900, 990])).snapshots,
        warehouse,
    )
    corrected_df = make_tables(
        snapshots=make_daily_series(1, [100, 100, 990])
    ).snapshots
    backfill_movers(corrected_df, warehouse, first_day=date(2026, 5, 16))
    assert collect_tuples(
        warehouse.rankings.read(), "day", "period_hours", "growth"
    ) == [
        (date(2026, 5, 15), 168, 50.0),
        (date(2026, 5, 15), 24, 50.0),
    ]


def test_per_run_movers_match_brute_force_reports(awkward, as_if_huge):
    runs_df = number_runs(awkward.snapshots)
    requests_df = runs_df.withColumnRenamed("ts", "as_of").join(
        awkward.rules, "category"
    )
    reports = collect_records(
        render_reports(rank_movers_by_run(awkward.snapshots, runs_df), requests_df, 24)
    )
    series = group_by_series(awkward.snapshots)
    rules = {row["category"]: row for row in collect_records(awkward.rules)}
    assert len(reports) > 500
    for report in reports:
        assert report["text"] == build_expected_daily_message(
            series, rules[report["category"]], report["as_of"]
        )


@pytest.mark.parametrize("tables", ["awkward", "sf0.001"])
def test_cycle_reports_include_newly_ingested_rows(spark, awkward, data_root, tables):
    data_dir = awkward.data_dir if tables == "awkward" else str(data_root / tables)
    stored = collect_records(run_sql(load_sql("ingest_resume"), data_dir))
    series = group_by_series(stored)
    as_of = max(
        row["run_ts"]
        for row in collect_records(run_sql("FROM catalog_polls", data_dir))
    )
    summaries = {
        row["category"]: row
        for row in collect_records(scheduled_cycle(spark, data_dir))
    }

    for row in collect_records(run_sql("FROM category_rules", data_dir)):
        category = row["category"]
        games = [samples for key, samples in series.items() if key[0] == category]
        top_series = min(
            games,
            key=lambda s: (-s[-1]["player_count"], s[-1]["place_id"]),
            default=[{}],
        )
        latest, previous = (
            sample.get("player_count")
            for sample in (top_series[-1], [{}, *top_series][-2])
        )
        assert summaries.pop(category) == {
            "category": category,
            "as_of": as_of,
            "added": sum(
                sample["added"] for sample in stored if sample["category"] == category
            ),
            "total_games": len(games),
            "top_place_id": top_series[-1].get("place_id"),
            "top_players": latest,
            "top_growth_24h": (
                round((latest - previous) * 100 / previous, 2)
                if (previous or 0) > 0
                else None
            ),
            "text": build_expected_daily_message(series, row, as_of),
        }
    assert not summaries


def test_cycle_stops_on_stage_failure_and_completes_on_restart(
    worked, warehouse, monkeypatch
):
    def read_outputs():
        dashboard_bytes = Path(warehouse.dashboard_path).read_bytes()
        return (
            collect_tuples(warehouse.store.read()),
            dashboard_bytes,
            collect_tuples(warehouse.outbox.read()),
        )

    load_history(worked.snapshots, warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(cycle, "export_dashboard", Mock(side_effect=OSError))
        cycle.run_cycle(worked.feeds, worked.rules, warehouse)
    assert not warehouse.outbox.exists()

    as_of = cycle.run_cycle(worked.feeds, worked.rules, warehouse)
    (idle_summary,) = collect_records(
        cycle.read_cycle_summary(warehouse, as_of).filter("category = 'idle'")
    )
    assert idle_summary["added"] == 1 and "(+100.0%)" in idle_summary["text"]
    outputs_before_rerun = read_outputs()
    cycle.run_cycle(worked.feeds, worked.rules, warehouse)
    assert read_outputs() == outputs_before_rerun
