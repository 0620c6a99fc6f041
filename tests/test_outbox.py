"""Tests for the outbox as read by a sender that consumes plain Parquet."""

from pathlib import Path

import pytest

from playtide.jobs.reports import publish_reports
from playtide.operators.movers import WEEKLY
from playtide.sources.files import Folder, StagingFolder
from tests.rows import at, make_daily_series, rule, collect_tuples

AS_OF = at("2026-05-16 10:00")
CATEGORIES = ["", "*", "a/b", "idle"]


@pytest.fixture
def publish(make_tables, warehouse):
    tables = make_tables(
        rules=[*map(rule, CATEGORIES)], snapshots=make_daily_series(1, [800, 900])
    )
    return lambda **options: publish_reports(
        tables.snapshots, tables.rules, warehouse, AS_OF, **options
    )


def test_reruns_do_not_duplicate_messages(spark, warehouse, publish):
    publish(chat_id="old")
    publish(chat_id="new")
    files = set(Path(warehouse.root).rglob("*.parquet"))
    publish(chat_id="new")
    assert files == set(Path(warehouse.root).rglob("*.parquet"))
    assert (
        collect_tuples(spark.read.parquet(warehouse.path("outbox")), "chat_id")
        == [("new",)] * 4
    )
    assert [
        name for (name,) in collect_tuples(warehouse.outbox.read(), "category")
    ] == CATEGORIES


def test_crash_during_partition_swap_preserves_other_messages(
    warehouse, publish, monkeypatch
):
    def move_unless_staged(folder, *paths, move=Folder.move):
        if isinstance(folder, StagingFolder):
            raise OSError("made-up crash after the old folder was moved aside")
        move(folder, *paths)

    publish(category="idle")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", move_unless_staged)
        publish(category="idle", period=WEEKLY)
    publish(category="idle", period=WEEKLY)
    assert sorted(collect_tuples(warehouse.outbox.read(), "period_hours")) == [
        (24,),
        (168,),
    ]
