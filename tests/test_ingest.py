"""Hand-computed ingest tests. All responses are synthetic, and some are deliberately corrupted."""

import json
import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playtide.jobs.ingest import quarantine_catalog, run_ingest
from playtide.operators.ingest import top_candidates
from playtide.operators.rules import UnknownCategoryError, assign_categories
from playtide.scale.limits import MAX_INLINE_KEYWORDS
from playtide.session import session_setting
from playtide.sources.feeds import (
    Feeds,
    parse_polls,
    get_poll_outcomes,
    scan_catalog,
    scan_details,
    scan_id_map,
)
from playtide.sources.upserts import UpsertTable
from tests.rows import (
    at,
    make_detail_batch,
    make_lookup,
    make_poll,
    collect_records,
    rule,
    collect_tuples,
)

RUN = at("2026-04-27 09:00")
NEXT_RUN = at("2026-04-27 12:00")


def test_malformed_entries_are_quarantined_without_dropping_valid_entries(
    make_tables, warehouse
):
    body = r"""{"games": {
        "9": ["Café", -1, "thumb", {}], "1": null, "2": 7, "3": {"a": 1, "a": 2}, "4": ["B"],
        "x5": ["C", 1], "6": [6, 1], "7": ["D", "12"], "8": ["E", 1.5], "10": [ "" , 0 ],
        "1234567890123456789": ["F", 1]}}"""
    polls_df = make_tables(
        polls=[make_poll(RUN, body=body), make_poll(NEXT_RUN, body=body[:-2])] * 2
    ).polls
    assert collect_tuples(
        scan_catalog(polls_df), "source_pos", "place_id", "name", "players"
    ) == [
        (0, 9, "Café", -1),
        (9, 10, "", 0),
    ]
    quarantine_catalog(polls_df, warehouse)
    quarantined_rows = collect_tuples(
        warehouse.catalog_quarantine.read(), "entry_key", "reason", "content"
    )
    assert {key: reason for key, reason, _ in quarantined_rows} == {
        **dict.fromkeys(["1", "2", "3"], "not_array"),
        **dict.fromkeys(["x5", "1234567890123456789"], "bad_key"),
        **dict.fromkeys(["7", "8"], "bad_count"),
        **{"4": "too_short", "6": "bad_name", None: "bad_json"},
    }
    assert {("4", "too_short", '["B"]'), (None, "bad_json", body[:-2])} <= set(
        quarantined_rows
    )


@pytest.mark.parametrize("inline_keywords", [2000, 0])
def test_keywords_match_literally_and_thresholds_are_inclusive(
    spark, make_tables, inline_keywords
):
    games = {
        1: ["GRACE Kart", 670],
        2: ["Grace", 669],
        3: ["iXq", 9000],
        4: ["İ.Q", 5000],
    }
    games |= {5: ["I.Q", 5000], 6: ["i.q", 4999], 7: ["", 9001]}
    rules = [
        rule("racing", ["kart", "race", "kart"], 670),
        rule("capital", ["Race", None]),
        rule("quiz", ["i.q"], None),
        rule("nothing", []),
        rule("anything", [""], 9000),
    ]
    tables = make_tables(polls=[make_poll(RUN, games)], rules=rules)
    with session_setting(spark, MAX_INLINE_KEYWORDS.key, inline_keywords):
        assigned_df = assign_categories(scan_catalog(tables.polls), tables.rules)
    assert collect_tuples(assigned_df, "category", "place_id", "keyword") == [
        ("anything", 3, ""),
        ("anything", 7, ""),
        ("quiz", 5, "i.q"),
        ("racing", 1, "kart"),
    ]


def test_candidate_cap_breaks_ties_by_feed_order(make_tables):
    games = {place_id: ["Idle", 10] for place_id in range(201, 0, -1)}
    tables = make_tables(polls=[make_poll(RUN, games)], rules=[rule("idle", ["idle"])])
    candidates = collect_records(
        top_candidates(scan_catalog(tables.polls), tables.rules)
    )
    assert {(row["place_id"], row["matched"]) for row in candidates} == {
        (p, 201) for p in range(2, 202)
    }


def test_first_successful_attempt_is_selected_even_with_invalid_body(make_tables):
    tables = make_tables(
        lookups=[
            make_lookup(RUN, 1, 11, 1, None),
            make_lookup(RUN, 1, 12, 2),
            make_lookup(RUN, 1, 13, 3),
            make_lookup(RUN, 2, '{"universeId":2', 1),
            make_lookup(RUN, 2, 22, 2),
            make_lookup(RUN, 3, 0),
            make_lookup(RUN, 4, {"universeId": "44"}),
            make_lookup(RUN, 5, 5, 1, 400),
        ],
        batches=[
            make_detail_batch(
                RUN,
                [{"id": 1, "name": "Early", "playing": 5}, 7, None, {"name": "No id"}],
            ),
            make_detail_batch(
                RUN, [{"id": 1, "visits": 1}, {"id": 1, "playing": 0}], batch_no=1
            ),
            make_detail_batch(RUN, "{}", batch_no=2),
            make_detail_batch(RUN, [{"id": 1, "name": "Retry"}], batch_no=2, attempt=2),
        ],
    )
    assert collect_tuples(scan_id_map(tables.lookups)) == [(RUN, 1, 12, 2)]
    assert collect_tuples(scan_details(tables.batches)) == [
        (RUN, 1, None, 0, None, None, 1, 3)
    ]


@pytest.fixture
def landed(make_tables):
    games = {
        1: ["Idle A", 900],
        2: ["Idle B", 900],
        3: ["Idle Pet", 900],
        4: ["Idle D", 0],
    }
    details = [
        {"id": 10, "name": "Official", "playing": 10},
        {"id": 20, "playing": 0, "visits": 5},
    ]
    return make_tables(
        rules=[rule("idle", ["idle"]), rule("pets", ["pet"]), rule("seasonal")],
        polls=[make_poll(RUN, games), make_poll(NEXT_RUN, games, status=503)],
        lookups=[
            make_lookup(RUN, 1, 10),
            make_lookup(RUN, 2, 20),
            make_lookup(NEXT_RUN, 3, 10),
        ],
        batches=[make_detail_batch(RUN, details)],
    )


def test_ingest_prefers_official_counts_and_never_stores_zero_counts(landed, warehouse):
    for expected in [(2, 1, NEXT_RUN), (0, 0, NEXT_RUN)]:
        summary = run_ingest(landed.feeds, landed.rules, warehouse)
        assert (summary.polls, summary.failed_polls, summary.newest_run) == expected
    assert collect_tuples(warehouse.store.samples()) == [
        ("idle", 1, RUN, 10, "Official", 10, None, None, None, None),
        ("idle", 2, RUN, 20, "Idle B", 900, 5, None, None, None),
        ("idle", 3, RUN, None, "Idle Pet", 900, None, None, None, None),
        ("pets", 3, RUN, None, "Idle Pet", 900, None, None, None, None),
    ]
    assert collect_tuples(warehouse.run_log.read().filter("category = 'idle'")) == [
        (RUN, "idle", False, 4, 4, 2, 2, 1, 2, 1, 3),
        (NEXT_RUN, "idle", True, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_ingest_reads_only_pending_poll_bodies_regardless_of_age(landed, warehouse):
    def make_feeds_failing_on_read(*run_timestamps):
        body_col = F.when(
            F.col("run_ts").isin(*run_timestamps), F.raise_error("read")
        ).otherwise(F.col("body"))
        return Feeds(
            *(feed_df.withColumn("body", body_col) for feed_df in landed.feeds)
        )

    latest_poll_feeds = landed.feeds._replace(
        polls=landed.polls.filter(F.col("run_ts") == NEXT_RUN)
    )
    run_ingest(latest_poll_feeds, landed.rules, warehouse)
    run_ingest(make_feeds_failing_on_read(NEXT_RUN), landed.rules, warehouse, "pets")
    assert (
        run_ingest(make_feeds_failing_on_read(NEXT_RUN), landed.rules, warehouse).polls
        == 1
    )
    assert (
        run_ingest(
            make_feeds_failing_on_read(RUN, NEXT_RUN), landed.rules, warehouse
        ).polls
        == 0
    )
    assert (warehouse.store.read().count(), warehouse.run_log.read().count()) == (4, 6)


def test_retry_completes_run_that_failed_before_run_log_upsert(
    landed, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "upsert", Mock(side_effect=OSError))
        run_ingest(landed.feeds, landed.rules, warehouse, cap=1)
    assert warehouse.store.read().count() == 2
    run_ingest(landed.feeds, landed.rules, warehouse)
    assert warehouse.store.read().count() == 4


def test_body_with_trailing_json_members_is_rejected(make_tables, warehouse):
    tables = make_tables(
        rules=[rule("idle", ["idle"])],
        polls=[make_poll(RUN, body='{"games":{"1":["Idle",9000]}},"ok":true')],
        lookups=[make_lookup(RUN, 1, '{"universeId":7},"x":1')],
        batches=[make_detail_batch(RUN, '{"data":[{"id":7,"playing":3}]},"x":1')],
    )
    for scan, feed_df in zip(
        (scan_catalog, scan_id_map, scan_details), tables.feeds, strict=True
    ):
        assert scan(feed_df).isEmpty()
    quarantine_catalog(tables.polls, warehouse)
    run_ingest(tables.feeds, tables.rules, warehouse)
    assert collect_tuples(warehouse.catalog_quarantine.read(), "reason") == [
        ("bad_json",)
    ]
    assert collect_tuples(warehouse.run_log.read(), "failed", "saved") == [(True, 0)]


def test_ingest_can_run_for_single_category(landed, warehouse):
    run_ingest(landed.feeds, landed.rules, warehouse, "seasonal")
    assert not Path(warehouse.path("snapshots")).exists()
    run_ingest(landed.feeds, landed.rules, warehouse, "pets")
    assert collect_tuples(warehouse.store.read(), "category", "place_id") == [
        ("pets", 3)
    ]


def test_unknown_category_raises_before_any_write(landed, warehouse):
    with pytest.raises(UnknownCategoryError, match="idle, pets, seasonal"):
        run_ingest(landed.feeds, landed.rules, warehouse, "Pets")
    assert not Path(warehouse.root).exists()


def test_catalog_parsing_matches_strict_json_parser_on_fuzzed_input(make_tables):
    rng = random.Random(8)
    games = {
        1: ["A", 5, "t"],
        2: {"k": [1, {}]},
        3: ['B"}', -12],
        4: None,
        56: ["é", 0, {"n": 1}],
    }
    valid_body = json.dumps({"ok": True, "games": games, "more": [1]})
    polls = []
    expected_rows = []
    expected_failures = []
    for i in range(4000):
        run_ts = RUN + timedelta(seconds=i)
        body = valid_body
        for offset in rng.sample(range(len(body)), rng.choice([0, 1, 1, 2, 2])):
            body = (
                body[:offset]
                + rng.choice(["", *'{}[]",:x7 \\\t'])
                + body[offset + rng.randrange(3) :]
            )
        if body == valid_body:
            body += "".join(
                rng.choices([*",]}[ ", ',"ok":true', ',"games":{}', "{}", "1"], k=3)
            )
        polls.append(make_poll(run_ts, body=body))
        try:
            catalog = json.loads(body, object_pairs_hook=tuple)
        except ValueError:
            catalog = None
        if not isinstance(catalog, tuple):
            expected_failures.append((run_ts,))
        elif isinstance(members := dict(catalog).get("games"), tuple):
            for position, (key, entry) in enumerate(members):
                if (
                    key.isdigit()
                    and type(entry) is list
                    and [*map(type, entry[:2])] == [str, int]
                ):
                    expected_rows.append((run_ts, 1, int(key), *entry[:2], position))

    polls_df = make_tables(polls=polls).polls
    assert (
        collect_tuples(
            get_poll_outcomes(parse_polls(polls_df)).filter("failed"), "run_ts"
        )
        == expected_failures
    )
    assert sorted(collect_tuples(scan_catalog(polls_df))) == sorted(expected_rows)
