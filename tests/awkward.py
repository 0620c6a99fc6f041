"""Small edge-case input tables with ties, boundary values, duplicates and one hot series.

All names and responses are synthetic, and many are intentionally malformed.
"""

import random
from datetime import timedelta, timezone

from tests.rows import (
    at,
    make_detail_batch,
    make_lookup,
    make_poll,
    rule,
    make_snapshot,
)

HOT_PLACE_ID = 7
NAMES = [
    "Idle Mine",
    "IDLE mine mine",
    "Idle Mine ",
    "Ghost *of* the_Mine, a very long title that runs past forty",
    '👩‍🚀 "Café" \\ {"place_id":1}',
    'Reef\n海\t],"url":"x"}',
    "100% (quiz) 2+2",
    "Harbor",
    "Quiet Orchard EMPIRE",
    "",
]
COUNTS = [
    -3,
    0,
    0,
    1,
    500,
    501,
    800,
    801,
    802,
    1200,
    1202,
    4999,
    5000,
    10_000,
    10_001,
    1_234_567,
]
RULES = [
    rule(
        "idle", ["idle", "mine", "idle", None], 500, ordinal=1, label='Idle "A_Z" 100%s'
    ),
    rule("spooky", ["ghost", "café", "海"], None, ordinal=1),
    rule("place_id", ["100%", "(quiz)", "Harbor", "2+2"], 0, ordinal=-1),
    rule("a/b=c d*", ["e m"], -5, ordinal=3, label="Slash 海"),
    rule("seasonal", [], 1, ordinal=2),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    "null",
    '{"data":[{"id":1',
    "{}",
]


def _generate_snapshots(rng):
    end = at("2026-04-26 18:00")
    recent_times = [end - timedelta(hours=12 * step) for step in range(40)]
    boundaries = [
        "2026-04-25 17:30",
        "2026-04-24 17:30",
        "2026-04-24",
        "2026-04-26",
        "2026-04-18",
    ]
    dst_boundaries = [
        "2026-03-08 05:29:59.999999",
        "2026-03-08 05:30",
        "2026-03-10 05:30",
    ]
    run_times = sorted(
        recent_times + [at(text) for text in boundaries + dst_boundaries]
    )
    hot_series_times = sorted(
        {
            end - timedelta(minutes=rng.randrange(300) * 29, seconds=rng.random())
            for _ in range(900)
        }
    )

    rows = []
    for category, place_ids in (
        ("idle", range(1, 19)),
        ("a/b=c d*", range(5, 10)),
        ("", (1, 30)),
    ):
        for place_id in place_ids:
            times = run_times[
                rng.choice([0, 0, 3, 20, 46]) : rng.choice([None, None, None, 47])
            ]
            if (category, place_id) == ("idle", HOT_PLACE_ID):
                times = sorted(run_times + hot_series_times)
            sample_rate = rng.choice([1, 1, 0.8, 0.3])
            name = NAMES[place_id % 10]
            players = 800
            for ts in times:
                name = rng.choice(NAMES) if rng.random() < 0.1 else name
                players = rng.choice(COUNTS) if rng.random() < 0.4 else players
                for copy_index in range(
                    rng.choice([1] * 8 + [2, 3]) if rng.random() < sample_rate else 0
                ):
                    details = {
                        "name": name,
                        "universe_id": rng.choice(
                            [None, 0, *[100 + place_id // 2] * 8]
                        ),
                        "visits": rng.choice(
                            [None, 0, 7, 8_000_000, 8_000_000, 2**33 + place_id]
                        ),
                        "favorites": rng.choice([None, 0, 5, 9]) if category else None,
                    }
                    count = rng.choice([players, *COUNTS]) if copy_index else players
                    rows.append(make_snapshot(place_id, ts, count, category, **details))

    delays = [timedelta(0)] * 8 + [timedelta(hours=13), timedelta(days=9)]
    rows.sort(key=lambda row: row["ts"] + rng.choice(delays))
    rows_with_ids = [
        {**row, "snapshot_id": 3 * index} for index, row in enumerate(rows)
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_legacy_rows(rng, snapshots):
    invalid_timestamps = [
        "",
        "2026-02-30T00:00:00Z",
        "2026-01-01T24:00:00Z",
        "2026-01-01T00:00:00",
    ]
    rows = []
    for row_id, snapshot in enumerate(rng.choices(snapshots[:25], k=80)):
        tz = timezone(timedelta(minutes=rng.choice([0, 330, -360])))
        iso_ts = (
            (snapshot["ts"] - timedelta(days=rng.choice([0, 60])))
            .astimezone(tz)
            .isoformat()
        )
        ts = rng.choice(
            [iso_ts, iso_ts.replace("+00:00", "Z")] * 4
            + [iso_ts + " ", *invalid_timestamps]
        )
        rows += [{**snapshot, "row_id": row_id, "ts": ts}] * rng.choice([1, 1, 2])
    return rows


def _generate_attempts(rng, make_response):
    statuses = rng.choices(
        [200, 200, 200, 304, 400, 429, None], k=rng.choice([0, 1, 1, 1, 2, 4])
    )
    return [
        make_response(attempt, status) for attempt, status in enumerate(statuses, 1)
    ]


def _generate_feeds(rng):
    def make_catalog_entry():
        name = rng.choice(NAMES)
        players = rng.choice(COUNTS)
        malformed = [
            None,
            7,
            {"name": name},
            [],
            [name],
            [None, 1],
            [name, "12"],
            [name, 1.5],
        ]
        valid = [[name, players], [name, players, None, {"new": True}]]
        return rng.choice(malformed if rng.random() < 0.1 else valid)

    def make_detail_record():
        fields = {
            "id": rng.choice([None, *range(100, 120)]),
            "name": rng.choice([None, *NAMES]),
            "playing": rng.choice([None, *COUNTS]),
            "visits": rng.choice([None, 0, 2**34]),
            "favoritedCount": rng.choice([None, 0, 42]),
            "creator": {"id": 1, "tags": [1, {}]},
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def maybe_corrupt(body):
        return rng.choice(MALFORMED_BODIES) if rng.random() < 0.15 else body

    polls, lookups, batches = [], [], []
    for poll_no in range(16):
        run_ts, feed_id = (
            at("2026-04-26 06:00") + timedelta(hours=4 * poll_no),
            poll_no % 2,
        )
        place_ids = (
            rng.sample(range(1, 1000), 900)
            if poll_no == 2
            else rng.sample(range(1, 40), 30)
        )
        games = {
            rng.choice([*[str(p)] * 20, f"-{p}", f"{p}\n"]): make_catalog_entry()
            for p in place_ids
        }
        status = {5: 500, 6: None}.get(poll_no, 200)
        if poll_no > 10:
            polls.append(
                make_poll(run_ts, body=MALFORMED_BODIES[poll_no - 9], feed_id=feed_id)
            )
        else:
            polls.append(make_poll(run_ts, games, status=status, feed_id=feed_id))
        for place_id in range(1, 40):
            responses = [0, {"universeId": None}, 119, *[100 + place_id // 2] * 6]
            lookups += _generate_attempts(
                rng,
                lambda *args: make_lookup(
                    run_ts, place_id, maybe_corrupt(rng.choice(responses)), *args
                ),
            )
        for batch_no in range(3):
            batches += _generate_attempts(
                rng,
                lambda *args: make_detail_batch(
                    run_ts,
                    maybe_corrupt([make_detail_record() for _ in range(12)]),
                    batch_no,
                    *args,
                ),
            )
    feeds = {"polls": polls, "lookups": lookups, "batches": batches}
    return {
        name: rows + rng.sample(rows, len(rows) // 4) for name, rows in feeds.items()
    }


def generate_edge_case_tables(seed=11):
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    nicknames = {HOT_PLACE_ID: "Hot", 2: None, 999: "Never stored"}
    return {
        "rules": RULES,
        "known_games": [
            {"place_id": place_id, "nickname": name}
            for place_id, name in nicknames.items()
        ],
        "snapshots": snapshots,
        "legacy": _generate_legacy_rows(rng, snapshots),
        **_generate_feeds(rng),
    }
