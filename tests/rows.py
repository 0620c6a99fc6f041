"""Test helpers for building small input tables and comparing results row by row."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtide import schemas

TABLES = {
    "rules": ("category_rules", schemas.CATEGORY_RULES_SCHEMA),
    "known_games": ("known_games", schemas.KNOWN_GAMES_SCHEMA),
    "polls": ("catalog_polls", schemas.CATALOG_POLLS_SCHEMA),
    "lookups": ("universe_lookups", schemas.UNIVERSE_LOOKUPS_SCHEMA),
    "batches": ("detail_batches", schemas.DETAIL_BATCHES_SCHEMA),
    "snapshots": ("game_snapshots", schemas.GAME_SNAPSHOTS_SCHEMA),
    "legacy": ("legacy_snapshots", schemas.LEGACY_SNAPSHOTS_SCHEMA),
}
_snapshot_id_counter = count(1)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def rule(category, keywords=(), min_players=0, ordinal=0, label=None):
    return {
        "category": category,
        "label": label or category.title(),
        "min_players": min_players,
        "keywords": list(keywords),
        "ordinal": ordinal,
    }


def make_snapshot(place_id, ts, players, category="idle", **values):
    """Build a snapshot row with an auto-incrementing snapshot_id."""
    return {
        "snapshot_id": next(_snapshot_id_counter),
        "category": category,
        "place_id": place_id,
        "name": f"Game {place_id}",
        "player_count": players,
        "ts": at(ts) if isinstance(ts, str) else ts,
        **values,
    }


def make_daily_series(place_id, player_counts, last="2026-05-16 09:00", **values):
    start_ts = at(last) - timedelta(days=len(player_counts) - 1)
    return [
        make_snapshot(place_id, start_ts + timedelta(days=day), players, **values)
        for day, players in enumerate(player_counts)
    ]


def _make_response(run_ts, body, status, **key_columns):
    serialized_body = (
        body if body is None or isinstance(body, str) else json.dumps(body)
    )
    return {
        "run_ts": run_ts,
        "http_status": status,
        "body": serialized_body,
        **key_columns,
    }


def make_poll(run_ts, games=None, body=None, status=200, feed_id=1):
    return _make_response(
        run_ts, body if games is None else {"games": games}, status, feed_id=feed_id
    )


def make_lookup(run_ts, place_id, body, attempt=1, status=200):
    payload = {"universeId": body} if isinstance(body, int) else body
    return _make_response(run_ts, payload, status, place_id=place_id, attempt=attempt)


def make_detail_batch(run_ts, body, batch_no=0, attempt=1, status=200):
    payload = {"data": body} if isinstance(body, list) else body
    return _make_response(run_ts, payload, status, batch_no=batch_no, attempt=attempt)


def write_rows(path, rows, schema):
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema))
    )
    pq.write_table(table, path, row_group_size=500)


def write_tables(data_dir, **rows):
    for alias, (table_name, schema) in TABLES.items():
        write_rows(data_dir / f"{table_name}.parquet", rows.pop(alias, []), schema)
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name, _ in TABLES.values():
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def collect_records(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    if isinstance(result, list):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    return (
        exact_values,
        [v for v in row if isinstance(v, datetime)],
        [v for v in row if type(v) is float],
    )


def collect_tuples(result, *columns):
    """Return the selected columns (all by default) as tuples in a deterministic order."""
    rows = (
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    )
    return sorted(rows, key=_row_sort_key)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual = collect_records(actual)
    expected = collect_records(expected)
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        collect_tuples(actual), collect_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
