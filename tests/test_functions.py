"""Edge-case tests for the rounding, time and JSON column expressions."""

import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtide.functions.growth import (
    mover_growth,
    pct_change,
    player_visit_ratio,
    round_cents,
)
from playtide.functions.responses import parse_json_object
from playtide.functions.text import sanitize_name, title_terms, trend_bucket
from playtide.functions.times import (
    iso_timestamp,
    parse_iso_timestamp,
    utc_date,
    utc_week,
)
from playtide.session import create_literal_df
from tests.rows import at, collect_records

few_large_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate_column(spark, column, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    result_df = create_literal_df(spark, rows, schema).select(column.alias("result"))
    return [row["result"] for row in collect_records(result_df)]


def test_round_cents_matches_python_on_ties_and_means_of_two_decimal_values(spark):
    rng = random.Random(1)
    ties = [thousandths / 1000 for thousandths in range(-20_005, 20_005, 10)]
    means = [
        sum(rng.randrange(-9999, 9999) / 100 for _ in range(6)) / 6
        for _ in range(20_000)
    ]
    values = [*ties, *means, -0.001, -0.0]
    rounded = evaluate_column(spark, round_cents(F.col("x")), "x DOUBLE", values)
    assert list(map(repr, rounded)) == [repr(round(value, 2) + 0.0) for value in values]


@few_large_examples
@given(st.lists(st.floats(-1e12, 1e12), min_size=100))
def test_round_cents_matches_python_on_arbitrary_values(spark, values):
    rounded = evaluate_column(spark, round_cents(F.col("x")), "x DOUBLE", values)
    assert rounded == [round(value, 2) for value in values]


def test_mover_growth_rounds_half_away_from_zero(spark):
    pairs = [
        (new, old)
        for old in (800, 2000, 6000, 40_000)
        for new in range(old - 700, old + 700)
    ]
    expected = []
    for new, old in pairs:
        tenths = math.floor(Fraction(abs(new - old) * 1000, old) + Fraction(1, 2))
        expected.append(repr((tenths if new > old else -tenths) / 10))
    growth_rates = evaluate_column(
        spark, mover_growth("new", "old"), "new BIGINT, old BIGINT", pairs
    )
    assert list(map(repr, growth_rates)) == expected


def test_ratios_are_null_unless_denominator_is_positive(spark):
    pairs = [(1800, 9_000_000), (1800, 0), (1800, -1), (1800, None)]
    schema = "a BIGINT, b BIGINT"
    assert evaluate_column(spark, pct_change("a", "b"), schema, pairs) == [
        -99.98,
        None,
        None,
        None,
    ]
    assert evaluate_column(spark, player_visit_ratio("a", "b"), schema, pairs) == [
        20.0,
        None,
        None,
        None,
    ]


def test_trend_buckets_include_lower_bound(spark):
    growth_rates = [50.0, 49.9, 20.0, 5.0, 4.9, -5.0, -5.1]
    buckets = evaluate_column(
        spark, trend_bucket(F.col("growth")), "growth DOUBLE", growth_rates
    )
    assert buckets == ["🚀", "🔥", "🔥", "📈", "➡️", "➡️", "📉"]


def test_sanitize_name_strips_markup_then_truncates_by_code_points(spark):
    names = ["**" + "a" * 41, "*Big*_`Tower`", "🚀" * 41]
    sanitized = evaluate_column(spark, sanitize_name("name"), "name STRING", names)
    assert sanitized == ["a" * 40, "Big `Tower`", "🚀" * 40]


def test_title_terms_returns_distinct_alphabetic_tokens(spark):
    terms = evaluate_column(
        spark, title_terms("name"), "name STRING", ["CAFÉ café_4x4 の海🚀", "", "12"]
    )
    assert terms == [["café", "x", "の海"], [], []]


@few_large_examples
@given(st.lists(st.datetimes(datetime(1950, 1, 1), datetime(2200, 1, 1)), min_size=50))
def test_timestamps_round_trip_through_iso_format(spark, naive_timestamps):
    timestamps = [ts.replace(tzinfo=UTC) for ts in naive_timestamps]
    timestamps += [ts.replace(microsecond=0) for ts in timestamps]
    iso_col = iso_timestamp("ts")
    round_trip_col = F.struct(
        iso_col.alias("text"), parse_iso_timestamp(iso_col).alias("back")
    )
    assert evaluate_column(spark, round_trip_col, "ts TIMESTAMP", timestamps) == [
        {"text": ts.isoformat(), "back": ts} for ts in timestamps
    ]


def test_parse_iso_timestamp_accepts_only_complete_valid_timestamps(spark):
    same_instant = [
        "2026-01-05T00:00:00.5Z",
        "2026-01-04T18:00:00.500000-06:00",
        "2026-01-05T23:30:00.50+23:30",
    ]
    invalid = [
        None,
        "",
        "2026-01-05",
        "2026-01-05T00:00:00",
        "2026-01-05 00:00:00Z",
        "2026-01-05T00:00:00Z\n",
        " 2026-01-05T00:00:00Z",
        "2026-02-29T00:00:00Z",
        "2026-01-05T24:00:00Z",
        "2026-01-05T00:00:60Z",
        "2026-01-05T00:00:00.1234567Z",
        "2026-01-05T00:00:00+0100",
        "2026-01-05T00:00:00+24:00",
    ]
    parsed = evaluate_column(
        spark, parse_iso_timestamp("text"), "text STRING", same_instant + invalid
    )
    assert parsed == [at("2026-01-05 00:00:00.5")] * 3 + [None] * len(invalid)


def test_days_and_weeks_roll_over_at_utc_midnight(spark):
    timestamps = [
        at("2026-03-08 23:59:59.999999"),
        at("2026-03-09"),
        at("1969-12-31 23:00"),
    ]
    dates = evaluate_column(
        spark, F.array(utc_date("ts"), utc_week("ts")), "ts TIMESTAMP", timestamps
    )
    assert dates == [
        [date(2026, 3, 8), date(2026, 3, 2)],
        [date(2026, 3, 9), date(2026, 3, 9)],
        [date(1969, 12, 31), date(1969, 12, 29)],
    ]


def test_parse_json_object_requires_single_complete_object(spark):
    # These response bodies are synthetic and deliberately corrupted.
    valid = ['{"a":1}', ' {"b":[{}], "a":1}\n', '{"a":"x"}', "{}"]
    invalid = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{}',
        "{'a':1}",
        '{"a":1,}',
        '[{"a":1}]',
    ]
    invalid += ['{"a":1,"b":NaN}', '{"b":{"c":1},"a":1', "1", "null", "", None]
    invalid += [
        '{"a":1},"b":true',
        '{"a":1},{}',
        '{"a":1}]}',
        '{"a":1}],"b":[1',
        '{"a":"x"},1',
    ]
    parsed = evaluate_column(
        spark, parse_json_object("body", "a INT"), "body STRING", valid + invalid
    )
    assert parsed == [{"a": 1}] * 2 + [{"a": None}] * 2 + [None] * len(invalid)
