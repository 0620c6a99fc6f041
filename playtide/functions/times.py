"""UTC date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}
# Capture groups: local datetime, offset sign, offset hours, offset minutes.
_ISO_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert ``unix_micros`` to a UTC datetime. Collecting a timestamp would give local time."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, UTC)


def between_dates(ts: str, start_date: date | None, end_date: date | None) -> Column:
    """Build an inclusive UTC date filter that allows predicate pushdown; ``None`` is unbounded."""
    after_start = F.col(ts) >= start_of_day(start_date) if start_date else F.lit(True)
    before_end = (
        F.col(ts) < start_of_day(end_date + timedelta(days=1))
        if end_date
        else F.lit(True)
    )
    return after_start & before_end


def time_bucket_index(ts: Column | str, micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from the Unix epoch."""
    return F.floor(F.unix_micros(ts) / micros)


def floor_time(ts: Column | str, micros: int) -> Column:
    """Truncate ``ts`` to the start of its fixed-width time bucket."""
    return F.timestamp_micros(time_bucket_index(ts, micros) * micros)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(ts, MICROS_PER_DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")


def calendar_window(*keys: str, day: str = "day") -> WindowSpec:
    """Build a window for range frames in calendar days. Expects one row per key and date."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(day))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * MICROS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def iso_timestamp(ts: Column | str) -> Column:
    """UTC text like ``2026-01-05T09:00:00.250000+00:00``, without a fraction that is zero."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    return F.replace(F.to_csv(F.struct(ts), _ISO_FORMAT), F.lit(".000000"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset; return null for other input.

    A plain cast would also accept date-only strings, surrounding whitespace and naive timestamps.
    """
    local_datetime, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_PATTERN, group) for group in (1, 2, 3, 4)
    )
    abs_offset = F.zeroifnull(hours.try_cast("long") * 60 + minutes.try_cast("long"))
    offset_minutes = F.when(sign == "-", -abs_offset).otherwise(abs_offset)
    wall_clock = F.concat(local_datetime, F.lit("Z")).try_cast("timestamp_ltz")
    return F.timestamp_micros(
        F.unix_micros(wall_clock) - offset_minutes * MICROS_PER_MINUTE
    )
