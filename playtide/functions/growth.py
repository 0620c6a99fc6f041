"""Growth metrics. The dashboard and the reports use different rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def round_cents(value: Column) -> Column:
    """Round a double's exact binary value to two decimals, half to even, avoiding ``-0.0``.

    Matches Python's ``round(x, 2)``. Spark's ``round`` and ``bround`` use the decimal string
    representation, so they round 2.675 up even though the double is slightly smaller. Apparent
    ties are resolved here using the floating-point error of ``x * 100``. Subtracting 64x, 32x and
    4x from the product recovers that error, because subtraction is exact for doubles within a
    factor of two of each other (Sterbenz lemma).
    """
    scaled = value * 100.0
    rounding_error = scaled - value * 64.0 - value * 32.0 - value * 4.0
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.rint(scaled - F.signum(rounding_error) * is_tie.cast("double") * 0.5) / 100.0
        + 0.0
    )


def raw_pct_change(new: Column | str, old: Column | str) -> Column:
    """Return the unrounded percent change; null unless ``old`` is positive."""
    baseline = _to_double(old)
    return F.when(baseline > 0, (_to_double(new) - baseline) * 100.0 / baseline)


def pct_change(new: Column | str, old: Column | str) -> Column:
    """Return the dashboard percent change to two decimals; null unless ``old`` is positive."""
    return round_cents(raw_pct_change(new, old))


def mover_growth(new: Column | str, old: Column | str) -> Column:
    """Return the report percent change to one decimal, rounding half away from zero.

    Rounding in units of tenths is exact because a double represents half-integers exactly.
    """
    baseline = _to_double(old)
    return F.when(
        baseline > 0,
        F.round((_to_double(new) - baseline) * 1000.0 / baseline) / 10.0 + 0.0,
    )


def player_visit_ratio(players: Column | str, visits: Column | str) -> Column:
    """Return online players per 100,000 visits to two decimals; null unless ``visits`` > 0."""
    total_visits = _to_double(visits)
    return round_cents(
        F.when(total_visits > 0, _to_double(players) / total_visits * 100_000.0)
    )
