"""Column expressions for tokenizing game titles and formatting report entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_URL_PREFIX = "https://games.example/play/"

# Growth bands for reports, as (minimum growth percentage, symbol) pairs.
TREND_BANDS = ((50, "🚀"), (20, "🔥"), (5, "📈"), (-5, "➡️"))
FALLING_BAND = "📉"


def title_terms(name: Column | str) -> Column:
    """Tokenize a title into distinct lowercase words (sequences of Unicode letters)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"\p{L}+"), 0))


def game_url(place_id: Column, prefix: str = GAME_URL_PREFIX) -> Column:
    """Build the URL of a game's page."""
    return F.concat(F.lit(prefix), place_id.cast("string"))


def trend_bucket(growth: Column) -> Column:
    """Map a rounded growth percentage to its trend symbol."""
    band_cases = (
        F.when(growth >= threshold, symbol) for threshold, symbol in TREND_BANDS
    )
    return F.coalesce(*band_cases, F.lit(FALLING_BAND))


def sanitize_name(name: Column | str, width: int = 40) -> Column:
    """Sanitize a title for bold Markdown: drop ``*``, map ``_`` to space, truncate to ``width``."""
    return F.substring(F.translate(name, "_*", " "), 1, width)
