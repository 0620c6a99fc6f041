"""Render ranked movers as Markdown chat messages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.text import sanitize_name, trend_bucket

DEFAULT_CHAT_ID = "chat-demo"


@dataclass(frozen=True)
class ReportTemplates:
    """Report text templates as ``format_string`` patterns. The defaults are in Spanish."""

    title: str = "*%s — Top movers (%s)*"
    spans: Mapping[int, str] = field(default_factory=lambda: {168: "últimos 7 días"})
    span_in_hours: str = "últimas %dh"
    with_movers: str = "🎮 %s\n\n%s"
    without_movers: str = (
        "%s\n\nSin datos suficientes todavía. Necesitas al menos 2 snapshots."
    )
    entry: str = "%s *%s*\n   `%,6d` jugadores (%+.1f%%)"

    def span(self, period_hours: int) -> str:
        """Return the period label used in the report title."""
        return self.spans.get(period_hours, self.span_in_hours % period_hours)


SPANISH_TEMPLATES = ReportTemplates()


def format_report_line(templates: ReportTemplates = SPANISH_TEMPLATES) -> Column:
    """Format a mover's trend band, name, player count and signed growth as a report entry."""
    band = trend_bucket(F.col("growth"))
    return F.format_string(
        templates.entry, band, sanitize_name("name"), "players", "growth"
    )


def render_reports(
    movers: DataFrame,
    reports: DataFrame,
    period_hours: int,
    templates: ReportTemplates = SPANISH_TEMPLATES,
) -> DataFrame:
    """Render the ``text`` for each ``(category, label, as_of)`` row in ``reports``.

    ``movers`` must already be ranked and limited per ``(category, as_of)``. Reports with no movers
    use the ``without_movers`` template.
    """
    lines = F.sort_array(
        F.collect_list(F.struct("rank", format_report_line(templates).alias("line")))
    )
    report_key = ["as_of", "category"]
    bodies = movers.groupBy(*report_key).agg(
        F.array_join(lines["line"], "\n").alias("body")
    )
    title = F.format_string(
        templates.title, "label", F.lit(templates.span(period_hours))
    )
    text = F.when(
        F.isnull("body"), F.format_string(templates.without_movers, title)
    ).otherwise(F.format_string(templates.with_movers, title, "body"))
    return reports.join(bodies, report_key, "left").select(
        "category",
        "as_of",
        F.lit(period_hours).alias("period_hours"),
        text.alias("text"),
    )


def build_outbox_messages(
    reports: DataFrame, chat_id: str = DEFAULT_CHAT_ID
) -> DataFrame:
    """Build Markdown chat messages from rendered reports, with link previews disabled."""
    return reports.select(
        "category",
        "as_of",
        "period_hours",
        F.lit(chat_id).alias("chat_id"),
        "text",
        F.lit("Markdown").alias("parse_mode"),
        F.lit(True).alias("disable_web_page_preview"),
    )
