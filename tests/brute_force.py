"""Brute-force Python reference implementations for results that have no reference SQL."""

from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.rows import collect_records


def group_by_series(rows):
    """Map each (category, place_id) to its deduplicated samples, sorted by timestamp."""
    first_written = defaultdict(dict)
    for row in sorted(collect_records(rows), key=lambda row: row.get("snapshot_id", 0)):
        first_written[row["category"], row["place_id"]].setdefault(row["ts"], row)
    return {
        key: [by_ts[ts] for ts in sorted(by_ts)] for key, by_ts in first_written.items()
    }


def closes_of(samples):
    return {
        row["ts"].date(): row["player_count"]
        for row in samples
        if row["player_count"] > 0
    }


def build_expected_daily_message(series, rule, as_of):
    start = (as_of - timedelta(days=1)).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    movers = []
    for (category, place_id), samples in series.items():
        if category != rule["category"]:
            continue
        window_rows = [row for row in samples if start <= row["ts"] <= as_of]
        if len(window_rows) > 1 and (baseline := window_rows[0]["player_count"]) > 500:
            raw_growth = (
                Decimal((window_rows[-1]["player_count"] - baseline) * 100) / baseline
            )
            movers.append(
                (
                    raw_growth.quantize(Decimal("0.1"), ROUND_HALF_UP) + 0,
                    -place_id,
                    window_rows[-1],
                )
            )

    title = f"*{rule['label']} — Top movers (últimas 24h)*\n\n"
    if not movers:
        return title + "Sin datos suficientes todavía. Necesitas al menos 2 snapshots."
    entries = []
    for growth, _, row in sorted(movers, reverse=True)[:10]:
        emoji = ["📉", "➡️", "📈", "🔥", "🚀"][
            sum(growth >= threshold for threshold in (-5, 5, 20, 50))
        ]
        name = row["name"].translate({ord("*"): None, ord("_"): " "})
        players = format(row["player_count"], ",").rjust(6)
        entries.append(f"{emoji} *{name:.40}*\n   `{players}` jugadores ({growth:+}%)")
    return "🎮 " + title + "\n".join(entries)
