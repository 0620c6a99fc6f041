"""Schema, reader and writer for the JSON Lines export, which has one record per game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.times import iso_timestamp
from playtide.sources.files import Folder, StagingFolder

# The fields of an exported game record in output order, with the types used to read them.
RECORD_FIELDS = {
    "place_id": "BIGINT",
    "universe_id": "BIGINT",
    "name": "STRING",
    "players": "BIGINT",
    "visits": "BIGINT",
    "favorites": "BIGINT",
    "growth_24h": "DOUBLE",
    "growth_7d": "DOUBLE",
    "acceleration": "DOUBLE",
    "avg_growth_7d": "DOUBLE",
    "peak_players": "BIGINT",
    "peak_ts": "STRING",
    "pct_from_peak": "DOUBLE",
    "days_tracked": "BIGINT",
    "player_visit_ratio": "DOUBLE",
    "history": "STRING",
    "url": "STRING",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)


def build_record_columns() -> list[Column | str]:
    """Build the export columns from game metrics, formatting timestamps as ISO strings."""
    formatted = {
        "peak_ts": iso_timestamp("peak_ts"),
        "history": F.transform(
            "history", lambda p: p.withField("ts", iso_timestamp(p["ts"]))
        ),
    }
    return [
        formatted[name].alias(name) if name in formatted else name
        for name in RECORD_FIELDS
    ]


def write_game_lines(metrics: DataFrame, path: str) -> None:
    """Overwrite the export with one JSON line per game, partitioned by category."""
    records = metrics.select("category", *build_record_columns())
    with StagingFolder(metrics.sparkSession, path) as staging:
        records.write.partitionBy("category").json(staging.path, ignoreNullFields=False)
        staging.publish_folders()


def read_game_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines export, leaving ``history`` as a JSON string."""
    export = Folder(spark, path)
    records = export.read(
        export.find("category=*"), f"category STRING, {RECORD_SCHEMA}", "json"
    )
    return records.fillna({"category": ""})
