"""Declared schemas and keys of the input tables. No job infers a schema from data."""

# Identifies a game within a category. The ID is first as Spark sorts fastest on a numeric leading key.
SERIES_KEY = ("place_id", "category")
SAMPLE_KEY = (*SERIES_KEY, "ts")

SNAPSHOT_VALUE_COLUMNS = (
    "universe_id",
    "name",
    "player_count",
    "visits",
    "favorites",
    "up_votes",
    "down_votes",
)
SNAPSHOT_COLUMNS = ("category", "place_id", "ts", *SNAPSHOT_VALUE_COLUMNS)

_GAME_FIELDS = (
    "category STRING, place_id BIGINT, universe_id BIGINT, name STRING, player_count BIGINT, "
    "visits BIGINT, favorites BIGINT, up_votes BIGINT, down_votes BIGINT"
)
_RESPONSE_FIELDS = "http_status INT, body STRING"

CATEGORY_RULES_SCHEMA = "category STRING, label STRING, min_players BIGINT, keywords ARRAY<STRING>, ordinal INT"
KNOWN_GAMES_SCHEMA = "place_id BIGINT, nickname STRING"
CATALOG_POLLS_SCHEMA = f"run_ts TIMESTAMP, feed_id BIGINT, {_RESPONSE_FIELDS}"
UNIVERSE_LOOKUPS_SCHEMA = (
    f"run_ts TIMESTAMP, place_id BIGINT, attempt INT, {_RESPONSE_FIELDS}"
)
DETAIL_BATCHES_SCHEMA = (
    f"run_ts TIMESTAMP, batch_no INT, attempt INT, {_RESPONSE_FIELDS}"
)
GAME_SNAPSHOTS_SCHEMA = f"snapshot_id BIGINT, {_GAME_FIELDS}, ts TIMESTAMP"
LEGACY_SNAPSHOTS_SCHEMA = f"row_id BIGINT, {_GAME_FIELDS}, ts STRING"
