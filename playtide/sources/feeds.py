"""Parse the three landed feeds of raw HTTP responses into typed rows.

Responses may be duplicated, failed, retried or truncated. A bad response drops only its own rows,
and a malformed entry does not affect the rest of its response.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.responses import (
    evaluate_once,
    parse_json_object,
    is_http_success,
)
from playtide.functions.times import from_micros
from playtide.scale.joins import broadcast_if_small

_SIMPLE_LOOKUP_PATTERN = r'\A\{"universeId":([1-9][0-9]*)\}\z'
_DETAIL_FIELDS = (
    "id BIGINT, name STRING, playing BIGINT, visits BIGINT, favoritedCount BIGINT"
)

# An entry is "<place id>": [name, players, ...]. The first failed check sets the reject reason.
_ENTRY_REJECT_REASON_SQL = r"""
    CASE WHEN NOT entry_key RLIKE r'\A[0-9]{1,18}\z' THEN 'bad_key'
         WHEN slots IS NULL THEN 'not_array'
         WHEN size(slots) < 2 THEN 'too_short'
         WHEN schema_of_variant(slots[0]) IS DISTINCT FROM 'STRING' THEN 'bad_name'
         WHEN schema_of_variant(slots[1]) IS DISTINCT FROM 'BIGINT' THEN 'bad_count'
    END
"""


class Feeds(NamedTuple):
    """Landed catalog polls, universe lookups and detail batches, linked by ``run_ts``."""

    polls: DataFrame
    lookups: DataFrame
    batches: DataFrame

    def of_runs(self, runs: DataFrame) -> Feeds:
        """Filter each feed to the ``run_ts`` values in a materialized, non-empty DataFrame.

        The timestamp range is pushed down to the scans, so older files are skipped.
        """
        bounds = runs.selectExpr(
            "min(unix_micros(run_ts))", "max(unix_micros(run_ts))"
        ).first()
        in_range = F.col("run_ts").between(*map(from_micros, bounds))
        run_keys = broadcast_if_small(runs.select("run_ts"))
        return Feeds(
            *(
                feed.filter(in_range).join(run_keys, "run_ts", "left_semi")
                for feed in self
            )
        )


def _parse_catalog(body_col: str) -> Column:
    """Parse a catalog in one pass, falling back to per-entry parsing if any entry fails."""

    def parse_entries(catalog: Column) -> Column:
        games = F.transform_values(
            catalog["games"], lambda _, text: F.try_parse_json(text)
        )
        return catalog.withField("games", games)

    fallback = evaluate_once(
        parse_json_object(body_col, "games MAP<STRING, STRING>"), parse_entries
    )
    return evaluate_once(
        parse_json_object(body_col, "games MAP<STRING, VARIANT>"),
        lambda parsed: F.when(parsed["games"].isNotNull(), parsed).otherwise(fallback),
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and add the parsed ``games`` map, or a ``failure`` reason if unreadable.

    The output is partitioned by ``run_ts``, so ranking within a poll needs no extra shuffle.
    """
    failure = F.when(is_http_success(), "bad_json").otherwise("http_error")
    return (
        polls.dropDuplicates(["run_ts"])
        # Wrapping the parse in explode stops Catalyst from repeating it in each downstream filter.
        .withColumn(
            "catalog",
            F.explode(F.array(F.when(is_http_success(), _parse_catalog("body")))),
        ).select(
            *polls.columns,
            "catalog.games",
            F.when(F.isnull("catalog"), failure).alias("failure"),
        )
    )


def get_poll_outcomes(parsed: DataFrame) -> DataFrame:
    """Return each parsed poll's ``failed`` flag and entry count, including malformed entries."""
    return parsed.selectExpr(
        "run_ts",
        "failure IS NOT NULL AS failed",
        "CAST(coalesce(array_size(map_keys(games)), 0) AS BIGINT) AS catalog_rows",
    )


def _validate_entries(parsed: DataFrame) -> DataFrame:
    """Explode ``games`` in source order, adding a reject ``reason`` to malformed entries.

    A poll with no entries yields one row with a null ``source_pos``.
    """
    entry_fields = F.struct(
        F.expr(_ENTRY_REJECT_REASON_SQL).alias("reason"),
        F.expr("try_cast(get(slots, 0) AS STRING)").alias("name"),
        F.expr("try_cast(get(slots, 1) AS BIGINT)").alias("players"),
    )
    return (
        parsed.select(
            "*", F.posexplode_outer("games").alias("source_pos", "entry_key", "entry")
        )
        .withColumn("slots", F.expr("try_cast(entry AS ARRAY<VARIANT>)"))
        .select("*", F.inline(F.array(entry_fields)))
    )


def scan_catalog(polls: DataFrame) -> DataFrame:
    """Flatten the readable polls into one row per well-formed entry.

    ``source_pos`` is the entry's position in the response, used downstream as a tiebreaker.
    """
    return filter_valid_entries(
        get_listed_places(parse_polls(polls.filter(is_http_success())))
    )


def filter_valid_entries(listed_places: DataFrame) -> DataFrame:
    """Drop malformed entries from the output of ``get_listed_places``."""
    return listed_places.filter("NOT is_malformed").drop("is_malformed")


def get_listed_places(parsed: DataFrame) -> DataFrame:
    """Return one row per place in each parsed poll, flagging bad entries with ``is_malformed``."""
    return (
        _validate_entries(parsed)
        .filter("source_pos IS NOT NULL AND reason IS DISTINCT FROM 'bad_key'")
        .selectExpr(
            "run_ts",
            "feed_id",
            "try_cast(entry_key AS BIGINT) AS place_id",
            "IF(reason IS NULL, name, NULL) AS name",
            "IF(reason IS NULL, players, NULL) AS players",
            "CAST(source_pos AS BIGINT) AS source_pos",
            "reason IS NOT NULL AS is_malformed",
        )
    )


def scan_rejects(polls: DataFrame) -> DataFrame:
    """Return the polls and entries that ``scan_catalog`` rejects, with a reason and ``content``.

    An unreadable poll yields one row at position -1.
    """
    parsed = parse_polls(polls).selectExpr(
        "run_ts",
        "feed_id",
        "games",
        "failure",
        "IF(failure IS NULL, NULL, body) AS body",
    )
    return (
        _validate_entries(parsed)
        .filter(
            "failure IS NOT NULL OR (source_pos IS NOT NULL AND reason IS NOT NULL)"
        )
        .selectExpr(
            "run_ts",
            "feed_id",
            "CAST(coalesce(source_pos, -1) AS BIGINT) AS source_pos",
            "entry_key",
            "coalesce(failure, reason) AS reason",
            "coalesce(body, to_json(entry)) AS content",
        )
    )


def resolve_lookups(lookups: DataFrame) -> DataFrame:
    """Resolve each lookup from its first successful attempt, even if it has no universe ID.

    Bodies are parsed first, so only numeric values are shuffled. Nearly all share one exact format,
    which a regex extracts several times faster than the JSON parser used as the fallback.
    """
    universe_id = F.coalesce(
        F.regexp_extract("body", _SIMPLE_LOOKUP_PATTERN, 1).try_cast("long"),
        parse_json_object("body", "universeId BIGINT")["universeId"],
    )
    return (
        lookups.filter(is_http_success())
        .select("run_ts", "place_id", "attempt", universe_id.alias("universe_id"))
        .groupBy("run_ts", "place_id")
        .agg(
            F.nullifzero(F.min_by("universe_id", "attempt")).alias("universe_id"),
            F.min("attempt").alias("attempt"),
        )
    )


def scan_id_map(lookups: DataFrame) -> DataFrame:
    """Return the place-to-universe mappings resolved in each poll."""
    return resolve_lookups(lookups).filter("universe_id IS NOT NULL")


def _parse_records(body_col: str) -> Column:
    """Parse a batch in one pass, falling back to per-record parsing if any element is invalid."""
    return F.coalesce(
        parse_json_object(body_col, f"data ARRAY<STRUCT<{_DETAIL_FIELDS}>>")["data"],
        F.transform(
            parse_json_object(body_col, "data ARRAY<STRING>")["data"],
            lambda record: parse_json_object(record, _DETAIL_FIELDS),
        ),
    )


def parse_detail_records(batches: DataFrame) -> DataFrame:
    """Flatten each batch's first successful attempt into records, with their arrival order.

    Bodies are parsed first to avoid shuffling the many unused fields.
    """
    responses = (
        batches.filter(is_http_success())
        .select(
            "run_ts", "batch_no", "attempt", _parse_records("body").alias("records")
        )
        .groupBy("run_ts", "batch_no")
        .agg(F.min_by("records", "attempt").alias("records"))
    )
    return (
        responses.select("*", F.posexplode("records").alias("position", "record"))
        .filter("record.id IS NOT NULL")
        .selectExpr(
            "run_ts",
            "record.id AS universe_id",
            "record.name",
            "record.playing",
            "record.visits",
            "record.favoritedCount AS favorites",
            "batch_no",
            "position",
        )
    )


def dedupe_details(records: DataFrame) -> DataFrame:
    """Keep the last record received per poll and universe, with the count before deduplication."""
    record = F.struct("name", "playing", "visits", "favorites", "batch_no")
    return (
        records.groupBy("universe_id", "run_ts")
        .agg(
            F.max_by(record, F.struct("batch_no", "position")).alias("last"),
            F.count("*").alias("records"),
        )
        .select("run_ts", "universe_id", "last.*", "records")
    )


def scan_details(batches: DataFrame) -> DataFrame:
    """Return the official details of each universe in each poll."""
    return dedupe_details(parse_detail_records(batches))
