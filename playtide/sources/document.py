"""Parallel writer and reader for the dashboard, stored as one compact JSON document.

The document is ``{updated_at, categories: {category: {label, total_games, games}}}``, with every
rule in display order and its games sorted by player count. No row or task has to hold the whole
document or a whole category: each game is a JSON fragment, and tasks write sorted ranges of them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtide.functions.times import as_utc
from playtide.scale.joins import broadcast_if_small
from playtide.scale.shared import cut_lineage
from playtide.sources.files import StagingFolder
from playtide.sources.game_lines import RECORD_SCHEMA, build_record_columns

# Quotes inside JSON strings are escaped, so these match only at record boundaries.
_RECORD_START = '{"place_id":'
_RECORD_END_PATTERN = r'\],"url":"(?:[^"\\]|\\.)*+"\}'
_OUTLINE_SCHEMA = "updated_at STRING, categories MAP<STRING, STRUCT<label STRING, total_games BIGINT>>"


def write_dashboard(
    metrics: DataFrame, rules: DataFrame, updated_at: datetime, path: str
) -> int:
    """Overwrite the dashboard document and return its size in bytes.

    ``metrics`` is read several times, so pass a stored or checkpointed DataFrame.
    """
    spark = metrics.sparkSession
    fragments_df = _build_json_fragments(metrics, rules)
    header = f'{{"updated_at":"{as_utc(updated_at).isoformat()}","categories":{{'
    with StagingFolder(spark, path) as staging:
        # The text writer ends each row with a separator, so use it as the fragment's closing brace.
        fragments_df.write.text(staging.path, compression="none", lineSep="}")
        staging.write_text("head", header)
        staging.write_text("tail", "}}")
        part_files = sorted(
            staging.find("part-*"), key=lambda name: int(name.split("-")[1])
        )
        return staging.publish_file(["head", *part_files, "tail"])


def _build_json_fragments(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Build ordered JSON fragments for each game and category ending, omitting the final brace."""
    headers_df = cut_lineage(_build_category_headers(metrics, rules))
    games_df = metrics.join(broadcast_if_small(headers_df), "category")
    record_json = F.to_json(
        F.struct(*build_record_columns()), {"ignoreNullFields": "false"}
    )
    # Each category's row with a null place_id sorts last and closes the games array.
    fragment = F.concat(
        F.expr(
            "IF(place_id <=> first_place_id, opening, IF(place_id IS NULL, '', ','))"
        ),
        F.when(F.isnull("place_id"), "]").otherwise(
            F.regexp_replace(record_json, r"\}\z", "")
        ),
    )
    return (
        games_df.unionByName(headers_df, allowMissingColumns=True)
        .orderBy("ordinal", "category", F.desc_nulls_last("players"), "place_id")
        .select(fragment)
    )


def _build_category_headers(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule with its category's opening JSON text and first game's place ID."""
    category_stats_df = metrics.groupBy("category").agg(
        F.count("*").alias("total_games"),
        F.min_by("place_id", F.struct(-F.col("players"), "place_id")).alias(
            "first_place_id"
        ),
    )
    metadata = F.struct("label", F.zeroifnull("total_games").alias("total_games"))
    category_json = F.regexp_extract(
        F.to_json(F.create_map("category", metadata)), r"(?s)\{(.*)\}\}", 1
    )
    # Escape a category named place_id so it is not mistaken for the start of a record.
    category_json = F.regexp_replace(
        category_json, r'\A"place_id"', r'"place\\u005fid"'
    )
    first_category = rules.agg(
        F.min_by("category", F.struct("ordinal", "category"))
    ).scalar()
    separator = F.when(F.col("category") == first_category, "").otherwise(",")
    header = F.concat(separator, category_json, F.lit(',"games":['))
    return rules.join(category_stats_df, "category", "left").select(
        "ordinal", "category", "first_place_id", header.alias("opening")
    )


def read_dashboard(spark: SparkSession, path: str, top: int | None = None) -> DataFrame:
    """Read ``write_dashboard`` output into one row per game, with its position in the document.

    An empty category yields one row with ``game_pos`` 0. ``history`` remains a JSON string.
    ``top`` limits the number of games parsed per category. Game rows are never shuffled: the first
    pass counts the games in each file split, and the second derives positions from those counts.
    """
    # The first fragment is the document header. Every other fragment starts with a game record.
    fragments_df = spark.read.text(path, lineSep=_RECORD_START).selectExpr(
        "value AS text",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() id",
    )
    splits_df = cut_lineage(_summarise_splits(fragments_df))
    categories_df = cut_lineage(_parse_categories(splits_df))
    header_columns = ("updated_at", "category", "category_pos", "label", "total_games")
    list_no_expr = (
        "lists_before + size(filter(list_starts, start -> start < id + shift))"
    )
    games_df = (
        fragments_df.join(broadcast_if_small(splits_df.drop("outline")), "split")
        .withColumn("list_no", F.expr(list_no_expr))
        .join(broadcast_if_small(categories_df.filter("total_games > 0")), "list_no")
        .withColumn("game_pos", F.expr("id + shift - games_before"))
        .filter("true" if top is None else f"game_pos <= {top}")
        # The parser stops at the end of the record and ignores any trailing text.
        .withColumn(
            "game", F.from_json(F.concat(F.lit(_RECORD_START), "text"), RECORD_SCHEMA)
        )
        .select(*header_columns, "game_pos", "game.*")
    )
    empty_categories_df = categories_df.filter("total_games = 0").selectExpr(
        *header_columns, "0L AS game_pos"
    )
    return cut_lineage(games_df).unionByName(
        empty_categories_df, allowMissingColumns=True
    )


def _summarise_splits(fragments_df: DataFrame) -> DataFrame:
    """Compute each file split's ID-to-game-number offset (``shift``) and games array start positions.

    ``outline`` holds the JSON text outside those arrays, so its size depends only on the rules.
    """
    trailing_text = F.regexp_extract("text", f"(?s){_RECORD_END_PATTERN}(.*)", 1)
    outline_text = F.when(F.col("text").startswith("{"), F.col("text")).otherwise(
        trailing_text
    )
    boundary_marker = F.when(
        ~F.col("text").endswith(","), F.struct("id", outline_text.alias("text"))
    )
    preceding_window = Window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        fragments_df.groupBy("split")
        .agg(
            F.count("*").alias("size"),
            F.min("id").alias("first_id"),
            F.sort_array(F.collect_list(boundary_marker)).alias("marks"),
        )
        .withColumn(
            "shift",
            F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first_id"),
        )
        .selectExpr(
            "split",
            "shift",
            "array_join(marks.text, '') AS outline",
            "transform(filter(marks, m -> endswith(m.text, '[')), m -> m.id + shift) list_starts",
        )
        .withColumn(
            "lists_before",
            F.zeroifnull(F.sum(F.size("list_starts")).over(preceding_window)),
        )
    )


def _parse_categories(splits_df: DataFrame) -> DataFrame:
    """Parse the JSON outline into one row per category."""
    sorted_splits = F.sort_array(
        F.collect_list(F.struct("split", "outline", "list_starts"))
    )
    preceding_lists_expr = """
        size(filter(map_values(document.categories), (c, i) -> i < index AND c.total_games > 0))
    """
    return (
        splits_df.filter("outline <> ''")
        .agg(
            F.from_json(
                F.array_join(sorted_splits["outline"], ""), _OUTLINE_SCHEMA
            ).alias("document"),
            F.flatten(sorted_splits["list_starts"]).alias("starts"),
        )
        .select(
            "*",
            F.posexplode("document.categories").alias("index", "category", "heading"),
        )
        .selectExpr(
            "document.updated_at",
            "category",
            "index + 1 AS category_pos",
            "heading.*",
            f"{preceding_lists_expr} + 1 AS list_no",
            f"get(starts, {preceding_lists_expr}) AS games_before",
        )
    )
