"""Game title analysis: trending terms, name history and player lift after a rename."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.text import title_terms
from playtide.functions.times import add_hours, calendar_window, utc_date, utc_week
from playtide.operators.rules import get_distinct_keywords
from playtide.operators.samples import get_row_key_columns, samples
from playtide.scale.chunks import ChunkedWindow, min_aggregate, sum_aggregate
from playtide.scale.joins import join_lookup
from playtide.scale.ranking import top_k
from playtide.scale.shared import cut_lineage
from playtide.schemas import SERIES_KEY


def _get_samples_with_official_names(snapshots: DataFrame) -> DataFrame:
    """Return samples enriched with details. Others use the catalog name, which may differ."""
    enriched = samples(snapshots).filter("visits IS NOT NULL")
    return enriched.select(*SERIES_KEY, "ts", "name", "player_count")


def rising_title_terms(snapshots: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank title terms per week by the week-over-week increase in games using them."""
    titles = cut_lineage(
        samples(snapshots)
        .select("place_id", utc_week("ts").alias("week_start"), "name")
        .distinct()
    )
    comparable_weeks = titles.select(
        F.date_add("week_start", 7).alias("week_start")
    ).distinct()
    previous_week = calendar_window("term", day="week_start").rangeBetween(-7, -7)
    return (
        titles.withColumn("term", F.explode(title_terms("name")))
        .groupBy("week_start", "term")
        .agg(F.count_distinct("place_id").alias("games"))
        .withColumn(
            "previous_games", F.zeroifnull(F.first("games").over(previous_week))
        )
        .withColumn("gain", F.expr("games - previous_games"))
        .filter("gain > 0")
        .transform(top_k, ["week_start"], [F.desc("gain"), "term"], top_n)
        .join(comparable_weeks, "week_start", "left_semi")
    )


def frequent_terms(
    catalog: DataFrame, rules: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return title terms with a relative frequency of at least ``min_share``, flagging keywords.

    Titles repeat across polls, so each distinct title is tokenized once and weighted by its
    count. This makes exact counts cheaper than feeding every occurrence to a sketch.
    """
    terms = cut_lineage(
        catalog.groupBy("name")
        .agg(F.count("*").alias("entries"))
        .withColumn("term", F.explode(title_terms("name")))
        .groupBy("term")
        .agg(F.sum("entries").alias("entries"))
    )
    keywords = get_distinct_keywords(rules).selectExpr(
        "keyword AS term", "true AS is_keyword"
    )
    return (
        terms.filter(
            F.col("entries") >= min_share * terms.agg(F.sum("entries")).scalar()
        )
        .join(keywords.distinct(), "term", "left")
        .fillna({"is_keyword": False})
    )


def build_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each series' official name, with numbered versions."""
    versions = ChunkedWindow(snapshots, _get_samples_with_official_names).stretches(
        watched="name",
        continues=lambda previous, name: previous == name,
        folds={
            "name": min_aggregate("name"),
            "valid_from": min_aggregate("ts"),
            "samples": sum_aggregate(F.lit(1)),
        },
    )
    versions = cut_lineage(versions.withColumnRenamed("stretch", "version"))
    end_times = versions.selectExpr(
        *SERIES_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, [*SERIES_KEY, "version"], "left").select(
        "category", "place_id", "version", "name", "valid_from", "valid_to", "samples"
    )


def rename_lift(snapshots: DataFrame, hours: int = 72) -> DataFrame:
    """Compare a series' mean player count in the ``hours`` before and after each rename.

    A range join would read a sample once per nearby rename. Instead, three marker rows per
    rename are sorted with the samples, and the means come from differences of running totals.
    """

    def get_valid_samples(df: DataFrame) -> DataFrame:
        return _get_samples_with_official_names(df).filter("player_count > 0")

    renames = cut_lineage(
        ChunkedWindow(snapshots, get_valid_samples)
        .with_previous({"old_name": "name"})
        .filter("name <> old_name")
        .selectExpr(*SERIES_KEY, "struct(ts, old_name, name AS new_name) AS rename")
    )
    markers = renames.selectExpr("*", "explode(array(-1L, 0L, 1L)) AS side").withColumn(
        "ts", add_hours("rename.ts", F.col("side") * hours)
    )
    running_totals = {
        "players": sum_aggregate("player_count"),
        "samples": sum_aggregate(F.expr("int(side IS NULL)")),
    }

    def build_timeline(df: DataFrame) -> DataFrame:
        return (
            get_valid_samples(df)
            .drop("name")
            .unionByName(markers, allowMissingColumns=True)
        )

    def mean_between(start: int, end: int) -> Column:
        sign = f"CASE side WHEN {end} THEN 1 WHEN {start} THEN -1 END"
        return F.expr(f"try_divide(sum({sign} * players), sum({sign} * samples))")

    # Drop days outside the rename windows before sorting; they cancel out of every difference.
    window_days = F.sequence(
        *(utc_date(add_hours("rename.ts", offset)) for offset in (-hours, hours))
    )
    required_days = renames.select(
        *SERIES_KEY, F.explode(window_days).alias("day")
    ).distinct()
    with_day = snapshots.withColumn("day", utc_date("ts"))
    pruned = join_lookup(
        with_day,
        required_days,
        [*SERIES_KEY, "day"],
        salt_by=get_row_key_columns(with_day),
    )
    return (
        # Markers have a null player_count, so they sort before samples with the same timestamp.
        ChunkedWindow(pruned, build_timeline)
        .fold_earlier(running_totals, then_by=["player_count"])
        .filter("side IS NOT NULL")
        .groupBy(*SERIES_KEY, "rename")
        .agg(
            mean_between(-1, 0).alias("before_players"),
            mean_between(0, 1).alias("after_players"),
        )
        .selectExpr(
            "category",
            "place_id",
            "rename.*",
            "before_players",
            "after_players",
            "after_players / before_players AS lift",
        )
    )
