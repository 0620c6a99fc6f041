"""Compute point-in-time daily top movers for every run of every category.

Joining every run to every series would scale quadratically when runs are frequent. Instead, each
sample is assigned the *span* of consecutive runs for which it is the latest in its series. Each
span is split into aligned blocks of 1, 2, 4, ... runs, as in a segment tree, and only the top
movers of each block are expanded to its runs. A run belongs to one block of each size, so the
algorithm is O(n log n) and the result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.times import utc_date
from playtide.operators.movers import (
    TOP_MOVERS,
    compute_daily_baselines,
    rank_movers,
    with_baselines,
    with_growth,
)
from playtide.operators.samples import samples
from playtide.scale.chunks import ChunkedWindow
from playtide.scale.joins import (
    broadcast_if_small,
    repartition_by_keys,
    join_lookup,
    split_by_hot_keys,
    count_rows_by_key,
)
from playtide.scale.ranking import with_rank
from playtide.scale.shared import cut_lineage
from playtide.schemas import SAMPLE_KEY, SERIES_KEY

_RUN_KEY = ["ts", "category"]
_LEAD_COLUMNS = {"next_day": "day", "next_run": "run"}

# At each level, blocks `[low, high)` of 2**level runs are fully contained in the span.
# A block at either edge is emitted only if it cannot be merged into a block of the next level.
_RUN_BLOCKS_SQL = """
    flatten(transform(
        transform(
            sequence(0, int(log2(end_run - first_run + 0.5))),
            level -> named_struct(
                'level', level,
                'low', shiftright(first_run - 1, level) + 1,
                'high', shiftright(end_run, level))),
        edges -> transform(
            array_compact(array(
                IF(edges.low < edges.high AND edges.low % 2 = 1, edges.low, NULL),
                IF(edges.low < edges.high AND edges.high % 2 = 1, edges.high - 1, NULL))),
            block -> named_struct(
                'block_start', shiftleft(block, edges.level),
                'block_end', shiftleft(block + 1, edges.level)))))
"""


class SplitSeries(NamedTuple):
    """Short series that fit in one task, their row counts per run, and the remaining long series."""

    short: DataFrame
    short_runs: DataFrame
    long: DataFrame

    def times(self) -> DataFrame:
        """Return every ``(ts, category)`` pair at least once, without rescanning the short series."""
        return self.short_runs.select(*_RUN_KEY).union(self.long.select(*_RUN_KEY))


def split_series_by_length(snapshots: DataFrame) -> SplitSeries:
    """Split series by length, for reuse in both run numbering and mover ranking.

    A row with a null ``place_id`` belongs to no series, but its timestamp still counts as a run.
    """
    short_series, long_series = split_by_hot_keys(
        snapshots.dropna(subset=_RUN_KEY), SERIES_KEY
    )
    return SplitSeries(
        short_series.dropna(subset=SERIES_KEY),
        count_rows_by_key(short_series, _RUN_KEY),
        long_series,
    )


def number_runs(snapshots: DataFrame) -> DataFrame:
    """Number each category's runs (distinct timestamps) from 0 within each UTC day."""
    runs = snapshots.select("category", utc_date("ts").alias("day"), "ts").distinct()
    ranked_runs = with_rank(runs, ["category", "day"], ["ts"], "run")
    return ranked_runs.withColumn("run", F.col("run") - 1)


def _build_short_series_points(
    snapshots: DataFrame, counts_by_run: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add the run number, baselines and next sample's run to each sample, after a single shuffle.

    Most runs come from a few frequently sampled series, so the lookup is limited to the runs that
    occur in the short series.
    """
    short_series_runs = runs.join(
        broadcast_if_small(counts_by_run.select(*_RUN_KEY)), _RUN_KEY, "left_semi"
    )
    points = samples(repartition_by_keys(snapshots, SERIES_KEY, census=counts_by_run))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    return (
        join_lookup(
            points,
            short_series_runs,
            _RUN_KEY,
            census=counts_by_run,
            salt_by=["place_id"],
        )
        .withColumns(
            {
                target: F.lead(source).over(series_window)
                for target, source in _LEAD_COLUMNS.items()
            }
        )
        .transform(with_baselines)
    )


def _build_long_series_points(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the run number, baselines and next sample's run for series too long for one task."""
    samples_with_runs = join_lookup(
        samples(snapshots), runs, _RUN_KEY, census=snapshots, salt_by=["place_id"]
    )
    points = cut_lineage(
        samples_with_runs.select(*SAMPLE_KEY, "day", "run", "name", "player_count")
    )
    baselines = compute_daily_baselines(points).drop("high")
    return join_lookup(
        ChunkedWindow(points).with_next(_LEAD_COLUMNS),
        baselines,
        [*SERIES_KEY, "day"],
        census=points,
    )


def _compute_run_spans(series: SplitSeries, runs: DataFrame) -> DataFrame:
    """Compute, per day, the run range ``[first_run, end_run)`` in which each sample is the latest.

    A sample is valid until the next one in its series, and at most through the following day.
    """
    # Safe to broadcast: the size is bounded by the number of categories and days.
    daily_run_counts = F.broadcast(
        runs.groupBy("category", "day").agg(F.count("*").alias("day_end"))
    )
    # The following day's period starts on the sample's own day, so its baseline is `opening`.
    stack_days_sql = (
        "stack(2, day, baseline, run, day + 1, opening, 0L) AS (day, old, first_run)"
    )
    columns = (*SAMPLE_KEY, "name", "player_count", *_LEAD_COLUMNS, stack_days_sql)
    return (
        _build_short_series_points(series.short, series.short_runs, runs)
        .selectExpr(*columns)
        .union(_build_long_series_points(series.long, runs).selectExpr(*columns))
        .filter("old.ts < ts AND (next_day IS NULL OR next_day >= day)")
        .join(daily_run_counts, ["category", "day"])
        .selectExpr(
            *SERIES_KEY,
            "day",
            "first_run",
            "IF(next_day = day, next_run, day_end) AS end_run",
            "name",
            "player_count AS players",
            "old.player_count AS old_players",
        )
        .filter("first_run < end_run")
    )


def rank_movers_by_run(
    snapshots: DataFrame | SplitSeries, runs: DataFrame, top_n: int = TOP_MOVERS
) -> DataFrame:
    """Rank daily movers as of each run. ``runs`` comes from ``number_runs`` on the same snapshots."""
    series = (
        snapshots
        if isinstance(snapshots, SplitSeries)
        else split_series_by_length(snapshots)
    )
    category_day_key = ["category", "day"]
    return (
        _compute_run_spans(series, runs)
        .transform(with_growth)
        .selectExpr("*", f"inline({_RUN_BLOCKS_SQL})")
        .transform(rank_movers, ["block_start", "block_end", *category_day_key], top_n)
        .selectExpr("*", "explode(sequence(block_start, block_end - 1)) AS run")
        .transform(rank_movers, ["run", *category_day_key], top_n)
        .join(runs.withColumnRenamed("ts", "as_of"), ["run", *category_day_key])
        .drop("run", "day")
    )
