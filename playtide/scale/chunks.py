"""Skew-resistant window functions over time series of any length.

A window partitioned by series sorts a whole series in one task, and a continuously polled game
can account for a third of the store. ``ChunkedWindow`` splits only these hot series, at minute
boundaries, into chunks of roughly equal size. Each chunk receives the state it needs from preceding
chunks: their last few rows, or a running aggregate. All other series stay unsplit, as chunk 0.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtide.functions.times import MICROS_PER_MINUTE, time_bucket_index
from playtide.scale.joins import broadcast_if_small, find_hot_keys
from playtide.scale.limits import CHUNK_ROWS
from playtide.scale.shared import cut_lineage
from playtide.schemas import SERIES_KEY

CHUNK_COLUMN = "_chunk"


class MergeableAggregate(NamedTuple):
    """An aggregate that can be computed by merging partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable aggregate for the maximum of ``value``."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable aggregate for the minimum of ``value``."""
    return MergeableAggregate(value, F.min, F.least)


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable aggregate for the sum of ``value``."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def _build_aggregate_columns(folds: Mapping[str, MergeableAggregate]) -> list[Column]:
    return [agg.aggregate(agg.value).alias(name) for name, agg in folds.items()]


class ChunkedWindow:
    """Evaluates window functions in chunks, with the same results as one window per series.

    ``prepare`` transforms ``df`` into the window's input rows, which are ordered by ``ts``. It must
    treat each series independently, and is a function so that chunk boundaries can be planned by
    preparing only the hot series. ``series`` lists the key columns that identify a series.
    """

    def __init__(
        self,
        df: DataFrame,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        series: Sequence[str] = SERIES_KEY,
    ):
        self._series = list(series)
        hot_keys_df = find_hot_keys(df, series)

        def filter_hot_series(input_df: DataFrame) -> DataFrame:
            return input_df.join(hot_keys_df, self._series, "left_semi")

        self._rows = prepare(df)
        self._long_rows = filter_hot_series(prepare(filter_hot_series(df)))
        self._chunk_rows = CHUNK_ROWS.of(df.sparkSession)

    def look_back(
        self,
        max_lag: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform(df, window)``, which may look up to ``max_lag`` rows back in a series.

        ``transform`` must pass unknown columns through. ``within`` lists additional columns to
        partition each series by.
        """
        keys = [*self._series, *within]
        window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy("ts")
        return _drop_overlap_rows(transform(self._split(keys, overlap=max_lag), window))

    def with_previous(
        self, columns: Mapping[str, str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Add values from the series' previous row. ``columns`` maps new names to existing ones."""

        def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: F.lag(source).over(window) for name, source in columns.items()}
            )

        return self.look_back(1, add_lag_columns, within)

    def with_next(self, columns: Mapping[str, str]) -> DataFrame:
        """Add values from the series' next row. ``columns`` maps new names to existing ones."""
        window = Window.partitionBy(*self._series, CHUNK_COLUMN).orderBy("ts")
        lead_columns = {
            name: F.lead(source).over(window) for name, source in columns.items()
        }
        return _drop_overlap_rows(
            self._split(self._series, overlap=1, newest_first=True).withColumns(
                lead_columns
            )
        )

    def fold_earlier(
        self,
        folds: Mapping[str, MergeableAggregate],
        then_by: Sequence[str] = (),
        newest_first: bool = False,
    ) -> DataFrame:
        """Add each aggregate in ``folds`` over the series' preceding rows, excluding the current row.

        ``then_by`` breaks timestamp ties. With ``newest_first``, later rows are aggregated instead.
        """
        preceding_window = (
            Window.partitionBy(*self._series, CHUNK_COLUMN)
            .orderBy(F.desc("ts") if newest_first else "ts", *then_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_aggs = {
            name: agg.merge(
                F.col(name), agg.aggregate(agg.value).over(preceding_window)
            )
            for name, agg in folds.items()
        }
        chunked_df = self._split(self._series, folds=folds, newest_first=newest_first)
        return _drop_overlap_rows(chunked_df.withColumns(running_aggs))

    def stretches(
        self,
        watched: str,
        continues: Callable[[Column, Column], Column],
        folds: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """Aggregate each run of consecutive rows in a series, numbered from 1 in ``stretch``.

        A row extends the current run if ``continues(previous, current)`` is true for the
        ``watched`` column. Aggregates in ``folds`` can also use that column's ``previous`` value.
        """
        chunk_keys = [*self._series, CHUNK_COLUMN]
        chunk_window = Window.partitionBy(*chunk_keys).orderBy("ts")
        start_flag = F.when(continues(F.col("previous"), F.col(watched)), 0).otherwise(
            1
        )
        cumulative_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        partial_aggs_df = cut_lineage(
            self._split(self._series, overlap=1)
            .withColumn("previous", F.lag(watched).over(chunk_window))
            .filter("NOT _borrowed")
            .withColumn("_started", F.sum(start_flag).over(cumulative_window))
            .groupBy(*chunk_keys, "_started")
            .agg(*_build_aggregate_columns(folds))
        )
        preceding_runs = F.sum(F.max("_started")).over(
            _preceding_chunks_window(self._series)
        )
        offsets_df = partial_aggs_df.groupBy(*chunk_keys).agg(
            F.zeroifnull(preceding_runs).alias("_before")
        )
        return (
            partial_aggs_df.join(offsets_df, chunk_keys)
            .groupBy(*self._series, F.expr("_before + _started").alias("stretch"))
            .agg(*(agg.aggregate(name).alias(name) for name, agg in folds.items()))
        )

    def _split(
        self,
        keys: list[str],
        overlap: int = 0,
        folds: Mapping[str, MergeableAggregate] | None = None,
        newest_first: bool = False,
    ) -> DataFrame:
        """Assign each row a ``_chunk`` and add the ``folds`` aggregates over all preceding chunks.

        At least the last ``overlap`` rows of a chunk are copied to the next, flagged ``_borrowed``.
        Boundaries are planned on one row per minute, so the time span bounds that window's size.
        """
        folds = folds or {}
        minute = time_bucket_index("ts", MICROS_PER_MINUTE)
        minute = (-minute if newest_first else minute).alias("_minute")
        minute_stats_df = self._long_rows.groupBy(*keys, minute).agg(
            F.count("*").alias("_rows"), *_build_aggregate_columns(folds)
        )

        # A new half chunk starts once the running count passes a multiple of `half_size`. A busy
        # minute can leave one half nearly empty, but two consecutive halves always exceed `half_size`
        # rows. Every chunk can therefore supply the overlap, which crosses only one boundary.
        half_size = max(self._chunk_rows // 2, overlap, 1)
        series_window = Window.partitionBy(*keys)
        cumulative_window = series_window.orderBy("_minute").rowsBetween(
            Window.unboundedPreceding, 0
        )
        chunk_order_window = series_window.orderBy(CHUNK_COLUMN)
        remaining_rows = F.max("_through").over(chunk_order_window) - F.col("_through")
        preceding_aggs = {
            name: agg.aggregate(name).over(_preceding_chunks_window(keys))
            for name, agg in folds.items()
        }
        chunk_map_df = (
            minute_stats_df.withColumn(
                "_through", F.sum("_rows").over(cumulative_window)
            )
            .withColumn("_half", F.expr(f"(_through - _rows) DIV {half_size}"))
            .withColumn(
                CHUNK_COLUMN,
                F.ceil(F.dense_rank().over(series_window.orderBy("_half")) / 2),
            )
            .withColumns({"_lent": remaining_rows < overlap, **preceding_aggs})
            .withColumn(
                "_borrowed",
                F.expr("explode(IF(_lent, array(false, true), array(false)))"),
            )
            .withColumn(
                CHUNK_COLUMN, F.col(CHUNK_COLUMN) + F.col("_borrowed").cast("int")
            )
            .select(*keys, "_minute", CHUNK_COLUMN, "_borrowed", *folds)
        )
        return (
            self._rows.select("*", minute)
            .join(
                broadcast_if_small(cut_lineage(chunk_map_df)),
                [*keys, "_minute"],
                "left",
            )
            .drop("_minute")
            .fillna({CHUNK_COLUMN: 0, "_borrowed": False})
        )


def _drop_overlap_rows(chunked_df: DataFrame) -> DataFrame:
    return chunked_df.filter("NOT _borrowed").drop(CHUNK_COLUMN, "_borrowed")


def _preceding_chunks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(CHUNK_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
