"""Ranks and running totals within groups of any size.

A plain window sorts each group in one task. When there is no limit to push down, these functions
range-partition the rows, compute within each partition, and add an offset for preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtide.scale.joins import join_lookup
from playtide.scale.shared import cut_lineage

SortOrder = Sequence[Column | str]


def top_k(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a map task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= k)


def _preceding_ranges_window(groups: Sequence[str]) -> WindowSpec:
    """Return a window over preceding ranges, one row each, bounded by the shuffle partition count."""
    return (
        Window.partitionBy(*groups)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition_and_sort(
    rows: DataFrame, groups: Sequence[str], order: SortOrder
) -> DataFrame:
    """Sort the rows, adding the partition ID as ``_range`` and a consecutive ``_position`` in it.

    Range boundaries are sampled, so the checkpoint ensures all readers see the same partitioning.
    """
    return cut_lineage(
        rows.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .selectExpr(
            "*",
            "spark_partition_id() _range",
            "monotonically_increasing_id() _position",
        )
    )


def with_rank(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add a 1-based rank within each group. With no group columns the rank is global.

    ``order`` must have no ties within a group, and group columns must not be null.
    """
    if not groups:
        return with_rank(rows.withColumn("_all", F.lit(0)), ["_all"], order, name).drop(
            "_all"
        )

    sorted_df = _range_partition_and_sort(rows, groups, order)
    range_keys = [*groups, "_range"]
    preceding_count = F.zeroifnull(
        F.sum(F.count("*")).over(_preceding_ranges_window(groups))
    )
    offsets_df = sorted_df.groupBy(*range_keys).agg(
        (preceding_count - F.min("_position")).alias("_shift")
    )
    return join_lookup(sorted_df, offsets_df, range_keys).select(
        *rows.columns, F.expr("_position + _shift + 1").alias(name)
    )


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum of each named weight within its group, including the current row.

    The preconditions of ``with_rank`` apply, and weights must not be null.
    """
    if not groups:
        single_group_df = rows.withColumn("_all", F.lit(0))
        return with_running_totals(single_group_df, ["_all"], order, weights).drop(
            "_all"
        )

    sorted_df = _range_partition_and_sort(rows, groups, order)
    range_keys = ["_range", *groups]
    offsets = (
        F.zeroifnull(F.sum(F.sum(weight)).over(_preceding_ranges_window(groups))).alias(
            f"_before_{name}"
        )
        for name, weight in weights.items()
    )
    range_window = Window.partitionBy(*range_keys).orderBy("_position")
    cumulative_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        (F.col(f"_before_{name}") + F.sum(weight).over(cumulative_window)).alias(name)
        for name, weight in weights.items()
    )
    return sorted_df.join(
        sorted_df.groupBy(*range_keys).agg(*offsets), range_keys
    ).select(*rows.columns, *totals)


def compute_exact_median(
    rows: DataFrame, groups: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values for an even count."""
    value_counts_df = cut_lineage(
        rows.groupBy(*groups, value_column).agg(F.count("*").alias("_ties"))
    )
    group_sizes_df = value_counts_df.groupBy(*groups).agg(F.sum("_ties").alias("_size"))
    return (
        with_running_totals(
            value_counts_df, groups, [value_column], {"_through": F.col("_ties")}
        )
        .transform(join_lookup, group_sizes_df, groups)
        .filter("2 * _through >= _size AND 2 * (_through - _ties) <= _size")
        .groupBy(*groups)
        .agg(F.avg(value_column).alias(name))
    )
