"""Exponential smoothing and change point detection: recurrences that windows cannot express.

Spark partitions and sorts the rows. NumPy then vectorizes across the series in each batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from playtide.operators.samples import compute_daily_closes, positive_counts
from playtide.scale.chunks import CHUNK_COLUMN, ChunkedWindow
from playtide.schemas import SERIES_KEY
from playtide.session import register_module_by_value

register_module_by_value(__name__)

PHASE_PENALTY = 0.5
# Below this weight, even the largest possible count has no effect at double precision.
_NEGLIGIBLE_WEIGHT = 2.0**-128


def _solve_linear_recurrence(
    inputs: np.ndarray, depth: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Solve ``state[i] = transition @ state[i - 1] + inputs[i]`` by recursive doubling.

    ``depth[i]`` is the zero-based position of row ``i`` within its series.
    """
    states, stride = inputs.copy(), 1
    while stride < len(states):
        same_series = (depth[stride:] >= stride)[:, None]
        lagged = states[:-stride]
        states[stride:] += same_series * (
            lagged[:, :1] * transition[:, 0] + lagged[:, 1:] * transition[:, 1]
        )
        transition = transition @ transition
        stride = stride * 2
    return states


def smoothed_trend(
    snapshots: DataFrame, alpha: float = 0.5, beta: float = 0.25
) -> DataFrame:
    """Compute a smoothed level and one-step forecast of each series' positive counts (Holt, 1957).

    ``alpha`` and ``beta`` are the smoothing factors for the level and the trend.
    Weights decay geometrically, so each chunk of a long series uses a lookback long enough that
    earlier rows contribute less than double-precision rounding error.
    """
    if not (0 < alpha < 1 and 0 < beta < 1):
        raise ValueError("alpha and beta must lie between 0 and 1")
    transition = np.array([[1 - alpha, 1 - alpha], [-alpha * beta, 1 - alpha * beta]])
    gain = np.array([alpha, alpha * beta])
    lookback_rows = math.ceil(
        math.log(_NEGLIGIBLE_WEIGHT, np.abs(np.linalg.eigvals(transition)).max())
    )

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros(2)
        for batch in filter(len, batches):
            depth = batch["position"].to_numpy() - 1
            players = batch["players"].to_numpy().astype(float)
            inputs = players[:, None] * np.where(depth[:, None] == 0, [1.0, 0.0], gain)
            if depth[0]:
                inputs[0] += transition @ state
            states = _solve_linear_recurrence(inputs, depth, transition)
            state = states[-1]
            with_level = batch.append_column("level", pa.array(states[:, 0]))
            yield with_level.append_column("next_players", pa.array(states.sum(axis=1)))

    def smooth_chunks(df: DataFrame, series: WindowSpec) -> DataFrame:
        numbered = df.withColumn("position", F.row_number().over(series))
        ordered = numbered.sortWithinPartitions(*SERIES_KEY, CHUNK_COLUMN, "ts")
        output_template = numbered.selectExpr("*", "0D AS level", "0D AS next_players")
        return ordered.mapInArrow(smooth_batches, output_template.schema)

    return (
        ChunkedWindow(snapshots, positive_counts)
        .look_back(lookback_rows, smooth_chunks)
        .select("category", "place_id", "ts", "players", "level", "next_players")
    )


def _find_optimal_changepoints(
    series: pa.ListArray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find change points in a batch of series by optimal partitioning (Jackson et al., 2005).

    Returns each series' minimum cost and a boolean mask of its phase start positions.
    """
    lengths = series.value_lengths().to_numpy()
    num_series = len(lengths)
    max_length = lengths.max()
    values = np.zeros((num_series, max_length))
    values[np.arange(max_length) < lengths[:, None]] = series.flatten().to_numpy()
    values -= values[:, :1].copy()
    padded = np.pad(values, ((0, 0), (1, 0)))
    prefix_sums = padded.cumsum(axis=1)
    prefix_squares = (padded**2).cumsum(axis=1)

    min_costs = np.zeros((num_series, max_length + 1))
    last_start = np.zeros((num_series, max_length + 1), dtype=int)
    for end in range(1, max_length + 1):
        active = np.flatnonzero(lengths >= end)
        phase_sums = prefix_sums[active, end, None] - prefix_sums[active, :end]
        phase_squares = prefix_squares[active, end, None] - prefix_squares[active, :end]
        costs = (
            min_costs[active, :end]
            + phase_squares
            - phase_sums**2 / np.arange(end, 0, -1)
        )
        last_start[active, end] = costs.argmin(axis=1)
        min_costs[active, end] = costs.min(axis=1) + penalty

    series_indices = np.arange(num_series)
    ends = lengths
    start_mask = np.zeros((num_series, max_length), dtype=bool)
    while ends.any():
        ends = last_start[series_indices, ends]
        start_mask[series_indices, ends] = True
    return min_costs[series_indices, lengths], start_mask


def growth_phases(snapshots: DataFrame, penalty: float = PHASE_PENALTY) -> DataFrame:
    """Segment each series' daily closes into phases with a stable player count.

    The segmentation minimises the squared deviations of log closes from their phase means, plus
    ``penalty`` per phase, so only a sustained level shift starts a new phase.
    """

    @F.arrow_udf("cost DOUBLE, starts ARRAY<INT>")
    def segment_series(log_closes: pa.Array) -> pa.Array:
        costs, start_mask = _find_optimal_changepoints(log_closes, penalty)
        offsets = np.append(0, start_mask.sum(axis=1).cumsum()).astype(np.int32)
        positions = pa.ListArray.from_arrays(
            offsets, np.nonzero(start_mask)[1].astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [pa.array(costs), positions], ["cost", "starts"]
        )

    daily_close = F.struct("day", F.log("players").alias("log"))
    return (
        compute_daily_closes(snapshots)
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(daily_close)).alias("days"))
        .withColumn("split", segment_series("days.log"))
        .selectExpr(
            "category",
            "place_id",
            "bigint(size(days)) AS closes",
            "split.cost",
            "size(split.starts) AS phases",
            "array_join(transform(split.starts, i -> string(days[i].day)), ',') AS phase_starts",
        )
    )
