"""Persist the snapshots a stream has received so late rows can be processed with adjacent ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.times import from_micros, utc_date
from playtide.schemas import GAME_SNAPSHOTS_SCHEMA, SAMPLE_KEY, SNAPSHOT_VALUE_COLUMNS
from playtide.sources.files import DailyPartitionedFolder
from playtide.sources.warehouse import Warehouse

# A (category, UTC day) partition key. Cardinality is bounded by the number of rules and days.
CategoryDay = tuple[str, date]


class PartitionBounds(NamedTuple):
    """The minimum timestamp and snapshot ID range of a partition's rows (None if no IDs)."""

    first_ts: datetime
    low_id: int | None
    high_id: int | None


AffectedDays = Mapping[CategoryDay, PartitionBounds]


def get_affected_days(snapshots: DataFrame) -> AffectedDays:
    """Return the bounds of each (category, day) partition present in ``snapshots``."""
    bounds_df = snapshots.groupBy("category", utc_date("ts")).agg(
        F.unix_micros(F.min("ts")), F.min("snapshot_id"), F.max("snapshot_id")
    )
    return {
        (category, day): PartitionBounds(from_micros(first_micros), low_id, high_id)
        for category, day, first_micros, low_id, high_id in bounds_df.collect()
    }


def shift_days(days: Iterable[CategoryDay], offsets: Sequence[int]) -> set[CategoryDay]:
    """Return the (category, day) keys produced by shifting each day by each offset."""
    return {
        (category, day + timedelta(offset))
        for category, day in days
        for offset in offsets
    }


def expand_keys_by_offsets(
    keys: DataFrame, column: str, offsets: Iterable[int]
) -> DataFrame:
    """Return the distinct keys produced by adding each offset to ``column``."""
    shifted = F.explode(F.array(*(F.col(column) + offset for offset in offsets)))
    return keys.withColumn(column, shifted).distinct()


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``."""
    return df.join(keys, keys.columns, "left_semi")


class ArrivalLog:
    """A log of the snapshots received by one stream, partitioned by category and day.

    Duplicate keys are retained because a row written earlier may arrive later and take precedence
    as the sample. Each row stores its ID, its key and the ``values`` columns the stream needs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        stream_name: str,
        values: Sequence[str] = SNAPSHOT_VALUE_COLUMNS,
    ):
        self._unused = [name for name in SNAPSHOT_VALUE_COLUMNS if name not in values]
        path = warehouse.path(f"streams/{stream_name}/arrivals")
        self._folder = DailyPartitionedFolder(
            warehouse.spark, path, GAME_SNAPSHOTS_SCHEMA
        )

    def read(self, days: Iterable[CategoryDay]) -> DataFrame:
        """Read the given partitions, including the ``day`` column. No other files are opened."""
        return self._folder.read_days(days).drop(*self._unused)

    def near(self, days: Iterable[CategoryDay]) -> DataFrame:
        """Read the given partitions plus the previous and next day of each."""
        return self.read(shift_days(days, (-1, 0, 1)))

    def with_keys_of(self, batch: DataFrame, days: Iterable[CategoryDay]) -> DataFrame:
        """Return stored rows that share a sample key with ``batch``, given its affected days."""
        return filter_by_keys(self.read(days), batch.select(*SAMPLE_KEY).distinct())

    def add(self, batch: DataFrame, days: AffectedDays) -> None:
        """Append the rows of ``batch`` that are not already stored, given its affected days.

        Only stored rows in the batch's ID range can be duplicates, and usually there are none.
        """
        dedup_key = ["snapshot_id", *SAMPLE_KEY]
        id_bounds = [bounds for bounds in days.values() if bounds.low_id is not None]
        low_id = min((bounds.low_id for bounds in id_bounds), default=None)
        high_id = max((bounds.high_id for bounds in id_bounds), default=None)
        in_range = self.read(days).filter(F.col("snapshot_id").between(low_id, high_id))
        if in_range.count():
            batch = batch.join(
                filter_by_keys(in_range, batch.select(dedup_key)),
                dedup_key,
                "left_anti",
            )
        output_df = batch.drop(*self._unused).withColumn("day", utc_date("ts"))
        self._folder.append_parquet(
            output_df, ["category", "day"], order=("place_id", "ts")
        )
