"""The append-only Parquet snapshot store, partitioned by category and UTC date."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.times import utc_date
from playtide.schemas import GAME_SNAPSHOTS_SCHEMA, SAMPLE_KEY, SNAPSHOT_COLUMNS
from playtide.sources.files import DailyPartitionedFolder, StagingFolder

_SCHEMA = f"{GAME_SNAPSHOTS_SCHEMA}, origin STRING"
_PARTITION_COLUMNS = ("category", "snapshot_date")
_SORT_COLUMNS = ("place_id", "ts")


class SnapshotStore:
    """Stores one row per ``(category, place_id, ts)``. Supports one writer at a time.

    Each row records the ``origin`` that added it. Rows loaded from a collected history also keep
    their ``snapshot_id``. ``extras`` maps any additional column names to their types.
    """

    def __init__(
        self, spark: SparkSession, path: str, extras: Mapping[str, str] | None = None
    ):
        self._extras = extras or {}
        schema = ", ".join([_SCHEMA, *map(" ".join, self._extras.items())])
        self._folder = DailyPartitionedFolder(spark, path, schema, "snapshot_date")

    def read(
        self,
        categories: Collection[str] | None = None,
        first_date: date = date.min,
        last_date: date = date.max,
    ) -> DataFrame:
        """Read the given categories over an inclusive date range, skipping missing partitions.

        Only files in the selected partitions are listed and opened.
        """
        return self._folder.read_days(
            (category, day)
            for category, day in self._folder.days()
            if first_date <= day <= last_date
            and (categories is None or category in categories)
        )

    def samples(
        self,
        categories: Collection[str] | None = None,
        first_date: date = date.min,
        last_date: date = date.max,
    ) -> DataFrame:
        """Like ``read``, but without metadata columns, so operators skip deduplication."""
        return self.read(categories, first_date, last_date).select(*SNAPSHOT_COLUMNS)

    def append(self, df: DataFrame, origin: str, is_by_day: bool = False) -> None:
        """Append rows whose keys are not stored yet. ``df`` must not contain duplicate keys.

        Existing rows are never rewritten, so the append is idempotent and a retry completes an
        interrupted write. Only the affected partitions are read. Rows from another store keep
        their own origin. Set ``is_by_day`` if ``df`` is already partitioned by category and day,
        so the first write to a new store can skip the shuffle.
        """
        new_rows = self._not_stored(_to_store_schema(df, origin, *self._extras))
        rebalance = not is_by_day or self._folder.exists()
        self._folder.append_parquet(
            new_rows, _PARTITION_COLUMNS, _SORT_COLUMNS, rebalance
        )

    def replace(self, df: DataFrame, origin: str) -> None:
        """Overwrite the entire store with ``df``. Intended for stores derived from another."""
        with StagingFolder(self._folder.spark, self._folder.path) as staging:
            staging.append_parquet(
                _to_store_schema(df, origin, *self._extras),
                _PARTITION_COLUMNS,
                _SORT_COLUMNS,
            )
            staging.publish_folders()

    def _not_stored(self, df: DataFrame) -> DataFrame:
        if not self._folder.exists():
            return df
        # Safe to collect: the size is bounded by the number of rules and days, not the row count.
        partition_keys = map(tuple, df.select(*_PARTITION_COLUMNS).distinct().collect())
        return df.join(
            self._folder.read_days(partition_keys), list(SAMPLE_KEY), "left_anti"
        )


def _to_store_schema(df: DataFrame, origin: str, *extra_columns: str) -> DataFrame:
    defaults = {"snapshot_id": F.lit(None).cast("long"), "origin": F.lit(origin)}
    metadata_columns = (
        name if name in df.columns else value.alias(name)
        for name, value in defaults.items()
    )
    snapshot_date = utc_date("ts").alias("snapshot_date")
    return df.select(
        *SNAPSHOT_COLUMNS, *metadata_columns, *extra_columns, snapshot_date
    )
