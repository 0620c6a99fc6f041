"""A Parquet outbox partitioned by category and day, with one row per message for a sender."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtide.functions.times import utc_date
from playtide.scale.shared import cut_lineage
from playtide.sources.files import DailyPartitionedFolder, StagingFolder

_SCHEMA = """
    category STRING, as_of TIMESTAMP, period_hours INT, chat_id STRING, text STRING,
    parse_mode STRING, disable_web_page_preview BOOLEAN
"""
_MESSAGE_KEY = ["as_of", "category", "period_hours"]
_PARTITIONS = ("category", "day")
_FOLDERS = "category=*/day=*"


class Outbox:
    """Stores one message per category, timestamp and period. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = DailyPartitionedFolder(spark, path, _SCHEMA)

    def exists(self) -> bool:
        """Return whether any message has been written."""
        return self._folder.exists()

    def read(self, day: date | None = None) -> DataFrame:
        """Read messages for one UTC day, or all days. Consume the result before the next write."""
        partition_keys = [key for key in self._folder.days() if day in (None, key[1])]
        return self._folder.read_days(partition_keys).drop("day")

    def upsert(self, messages: DataFrame) -> None:
        """Upsert messages by key, rewriting only the partitions that change.

        If interrupted, retrying with the same messages completes the write.
        """
        typed_df = messages.to(StructType.fromDDL(_SCHEMA))
        messages = cut_lineage(typed_df.withColumn("day", utc_date("as_of")))
        with StagingFolder(self._folder.spark, self._folder.path) as staging:
            staging.undo_broken_swaps(_FOLDERS)
            if self.exists():
                changed = cut_lineage(messages.subtract(self._on_days_of(messages)))
                unchanged = self._on_days_of(changed).join(
                    changed, _MESSAGE_KEY, "left_anti"
                )
                messages = changed.unionByName(unchanged)
            staging.append_parquet(messages, _PARTITIONS, order=["as_of"])
            staging.publish_folders(staging.find(_FOLDERS))

    def _on_days_of(self, messages: DataFrame) -> DataFrame:
        partition_keys = messages.select(*_PARTITIONS).distinct().collect()
        return self._folder.read_days(map(tuple, partition_keys))
