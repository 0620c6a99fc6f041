"""Size thresholds read from the session config. They affect query plans but never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Built-in Spark setting for the number of shuffle partitions.
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
# A key with more rows than this is split into chunks of about this size.
CHUNK_ROWS = IntSetting("spark.playtide.chunkRows", 20_000)
# Target number of rows per task when repartitioning by key.
TASK_ROWS = IntSetting("spark.playtide.taskRows", 250_000)
# A computed join side is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = IntSetting("spark.playtide.broadcastBytes", 32 * 1024 * 1024)
# Number of buckets for a new table keyed by game, rounded down to a power of two.
GAME_BUCKETS = IntSetting("spark.playtide.gameBuckets", 16)
# Rules with at most this many keywords in total are matched inline; larger sets use a join.
MAX_INLINE_KEYWORDS = IntSetting("spark.playtide.inlineKeywords", 2_000)
