"""Stream Parquet files from a landing zone, and replay existing tables through it."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide.session import session_setting
from playtide.sources.files import CODEC, StagingFolder
from playtide.sources.warehouse import Warehouse

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Landing:
    """The input directory and trigger settings of a file stream.

    Without an ``interval`` such as ``"5 minutes"``, the stream processes available files and stops.
    """

    path: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the landing zone as a stream. Files may arrive individually or in subfolders."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        warehouse: Warehouse,
        stream_name: str,
    ) -> StreamingQuery:
        """Run ``process_batch`` per batch, checkpointing in the warehouse under ``stream_name``.

        The last batch may be reprocessed after a restart, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", warehouse.path(f"streams/{stream_name}/progress")
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def replay(
    df: DataFrame,
    arrival_order: Column,
    landing: Landing,
    start_query: Callable[[Landing], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Backfill a streaming job with historical rows.

    Rows are split into roughly equal deliveries by the integer column ``arrival_order``, without a
    shuffle or sort, and land unchanged. The job processes each delivery before the next one lands,
    resuming from its checkpoint each time.
    """
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    delivery_id = sum(
        (F.when(arrival_order > int(bound), 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )
    with StagingFolder(df.sparkSession, landing.path) as staging:
        with session_setting(
            df.sparkSession, _MAX_FILE_WRITERS_SETTING, num_deliveries + 1
        ):
            deliveries_df = df.withColumn("delivery", delivery_id)
            deliveries_df.write.partitionBy("delivery").parquet(
                staging.path, compression=CODEC
            )
        for partition in filter(
            staging.exists, (f"delivery={n}" for n in range(num_deliveries))
        ):
            staging.move(partition, f"{landing.path}/{uuid.uuid4().hex}")
            start_query(landing).awaitTermination()
