"""Streaming ingestion of polls from a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtide.jobs.ingest import run_ingest
from playtide.jobs.onboarding import current_rules
from playtide.schemas import CATALOG_POLLS_SCHEMA
from playtide.sources.feeds import Feeds
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse
from playtide.streaming.landing import Landing


def stream_ingest(
    landing: Landing, tables: Tables, warehouse: Warehouse
) -> StreamingQuery:
    """Run the ingest job on each micro-batch of polls.

    A poll's lookups and details must be in ``tables`` before the poll lands. They are re-read for
    each batch, limited to the time range of its pending polls. A redelivered poll is already in
    the run log and is not decoded.
    """

    def process_batch(polls: DataFrame, _: int) -> None:
        feeds = Feeds(polls, tables.lookups, tables.batches)
        run_ingest(feeds, current_rules(tables.rules, warehouse), warehouse)

    return landing.start(
        landing.read(warehouse.spark, CATALOG_POLLS_SCHEMA),
        process_batch,
        warehouse,
        "ingest",
    )
