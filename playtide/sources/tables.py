"""The input tables of a data folder, each stored as ``NAME.parquet`` (a file or a folder)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtide import schemas
from playtide.sources.feeds import Feeds
from playtide.sources.files import repartition_small_file
from playtide.sources.separate_stores import union_categories


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas.

    Rules are edited by hand, so they may come from a JSON ``rules_file`` instead of their table.
    Legacy snapshots may likewise come from ``legacy_stores``, which maps each category to a path.
    """

    spark: SparkSession
    data_dir: str
    rules_file: str | None = None
    legacy_stores: Mapping[str, str] | None = None

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _read_responses(self, name: str, schema: str) -> DataFrame:
        """Read a response table, repartitioning it if it is a single small file.

        Bodies compress so well that even a small file is too expensive to parse in one task.
        """
        return repartition_small_file(
            self._read(name, schema), self._path(name), "run_ts"
        )

    @property
    def rules(self) -> DataFrame:
        """One rule per category: its label, player threshold, keywords and display order."""
        if self.rules_file is None:
            return self._read("category_rules", schemas.CATEGORY_RULES_SCHEMA)
        reader = self.spark.read.options(
            multiLine=True, allowComments=True, mode="FAILFAST"
        )
        return reader.json(self.rules_file, schemas.CATEGORY_RULES_SCHEMA)

    @property
    def known_games(self) -> DataFrame:
        """Well-known games used as benchmarks."""
        return self._read("known_games", schemas.KNOWN_GAMES_SCHEMA)

    @property
    def snapshots(self) -> DataFrame:
        """The raw snapshot history, including late-arriving rows and duplicate keys."""
        return self._read("game_snapshots", schemas.GAME_SNAPSHOTS_SCHEMA)

    @property
    def legacy_snapshots(self) -> DataFrame:
        """Dumps of the legacy per-category stores, with timestamps stored as strings."""
        if self.legacy_stores is not None:
            return union_categories(
                self.spark, self.legacy_stores, schemas.LEGACY_SNAPSHOTS_SCHEMA
            )
        return self._read("legacy_snapshots", schemas.LEGACY_SNAPSHOTS_SCHEMA)

    @property
    def polls(self) -> DataFrame:
        """Raw catalog responses, one per poll."""
        return self._read("catalog_polls", schemas.CATALOG_POLLS_SCHEMA)

    @property
    def lookups(self) -> DataFrame:
        """Raw place-to-universe lookup responses, one per attempt."""
        return self._read_responses("universe_lookups", schemas.UNIVERSE_LOOKUPS_SCHEMA)

    @property
    def batches(self) -> DataFrame:
        """Raw responses to batch requests for official universe details, one per attempt."""
        return self._read_responses("detail_batches", schemas.DETAIL_BATCHES_SCHEMA)

    @property
    def feeds(self) -> Feeds:
        """The catalog poll, universe lookup and detail batch feeds."""
        return Feeds(self.polls, self.lookups, self.batches)
