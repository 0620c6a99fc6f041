"""Merge-on-read upserts on plain Parquet: append changes and read each key's latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtide.sources.files import parallel_write_settings
from playtide.sources.revisions import CHANGES, FOLDED, FULL, RevisionLog


class UpsertTable:
    """A keyed table with atomic upserts that write only the changed rows.

    ``bucket`` is a SQL expression that maps key columns to an integer, so key lookups open only
    the matching buckets. To limit read amplification, a bucket with more than ``max_revisions``
    revisions is compacted into one; an unbucketed table is compacted as a whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partitions: Sequence[str] = (),
        bucket: str | None = None,
        max_revisions: int = 24,
    ):
        self._revisions = RevisionLog(spark, path)
        self._schema = f"{schema}, withdrawn BOOLEAN"
        self._columns = StructType.fromDDL(schema)
        self._key = key
        self._partitions = ["bucket", *partitions] if bucket else partitions
        self._bucket = bucket
        self._max_revisions = max_revisions

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._revisions.current())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table's current state, isolated from later writes. A new table is empty.

        ``keys`` contains some or all key columns and filters the result to matching rows.
        """
        folders = self._folders()
        if keys is not None and self._bucket and folders:
            key_buckets = keys.selectExpr(self._bucket).distinct().collect()
            folders = {bucket: folders.get(bucket, []) for (bucket,) in key_buckets}
        latest_df = self._newest(list(folders.values()), keys)
        return latest_df.filter("NOT withdrawn").select(*self._columns.names)

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert the rows in ``df``, replacing all existing rows with the same keys.

        Keys in ``replacing`` that have no row in ``df`` are marked as deleted.
        """
        changes = self._live(df)
        if replacing is not None and self.exists():
            tombstones = replacing.select(*self._key, F.lit(True).alias("withdrawn"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(changes, CHANGES)
        to_compact = [
            paths
            for paths in self._folders().values()
            if len(paths) > self._max_revisions
        ]
        if to_compact:
            self._add(self._newest(to_compact), FOLDED if self._bucket else FULL)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._add(self._live(df), FULL)

    def _folders(self) -> dict[int, list[str]]:
        revisions = self._revisions
        return (
            revisions.current_by_bucket() if self._bucket else {0: revisions.current()}
        )

    def _newest(
        self, buckets: list[list[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._revisions.read(
            [path for paths in buckets for path in paths], self._schema
        )
        if keys is not None:
            df = df.join(keys.distinct(), keys.columns, "left_semi")
        if any(len(paths) > 1 for paths in buckets):
            recency_rank = F.rank().over(
                Window.partitionBy(*self._key).orderBy(F.desc("revision"))
            )
            df = df.withColumn("age", recency_rank).filter("age = 1")
        return df.select(*self._columns.names, "withdrawn")

    def _live(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(*self._columns.names).to(self._columns)
        return typed_df.withColumn("withdrawn", F.lit(False))

    def _add(self, df: DataFrame, kind: str) -> None:
        if self._bucket:
            df = df.withColumn("bucket", F.expr(self._bucket))
        if partitions := self._partitions:
            with parallel_write_settings(df.sparkSession):
                self._revisions.add(df.hint("rebalance", *partitions), kind, partitions)
        else:
            self._revisions.add(df, kind)
