"""Versioned outputs, updated by appending a numbered revision without deleting earlier ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playtide.sources.files import Folder

# Revision kinds: a delta, a compaction that supersedes the buckets it contains, or a full rewrite.
CHANGES = "changes"
FOLDED = "folded"
FULL = "full"


class RevisionLog:
    """A single-writer log of revision folders such as ``revision=0000000003-full``.

    A revision is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted job leaves
    the output unchanged and readers never see a partial write. A ``full`` revision supersedes all
    earlier ones. This class never deletes those; the folder's owner may expire them at any time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def current(self) -> list[str]:
        """Return the names of the committed revisions, starting from the latest full one."""
        committed = [
            path.partition("/")[0] for path in self._folder.find("revision=*/_SUCCESS")
        ]
        full_indices = [
            index for index, name in enumerate(committed) if name.endswith(FULL)
        ]
        return committed[max(full_indices, default=0) :]

    def current_by_bucket(self) -> dict[int, list[str]]:
        """Map each bucket to its current folders, for revisions partitioned by ``bucket``."""
        current = set(self.current())
        folders = defaultdict(list)
        for folder in self._folder.find("revision=*/bucket=*"):
            revision, _, bucket = folder.partition("/bucket=")
            if revision in current:
                if revision.endswith(FOLDED):
                    folders[int(bucket)].clear()
                folders[int(bucket)].append(folder)
        return folders

    def read(self, folders: Sequence[str], schema: str) -> DataFrame:
        """Read the given folders, with a ``revision`` column that sorts in write order."""
        return self._folder.read(folders, f"{schema}, revision STRING")

    def add(self, df: DataFrame, kind: str, partitions: Sequence[str] = ()) -> None:
        """Write the next revision."""
        existing = (
            name.removeprefix("revision=") for name in self._folder.find("revision=*")
        )
        next_number = (
            max((int(name.partition("-")[0]) for name in existing), default=0) + 1
        )
        (
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partitions)
            .parquet(f"{self._folder.path}/revision={next_number:010d}-{kind}")
        )
