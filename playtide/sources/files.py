"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, closing
from datetime import UTC, date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtide.session import create_empty_df, session_setting

# History is written once and retained, which justifies stronger compression than Spark's default.
CODEC = "zstd"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_COPY_BUFFER_BYTES = 1 << 20
_SMALL_FILE_BYTES_PER_CORE = 4 << 20
_CONCAT_CAPABILITY = "fs.capability.paths.concat"
# The folder name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parallel_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Stop AQE from coalescing many small partitions into one task, as write cost is per file."""
    return session_setting(spark, _MIN_PARTITION_SIZE_SETTING, 1)


def repartition_small_file(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Repartition across all cores if the input is a single file too small for Spark to split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) == 1:
        if (
            Folder(df.sparkSession, path).total_bytes()
            < cores * _SMALL_FILE_BYTES_PER_CORE
        ):
            return df.repartition(cores, *keys)
    return df


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._to_path = self._hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(self._conf)

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to the folder."""
        statuses = self._fs.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Fetch the paths from the JVM as one joined string to avoid a Py4J call per entry.
        java, count = self.spark._jvm.java, len(statuses)
        paths = self.spark.sparkContext._gateway.new_array(java.lang.Object, count)
        java.lang.System.arraycopy(
            self._hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, count
        )
        listing = self._hadoop.util.StringUtils.join(
            "\n", java.util.Arrays.asList(paths)
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named child path, exists."""
        return self._fs.exists(self._child(name))

    def move(self, name: str, destination: str) -> None:
        """Move a child path to ``destination``, which must not already exist."""
        target = self._to_path(destination)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"Could not move {self.path}/{name} to {destination}")

    def total_bytes(self) -> int:
        """Return the total size of all files in the folder, recursively."""
        return self._fs.getContentSummary(self._to_path(self.path)).getLength()

    def read(
        self, children: Sequence[str], schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """List and read only the given subfolders. Return an empty DataFrame if none are given."""
        if not children:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{child}" for child in children]
        cores = self.spark.sparkContext.defaultParallelism
        with session_setting(self.spark, _LISTING_PARALLELISM_SETTING, cores):
            df = self.spark.read.load(paths, file_format, schema, basePath=self.path)
        return df.select(StructType.fromDDL(schema).names)

    def append_parquet(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        order: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        """Append sorted Parquet files, splitting large partitions and coalescing small ones.

        Disable ``rebalance`` if the rows are already distributed across tasks that way.
        """
        output_df = df.hint("rebalance", *partitions) if rebalance else df
        with parallel_write_settings(df.sparkSession):
            (
                output_df.sortWithinPartitions(*partitions, *order)
                .write.mode("append")
                # A unique attempt ID avoids committing files staged by an earlier, killed write.
                .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
                .partitionBy(*partitions)
                .parquet(self.path, compression=CODEC)
            )


class DailyPartitionedFolder(Folder):
    """Parquet partitioned by category and UTC day, with at most one partition per rule and day."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str = "day"):
        super().__init__(spark, path)
        self._schema = f"{schema}, {day} DATE"
        self._day = day

    def days(self) -> dict[tuple[str, date], str]:
        """Map each stored ``(category, day)`` partition to its subfolder."""
        partitions = {}
        for folder in self.find(f"category=*/{self._day}=*"):
            category, day = (segment.partition("=")[2] for segment in folder.split("/"))
            category = "" if category == _HIVE_DEFAULT_PARTITION else unquote(category)
            partitions[category, date.fromisoformat(day)] = folder
        return partitions

    def read_days(self, keys: Iterable[tuple[str, date]] | None = None) -> DataFrame:
        """List and read only the given ``(category, day)`` partitions, or all by default."""
        stored = self.days()
        folders = [
            stored[key] for key in (stored if keys is None else keys) if key in stored
        ]
        return self.read(folders, self._schema).fillna({"category": ""})


class TemporaryFolder(Folder):
    """A uniquely named folder that is private to its creator and therefore safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._to_path(self.path), True)


class StagingFolder(TemporaryFolder):
    """A sibling folder for staging the next version of an output that has external readers.

    It contains only staged data and is removed when its ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._target = Folder(spark, target)
        self._replaced = Folder(spark, f"{self._target.path}.replaced")
        super().__init__(spark, f"{self._target.path}.staged")

    def __enter__(self) -> StagingFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        with closing(self._fs.create(self._child(name))) as sink:
            sink.write(text.encode())

    def publish_file(self, names: Sequence[str]) -> int:
        """Concatenate staged files, atomically replace the target, and return its size in bytes.

        File systems with native concat, such as HDFS, copy no data. On others the files are
        streamed through a small buffer.
        """
        parts = [
            part
            for part in map(self._child, names)
            if self._fs.getFileStatus(part).getLen()
        ]
        merged_path = self._child("_joined")
        if self._fs.hasPathCapability(merged_path, _CONCAT_CAPABILITY):
            self._fs.create(merged_path).close()
            self._fs.concat(merged_path, self._java_array(self._to_path, parts))
        else:
            with closing(self._fs.create(merged_path)) as sink:
                for part in parts:
                    with closing(self._fs.open(part)) as source:
                        self._hadoop.io.IOUtils.copyBytes(
                            source, sink, _COPY_BUFFER_BYTES
                        )
        rename = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        target = self._to_path(self._target.path)
        context.rename(
            merged_path, target, self._java_array(rename, [rename.OVERWRITE])
        )
        return self._target.total_bytes()

    def publish_folders(self, names: Iterable[str] = ("",)) -> None:
        """Swap the given subfolders, or the whole folder by default, into the target.

        Nothing is deleted. Replaced folders are backed up next to the target, under ``.replaced``.
        """
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        for name in names:
            if self._target.exists(name):
                self._target.move(name, f"{self._replaced.path}/{name}/{timestamp}")
            self.move(name, f"{self._target.path}/{name}")

    def undo_broken_swaps(self, pattern: str) -> None:
        """Restore the latest backup of each subfolder left missing by an interrupted swap."""
        for name in set(self._replaced.find(pattern)) - set(self._target.find(pattern)):
            versions = self._replaced.find(f"{pattern}/*")
            backups = (
                version for version in versions if version.startswith(f"{name}/")
            )
            if latest_backup := max(backups, default=None):
                self._replaced.move(latest_backup, f"{self._target.path}/{name}")

    def _java_array(self, element_type: object, items: Sequence[object]) -> object:
        array = self.spark.sparkContext._gateway.new_array(element_type, len(items))
        array[:] = items
        return array
