"""Shared storage for checkpoints and scratch output, so that both survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from playtide.session import session_setting
from playtide.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, and make sure Spark checkpoints there.

    A local session without that setting gets a temporary folder that lasts as long as the
    process. A cluster must name one, since its machines do not share their temporary folders.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="playtide-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if current_dir is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{ensure_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that later plans can reuse it."""
    ensure_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class ScratchTables:
    """Temporary tables for a running job, stored in a new directory under the checkpoint root.

    Unlike a checkpoint, a table supports column pruning and gives Catalyst its actual size. A
    checkpoint inherits a size estimate, which every self-join in a loop squares. The directory is
    removed when the ``with`` block exits, so checkpoint any result with ``cut_lineage`` first.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(
            spark, f"{ensure_checkpoint_root(spark).rstrip('/')}/scratch"
        )

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as Parquet, clean up their shuffle files, and read them back."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with session_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)
