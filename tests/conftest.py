import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from playtide.scale.limits import BROADCAST_BYTES, CHUNK_ROWS, MAX_INLINE_KEYWORDS
from playtide.session import build_session, session_setting
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

# The tests run many short-lived query plans, which suits the JVM's C1 JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A half-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    settings = {
        CHUNK_ROWS.key: 16,
        BROADCAST_BYTES.key: 0,
        MAX_INLINE_KEYWORDS.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 5,
        "spark.sql.files.maxPartitionBytes": 16_384,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Tables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()),
    )


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes input tables from rows. Omitted tables are empty."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))
