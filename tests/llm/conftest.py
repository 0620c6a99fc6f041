import re

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture
def without_python(spark):
    """Fail the test if any of its physical plans runs Python on the executors."""

    def get_sql_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).count()
    baseline_id = get_sql_executions().last().executionId()
    yield
    newest_first = get_sql_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        assert not re.search(
            "Python|Pandas|InArrow", execution.physicalPlanDescription()
        )
