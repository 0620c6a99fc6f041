"""Every query must handle a new deployment, where all tables except the rules are empty."""

import pytest

from playtide.jobs.cycle import NothingLandedError
from playtide.plans.catalog import get_named_queries
from tests.rows import rule, write_tables

# These queries report on every rule, whether or not it has data.
EMPTY_INPUT_ROW_COUNTS = {
    "category_totals": 2,
    "daily_movers_report": 1,
    "dashboard_export": 1,
    "keyword_yield": 1,
    "threshold_sweep": 5,
    "weekly_movers_report": 1,
}


@pytest.fixture(scope="module")
def only_rules(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("only_rules"), rules=[rule("idle", ["idle"])]
    )


@pytest.mark.parametrize(
    "name", sorted(get_named_queries().keys() - {"scheduled_cycle"})
)
def test_query_handles_empty_input(spark, only_rules, name):
    rows = get_named_queries()[name](spark, only_rules).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_scheduled_cycle_raises_without_polls(spark, only_rules):
    with pytest.raises(NothingLandedError):
        get_named_queries()["scheduled_cycle"](spark, only_rules)
