"""Check that each plan with a SQL equivalent returns exactly the same result as that query."""

import pytest

from cartlens.plans.catalog import PLANS, equivalent_sql
from tests.support import assert_matches_sql, physical_plan

SQL = equivalent_sql()
SLOW_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]

pytestmark = pytest.mark.parametrize("name", SQL)


def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(PLANS[name](spark, sample_dir), SQL[name], sample_dir)


@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_without_broadcasts(spark, awkward_dir, name):
    result_df = PLANS[name](spark, awkward_dir)
    assert_matches_sql(result_df, SQL[name], awkward_dir)
    plan = physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(PLANS[name](spark, empty_dir), SQL[name], empty_dir)
