"""Every query with reference SQL returns exactly what DuckDB computes from that SQL."""

import pytest

from banklens.plans import jobs, reference_sql
from compare import assert_same_rows, duckdb_on

SQL = reference_sql.all_sql()
# Jobs that publish several tables or run several refreshes; checked on one folder only.
HEAVY = {"lifecycle_incremental_refresh", "churn_label_history"}


PAIRWISE_OR_PYTHON = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PAIRWISE_OR_PYTHON if node in plan]
    actual = df.toPandas()
    expected = duckdb_on(folder).execute(SQL[name]).df()
    actual = actual[[c for c in actual.columns]]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(set(SQL) - HEAVY))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
