"""Every job handles empty tables, and no physical plan contains an operator that only works on small data."""

import pytest

from carrel.jobs import JOBS
from carrel.plans.specifications import list_sql_jobs
from tests.helpers import (
    assert_matches_sql_spec,
    find_single_partition_steps,
    on_computing,
    physical_plan,
    rows,
    get_selected_names,
    submit_all,
)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    """Return each job's columns and rows, plus the plans of all DataFrames the jobs checkpoint, write or return."""
    captured_plans = []

    def run_job(name):
        result = JOBS[name](spark, empty_dir)
        captured_plans.append(physical_plan(result))
        return result.columns, rows(result)

    with pytest.MonkeyPatch.context() as patch:
        on_computing(patch, lambda df: captured_plans.append(physical_plan(df)))
        results = submit_all(run_job, get_selected_names(request) or JOBS)
    assert len(captured_plans) > 2 * len(results)
    return results, captured_plans


@pytest.fixture
def plans(empty_runs):
    return empty_runs[1]


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(name, empty_runs, empty_dir):
    if name == "top_up_fines":
        assert "no loans to charge" in str(empty_runs[0][name].exception())
        return
    columns, actual = empty_runs[0][name].result()
    if name in list_sql_jobs():
        assert_matches_sql_spec(name, empty_dir, columns, actual)
    else:
        assert actual == []


@pytest.mark.parametrize(
    "step",
    [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(plans, step):
    assert [plan for plan in plans if step in plan] == []


def test_only_global_aggregates_use_a_single_partition(plans):
    assert (
        any("Exchange SinglePartition" in plan for plan in plans)
        and find_single_partition_steps(plans) == []
    )


def test_predicate_pushdown_and_column_pruning(spark, empty_dir):
    plan = physical_plan(JOBS["active_loans"](spark, empty_dir))
    assert "PushedFilters: [IsNull(returned_on)" in plan
    assert "ReadSchema: struct<book_id:bigint,title:string>" in plan
