"""Every job with a SQL specification returns exactly the same rows as that query."""

import re

import pytest

from carrel.jobs import JOBS
from carrel.operators import joins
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

parametrize_all_jobs = pytest.mark.parametrize("name", list_sql_jobs())


def run_selected_jobs(request, session, input_dir, plans):
    def run_job(name):
        result = JOBS[name](session, input_dir)
        plans.append(physical_plan(result))
        return result.columns, rows(result)

    with pytest.MonkeyPatch.context() as patch:
        on_computing(patch, lambda df: plans.append(physical_plan(df)))
        return submit_all(run_job, get_selected_names(request))


@pytest.fixture(scope="module")
def plans():
    """Accumulate the physical plans of all DataFrames that this module's jobs checkpoint, write or return."""
    return []


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir, plans):
    return run_selected_jobs(request, spark, sample_dir, plans)


@pytest.fixture(scope="module")
def on_edge_cases(request, scattered_spark, awkward_dir, plans):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        return run_selected_jobs(request, scattered_spark, awkward_dir, plans)


@parametrize_all_jobs
def test_matches_sql_spec_on_sample_data(name, on_sample, sample_dir):
    assert_matches_sql_spec(name, sample_dir, *on_sample[name].result())


@parametrize_all_jobs
def test_matches_sql_spec_on_edge_cases_across_partitions(
    name, on_edge_cases, awkward_dir
):
    assert_matches_sql_spec(name, awkward_dir, *on_edge_cases[name].result())


def test_plans_have_no_cross_joins_python_udfs_or_single_partition_bottlenecks(plans):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans))
    assert find_single_partition_steps(plans) == []
