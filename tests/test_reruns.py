"""Jobs are atomic and idempotent: a crash before the commit changes nothing, and reruns apply nothing twice."""

import inspect

import pytest

from carrel.files import HadoopDirectory
from carrel.jobs import JOBS
from tests.helpers import get_selected_names, submit_all, read_stored_tables

# These jobs overwrite their tables with output derived only from the input, so an earlier run cannot affect them.
OVERWRITING_JOBS = {
    *(
        "approx_distinct_borrowers",
        "bulk_load_books",
        "dump_lending_tables",
        "export_json",
        "export_reviews_json",
    ),
    *(
        "fill_book_categories",
        "ingest_books_lenient",
        "ingest_books_strict",
        "list_books",
        "predict_late_returns",
    ),
    *(
        "predict_ratings",
        "rating_from_text",
        "recommend_books",
        "reload_tables",
        "seed_demo_library",
    ),
}
MUTATING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
    and name not in OVERWRITING_JOBS
    and not name.startswith("stream_")
]


class SimulatedCrash(Exception):
    """Simulates a crash after all data is written but before the commit is published."""


@pytest.fixture(scope="module")
def histories(request, spark, awkward_dir, tmp_path_factory):
    """Return snapshots of each job's tables after a crashed run, a successful run and a rerun."""
    output_root = tmp_path_factory.mktemp("reruns")
    original_rename = HadoopDirectory.rename
    crashed_paths = set()

    def crash_on_first_commit(commit_dir, *names):
        if commit_dir.path not in crashed_paths:
            crashed_paths.add(commit_dir.path)
            raise SimulatedCrash
        original_rename(commit_dir, *names)

    def crash_and_rerun(name):
        with pytest.raises(SimulatedCrash):
            JOBS[name](spark, awkward_dir, str(output_root / name))
        snapshots = [read_stored_tables(spark, output_root / name)]
        for _ in range(2):
            JOBS[name](spark, awkward_dir, str(output_root / name))
            snapshots.append(read_stored_tables(spark, output_root / name))
        return snapshots

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopDirectory, "rename", crash_on_first_commit)
        return submit_all(crash_and_rerun, get_selected_names(request))


@pytest.mark.parametrize("name", MUTATING_JOBS)
def test_changes_are_applied_exactly_once(name, histories):
    after_crash, after_run, after_rerun = histories[name].result()
    assert after_crash == {}
    assert after_run and after_rerun == after_run
