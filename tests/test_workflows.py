"""Test that each job's output is visible to downstream jobs. All requests and records are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from carrel.jobs import JOBS
from tests.helpers import (
    add_parquet_file,
    to_multiset,
    rows,
    get_selected_names,
    submit_all,
    read_stored_tables,
    write_tables,
)

NOON = datetime(2024, 1, 15, 12)
EXISTING_REVIEW = ("0" * 24, "5", "someone", "", 2, datetime(2023, 1, 1))
WEB_TABLES = {
    "books": [(5, "Old Tides", "Ng", "Law", 1999)],
    "reviews": [EXISTING_REVIEW],
    "book_payloads": [
        (
            1,
            "lenient",
            json.dumps({"title": "Tides", "publication_year": "c. 1900"}),
            NOON,
        )
    ],
    "review_requests": [
        (
            1,
            "add",
            json.dumps({"book_title": "tides", "reviewer": "me", "rating": 4}),
            None,
            NOON,
        )
    ],
    "lookup_requests": [
        (1, "average", None, None, "Tides"),
        (2, "reviews", None, None, "?"),
        (3, "top"),
        (4, "search", "ti"),
    ],
}


def test_add_and_search_book_then_add_and_delete_review(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **WEB_TABLES)
    store_dir = str(tmp_path / "out")
    JOBS["load_catalog"](spark, input_dir, store_dir)
    assert rows(
        JOBS["search_books"](spark, store_dir, "tides"), "book_id", "publication_year"
    ) == [(5, "1999"), (6, "c. 1900")]
    assert rows(JOBS["check_stored_rules"](spark, store_dir), "rule") == [
        ("author_required",)
    ]

    ((review_id,),) = rows(
        JOBS["ingest_reviews"](spark, input_dir, store_dir), "review_id"
    )
    JOBS["refresh_review_store"](spark, input_dir, store_dir)
    assert rows(JOBS["latest_reviews"](spark, store_dir), "review_id", "book_id") == [
        (review_id, "6"),
        EXISTING_REVIEW[:2],
    ]
    assert rows(JOBS["average_rating"](spark, store_dir)) == [(1, "6", 4.0, 1, None)]

    add_parquet_file(
        tmp_path / "later", "review_requests", [(2, "delete", None, review_id, NOON)]
    )
    assert rows(
        JOBS["delete_reviews"](spark, str(tmp_path / "later"), store_dir), "removed"
    ) == [(True,)]
    assert rows(JOBS["average_rating"](spark, f"{store_dir},{input_dir}")) == [
        (1, "6", None, 0, None)
    ]


def test_all_lookups_read_updated_tables(spark, tmp_path):
    responses = rows(
        JOBS["serve_web_requests"](
            spark, write_tables(tmp_path / "in", **WEB_TABLES), str(tmp_path / "out")
        )
    )
    ((review_id, *_),) = set(read_stored_tables(spark, tmp_path / "out")["reviews"]) - {
        EXISTING_REVIEW
    }
    assert sorted(responses) == [
        (1, 1, "average", "6", "Tides", 1, 4.0, None, None, None),
        (2, 1, "reviews", None, None, None, None, review_id, NOON, None),
        (
            2,
            2,
            "reviews",
            None,
            None,
            None,
            None,
            EXISTING_REVIEW[0],
            EXISTING_REVIEW[-1],
            None,
        ),
        (3, 1, "top", "6", "Tides", 1, 4.0, None, None, None),
        (3, 2, "top", "5", "Old Tides", 1, 2.0, None, None, None),
        (4, 1, "search", "5", "Old Tides", 2, None, None, None, None),
    ]


def test_report_reads_unchanged_tables_from_input(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        students=[(1, "Ada", None, "a")],
        loans=[(1, 1, 1, None, date(2024, 1, 1), date(2024, 1, 9))],
        fines=[
            (fine_id, 1, Decimal(fine_id), date(2024, 1, 9), None, "unpaid")
            for fine_id in (1, 2)
        ],
        desk_requests=[{"seq": 1, "kind": "pay", "fine_id": 1}],
    )
    JOBS["pay_fines"](spark, input_dir, str(tmp_path / "out"))
    assert rows(JOBS["unpaid_fines_per_student"](spark, str(tmp_path / "out"))) == [
        (1, "Ada", 2)
    ]


# Maps each job that merges an export to the target table it updates in these tests and its quarantine table.
MERGE_JOB_OUTPUTS = {
    "upsert_students": ("students", "refused_roster_lines"),
    "adopt_branch_books": ("books", "refused_book_lines"),
    "merge_branch_library": ("books", "refused_branch_lines"),
}


@pytest.fixture(scope="module")
def after_exports(request, spark, tmp_path_factory):
    """Return each job's stored tables after merging two exports with the same line IDs, then retrying the first."""
    root = tmp_path_factory.mktemp("exports")

    def run_job(name):
        for run_index, record_id in enumerate((1, 2, 1)):
            record = {
                "student_id": record_id,
                "book_id": record_id,
                "author": "A",
            } | dict.fromkeys(("name", "title", "email"), f"new {record_id}")
            lines = [
                (1, MERGE_JOB_OUTPUTS[name][0], json.dumps(record)),
                (2, MERGE_JOB_OUTPUTS[name][0], f"broken {record_id}"),
            ]
            JOBS[name](
                spark,
                write_tables(root / f"{name}{run_index}", import_rows=lines),
                str(root / name),
            )
        return read_stored_tables(spark, root / name)

    return submit_all(run_job, get_selected_names(request))


@pytest.mark.parametrize("name", MERGE_JOB_OUTPUTS)
def test_each_export_line_is_applied_or_quarantined_exactly_once(name, after_exports):
    target_rows, quarantined_rows = (
        after_exports[name].result()[table] for table in MERGE_JOB_OUTPUTS[name]
    )
    assert to_multiset(row[:2] for row in target_rows.elements()) == to_multiset(
        [(1, "new 1"), (2, "new 2")]
    )
    assert sorted(row[-1] for row in quarantined_rows.elements()) == [
        "broken 1",
        "broken 2",
    ]
