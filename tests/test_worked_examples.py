"""Test jobs on small synthetic inputs against hand-computed expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from carrel.jobs import JOBS
from tests.helpers import (
    NOON,
    TODAY,
    JobExample,
    to_multiset,
    day,
    make_lookup_requests,
    rows,
    get_selected_names,
    submit_all,
    write_tables,
)


def make_export_rows(*lines):
    return [
        (line_id, table, json.dumps(record))
        for line_id, (table, record) in enumerate(lines, 1)
    ]


def make_payload_rows(route, *bodies):
    return [
        (payload_id, route, body if isinstance(body, str) else json.dumps(body))
        for payload_id, body in enumerate(bodies, 1)
    ]


BOOKS = [(7, "Tides", "Ng", "Science"), (8, "High Tides", "Ito", None)]
BOOK_RATINGS = [("7", 4)] * 7 + [("7", 5), ("007", 1), ("8", 5), ("x", 5), ("x", 5)]
REVIEWS = [
    (f"r{n:02}", book_id, "reader", "", rating, NOON + timedelta(n // 2))
    for n, (book_id, rating) in enumerate(BOOK_RATINGS)
]
STUDENT = {"student_id": 1, "name": "Ada", "email": "a@example.org"}
LOAN = {
    "loan_id": 1,
    "student_id": 1,
    "book_id": 7,
    "borrowed_on": "2024-01-01",
    "due_on": "2024-01-09",
}
FULL_BOOK = {
    "title": " Tides ",
    "author": "Ng",
    "image_url": "u",
    "publication_year": "c. 1900",
}

EXAMPLES = {
    "average_rating": JobExample(
        {
            "books": BOOKS,
            "reviews": REVIEWS,
            "lookup_requests": make_lookup_requests(
                "average",
                {"title": "TIDES"},
                {"book_id": " 007", "title": "high"},
                {"book_id": "9"},
                {"title": "Dunes"},
            ),
        },
        "request_id book_id avg_rating count error",
        [
            (1, "7", 4.12, 8, None),
            (2, "007", 1.0, 1, None),
            (3, "9", None, 0, None),
            (4, None, None, None, "book_id or title required"),
        ],
    ),
    "latest_reviews_per_request": JobExample(
        {
            "books": BOOKS,
            "reviews": REVIEWS,
            "lookup_requests": make_lookup_requests(
                "reviews",
                {"book_id": "7", "row_limit": " -3"},
                {"title": "high", "row_limit": "0"},
                {"title": "Dunes", "row_limit": "+1"},
                {"book_id": "7", "row_limit": "2.0"},
                {"book_id": "9"},
            ),
        },
        "request_id position review_id",
        [(1, 1, "r07"), (1, 2, "r06"), (1, 3, "r05"), (2, 1, "r09"), (3, 1, "r11")],
    ),
    "top_rated_per_request": JobExample(
        {
            "books": BOOKS,
            "reviews": REVIEWS,
            "lookup_requests": make_lookup_requests(
                "top",
                {},
                {"row_limit": "-4", "min_reviews": "3"},
                {"min_reviews": "many"},
            ),
        },
        "request_id position title avg_rating count",
        [
            (1, 1, "Book x", 5.0, 2),
            (1, 2, "High Tides", 5.0, 1),
            (1, 3, "Tides", 4.12, 8),
            (2, 1, "Tides", 4.12, 8),
        ],
    ),
    "read_import_rows": JobExample(
        {
            "import_rows": make_export_rows(
                ("fines", {"fine_id": 1, "amount": 1.005, "name": 5}),
                ("fines", {"fine_id": 2, "status": None, "issued_on": "2023-02-28"}),
                ("fines", {"fine_id": 3, "issued_on": "2023-02-29"}),
                ("fines", {"fine_id": "4"}),
                ("authors", {}),
            )
        },
        "line_id readable fine_id amount issued_on status",
        [
            (1, True, 1, Decimal("1.01"), TODAY, "unpaid"),
            (2, True, 2, None, date(2023, 2, 28), None),
            *((line_id, False, None, None, None, None) for line_id in (3, 4, 5)),
        ],
    ),
    "check_row_rules": JobExample(
        {
            "import_rows": make_export_rows(
                ("students", STUDENT | {"name": "", "year_of_study": 8}),
                ("students", STUDENT | {"email": None, "year_of_study": 9}),
                ("loans", LOAN | {"due_on": "2023-12-31", "returned_on": "1999-01-01"}),
                ("loans", LOAN | {"borrowed_on": None}),
                ("fines", {"fine_id": 1, "loan_id": 1, "amount": 0, "status": "Paid"}),
            )
        },
        "line_id rule",
        [
            (2, "email_required"),
            (2, "year_of_study_invalid"),
            (3, "due_on_invalid"),
            (4, "borrowed_on_required"),
            (5, "status_invalid"),
        ],
    ),
    "check_unique": JobExample(
        {
            "students": [STUDENT],
            "import_rows": make_export_rows(
                ("students", STUDENT | {"email": "A@example.org"}),
                ("students", {"student_id": 2, "email": "A@example.org"}),
                ("students", {"student_id": 1}),
                ("librarians", {"librarian_id": 1, "email": "a@example.org"}),
            ),
        },
        "line_id column_name clash first_line_id",
        [
            (1, "student_id", "stored", 1),
            (2, "email", "batch", 1),
            (3, "student_id", "stored", 1),
        ],
    ),
    "upsert_students": JobExample(
        {
            "students": [
                (1, "Ada", "Law", "a"),
                (2, "Bo", None, "b"),
                (3, "Cy", None, "c"),
            ],
            "import_rows": make_export_rows(
                *(
                    (
                        "students",
                        {"student_id": student_id, "name": name, "email": email},
                    )
                    for student_id, name, email in [
                        (1, "Old", "a"),
                        (1, "Ada", "a"),
                        (2, "Bo", "c"),
                        (4, "Di", "d"),
                        (5, "Ed", "d"),
                    ]
                )
            ),
        },
        "student_id name major email change",
        [
            (1, "Ada", None, "a", "updated"),
            (2, "Bo", None, "b", "unchanged"),
            (3, "Cy", None, "c", "unchanged"),
            (4, "Di", None, "d", "inserted"),
        ],
    ),
    "parse_payloads": JobExample(
        {
            "book_payloads": make_payload_rows(
                "strict", [{"title": " A", "author": 1}, [2], None], [], "{} {}"
            )
        },
        "payload_id position json_type members title author",
        [
            (1, 1, "object", ["author", "title"], " A", None),
            (1, 2, "list", None, None, None),
            (1, 3, "null", None, None, None),
            (2, 0, "list", None, None, None),
            (3, 0, "malformed", None, None, None),
        ],
    ),
    "ingest_books_strict": JobExample(
        {
            "book_payloads": make_payload_rows(
                "strict",
                FULL_BOOK,
                FULL_BOOK | {"author": 0},
                FULL_BOOK | {"author": 1},
                '{"ti',
            )
        },
        "payload_id error title publication_year",
        [
            (1, None, "Tides", "c. 1900"),
            (2, "title, author, and image_url are required", None, None),
            (3, "bad type", None, None),
            (4, "title, author, and image_url are required", None, None),
        ],
    ),
    "ingest_books_lenient": JobExample(
        {
            "book_payloads": make_payload_rows(
                "lenient", {"title": "A  b", "author": " "}, {"Title": "A"}, ["A"]
            )
        },
        "payload_id error title author",
        [
            (1, None, "A  b", None),
            (2, "Title is required", None, None),
            (3, "bad type", None, None),
        ],
    ),
    "build_call_log": JobExample(
        {
            "handler_calls": [(1, "f", 123450, None, NOON)] * 2
            + [(2, "f", -50, None, NOON), (3, "f", 9, "", NOON)]
        },
        "call_id status execution_time message created_at",
        [
            (1, "success", 0.1235, None, NOON),
            (2, "success", -0.0001, None, NOON),
            (3, "error", None, "", NOON),
        ],
    ),
    "daily_loans_out": JobExample(
        {
            "books": BOOKS,
            "loans": [
                (1, 1, 7, None, day(30), day(31), None),
                (2, 1, 8, None, day(31), day(31), day(31)),
                (3, 1, 9, None, day(31), day(31), TODAY),
            ],
        },
        "day category checkouts loans_out overdue",
        [
            *(
                (day(30), "Science", 1, 1, 0),
                (day(31), "Science", 0, 1, 0),
                (TODAY, "Science", 0, 1, 1),
            ),
            *(
                (day(30), None, 0, 0, 0),
                (day(31), None, 2, 1, 0),
                (TODAY, None, 0, 0, 0),
            ),
        ],
    ),
    "overlapping_loans": JobExample(
        {
            "loans": [
                (9, 1, 7, None, day(1), day(9), day(5)),
                (2, 1, 7, None, day(5), day(9), day(8)),
                (3, 1, 7, None, day(6), day(9), None),
                (4, 1, 7, None, day(7), day(9), None),
            ]
        },
        "loan_id blocking_loan_id both_open",
        [(3, 2, False), (4, 3, True)],
    ),
    "merge_student_accounts": JobExample(
        {
            "students": [
                (student_id, "Ada", None, email)
                for student_id, email in enumerate(["aé", "Aé", "aÉ", " aé"], 1)
            ],
            "loans": [
                (loan_id, student_id, 7, None, day(1), day(9))
                for loan_id, student_id in enumerate([1, 2, 2, 3, 99], 1)
            ],
            "fines": [
                (1, 2, Decimal("1.50"), TODAY, None, "unpaid"),
                (2, 3, Decimal(4), TODAY, None, "paid"),
            ],
        },
        "student_id kept_id kept loans_before loans_after total_unpaid",
        [
            (1, 1, True, 1, 3, Decimal("1.50")),
            (2, 1, False, 2, 0, 0),
            (3, 3, True, 1, 1, 0),
            (4, 4, True, 0, 0, 0),
        ],
    ),
    "merge_branch_library": JobExample(
        {
            "students": [STUDENT],
            "books": BOOKS,
            "librarians": [(5, "Lee", "l", "morning"), (3, "Lee", "l", "evening")],
            "loans": [(1, 1, 7, None, day(1), day(9), None)],
            "import_rows": make_export_rows(
                ("students", STUDENT | {"student_id": 50}),
                (
                    "librarians",
                    {
                        "librarian_id": 60,
                        "name": "Lee",
                        "email": "l",
                        "shift": "morning",
                    },
                ),
                *(
                    ("books", {"book_id": book_id, "title": "T", "author": "A"})
                    for book_id in (7, 70)
                ),
                (
                    "loans",
                    LOAN
                    | {"loan_id": 80, "student_id": 50, "returned_on": "2024-01-02"},
                ),
                (
                    "loans",
                    LOAN
                    | {
                        "loan_id": 81,
                        "student_id": 50,
                        "book_id": 70,
                        "checked_out_by": 60,
                    },
                ),
                ("loans", LOAN | {"student_id": 50}),
                *(
                    ("fines", {"fine_id": loan_id, "loan_id": loan_id, "amount": 1})
                    for loan_id in (80, 81, 1)
                ),
                ("loans", LOAN | {"loan_id": 82}),
            ),
        },
        "line_id outcome row_id student_id checked_out_by",
        [
            *((1, "known_email", 1, None, None), (2, "known_email", 3, None, None)),
            *((3, "known_id", 7, None, None), (4, "added", 70, None, None)),
            *(
                (5, "book_on_loan", None, None, None),
                (6, "added", 81, 1, 3),
                (7, "known_id", 1, None, None),
            ),
            *(
                (8, "missing_parent", None, None, None),
                (9, "added", 81, None, None),
                (10, "added", 1, None, None),
            ),
            (11, "missing_parent", None, None, None),
        ],
    ),
    "top_up_fines": JobExample(
        {
            "loans": [
                (loan_id, 1, 7, None, day(1), day(9)) for loan_id in range(10, 200, 10)
            ],
            "fines": [
                (fine_id, 10, Decimal(1), TODAY, None, "paid") for fine_id in range(8)
            ],
        },
        "fine_id loan_id reason",
        [(8, 10, "Seed fine 1"), (9, 20, "Seed fine 2")],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_job(name):
        tables, columns, _ = EXAMPLES[name]
        return rows(
            JOBS[name](spark, write_tables(root / name, **tables)), *columns.split()
        )

    return submit_all(run_job, get_selected_names(request))


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(name, results):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name].expected)
