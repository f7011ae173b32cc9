"""Test reports on a small synthetic library dataset against hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, product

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

DECEMBER, JANUARY = date(2023, 12, 1), day(1)


def make_reviews(*entries):
    """Build the reviews table from (book_id, rating) tuples, optionally followed by created_at, reviewer and text."""

    def make_review(
        index, book_id, rating, created_at=NOON, reviewer="reader", text=""
    ):
        return f"r{index:02}", book_id, reviewer, text, rating, created_at

    return {
        "reviews": [make_review(index, *entry) for index, entry in enumerate(entries)]
    }


def make_handler_calls(*entries):
    """Build calls for one handler from (duration, error, minutes after noon) tuples, duplicating the last call."""
    calls = [
        (call_id, "f", *entry[:2], NOON + timedelta(minutes=entry[2]))
        for call_id, entry in enumerate(entries)
    ]
    return {"handler_calls": [*calls, calls[-1]]}


def make_lookup_tables(route, *requests):
    return LIBRARY_TABLES | {"lookup_requests": make_lookup_requests(route, *requests)}


LIBRARY_TABLES = {
    "students": [
        (1, "Ada", "Maths", "a@example.org"),
        (2, "Bo", None, "b@example.org"),
        (3, "Cy", "Maths", "c@x.org"),
    ],
    "librarians": [(1, "Lee", "l@example.org", "morning")],
    "books": [
        (7, "Tides", "Ng", "Science", 1990),
        (8, "high tides", " Ng ", None, 2001),
        (9, "Écume", "Ito", "Science"),
        (10, "TIDES!", "ng", "Art", None, "cover"),
        (11, "Dunes", None, "Art", None, "cover"),
    ],
    "loans": [
        (1, 1, 7, 1, DECEMBER, date(2023, 12, 15), date(2023, 12, 21)),
        (2, 1, 7, 1, day(5), day(20)),
        (3, 2, 8, None, day(2), day(16), day(12)),
        (4, 1, 9, 1, day(3), day(10)),
        (5, 2, 10, 1, day(25), TODAY),
        (6, 99, 8, 1, day(2), day(4), day(1)),
    ],
    "fines": [
        (1, 1, Decimal("2.50"), date(2023, 12, 21), "Returned late", "unpaid"),
        (2, 1, Decimal("7.50"), day(2), "Manual late fee", "unpaid"),
        (3, 3, Decimal(0), day(12), "Returned late", "unpaid"),
        (4, 2, Decimal(4), day(2), "Overdue (not returned)", "paid"),
        (5, 77, Decimal(1), day(2), "Returned late", "unpaid"),
        (6, 4, Decimal(9), DECEMBER, "Torn", "waived"),
    ],
    **make_reviews(
        ("7", 5),
        ("7", 4),
        ("007", 3),
        ("8", 2),
        ("8", 4),
        ("08", 3),
        *[("11", 1)] * 3,
        ("x", 1),
    ),
}

# Students 1-5 each borrow books 1-5. Student 6 borrows four of those, plus one book that no one else borrows.
STUDENT_BOOK_PAIRS = [
    *product(range(1, 6), repeat=2),
    (1, 1),
    *((6, book_id) for book_id in (1, 2, 3, 4, 6)),
]
CO_BORROWING_TABLES = {
    "students": [
        (student_id, "Name", None, f"{student_id}@example.org")
        for student_id in range(1, 7)
    ],
    "books": [(book_id, "Title") for book_id in range(1, 7)],
    "loans": [
        (loan_id, *pair, None, day(1), day(9))
        for loan_id, pair in enumerate(STUDENT_BOOK_PAIRS)
    ],
}

MULTI_MONTH_REVIEWS = make_reviews(
    ("7", 1, datetime(2023, 10, 31, 23, 59), "a", "dull"),
    ("7", 3, datetime(2023, 11, 1), "b", " \n"),
    ("7", 5, datetime(2023, 11, 30), "c", "fine"),
    ("7", 2),
)
TITLE_LOOKUP_TABLES = make_lookup_tables(
    "reviews", {"title": " tides"}, {"title": "Du-nes"}
)

EXAMPLES = {
    "table_counts": JobExample(
        LIBRARY_TABLES,
        "table_name row_count",
        [("students", 3), ("books", 5), ("librarians", 1), ("loans", 6), ("fines", 6)],
    ),
    "first_active_loan": JobExample(LIBRARY_TABLES, "loan_id due_on", [(2, day(20))]),
    "first_unpaid_fine": JobExample(LIBRARY_TABLES, "fine_id status", [(1, "unpaid")]),
    "assess_overdue_fines": JobExample(
        LIBRARY_TABLES, "loan_id fine_id issued_on", [(2, 7, TODAY), (4, 8, TODAY)]
    ),
    "assess_late_return_fines": JobExample(
        LIBRARY_TABLES, "loan_id fine_id reason", [(1, 7, "Returned late")]
    ),
    "book_availability": JobExample(
        LIBRARY_TABLES,
        "book_id state open_loans next_due last_student_id idle_days",
        [
            (7, "overdue", 1, day(20), 1, None),
            (8, "available", 0, None, 99, 20),
            (9, "overdue", 1, day(10), 1, None),
            (10, "on_loan", 1, TODAY, 2, None),
            (11, "available", 0, None, None, None),
        ],
    ),
    "book_scorecard": JobExample(
        LIBRARY_TABLES,
        "book_id loans_count borrowers late_returns fines_total review_count mean_rating demand_rank",
        [
            (7, 2, 1, 1, 14, 3, 4.0, 1),
            (8, 2, 2, 0, 0, 3, 3.0, 1),
            (9, 1, 1, 0, 9, 0, None, 3),
            (10, 1, 1, 0, 0, 0, None, 3),
            (11, 0, 0, 0, 0, 3, 1.0, 5),
        ],
    ),
    "borrower_retention": JobExample(
        LIBRARY_TABLES
        | {
            "loans": [
                *LIBRARY_TABLES["loans"],
                (7, 3, 11, 1, date(2023, 12, 31), day(9)),
            ]
        },
        "cohort months_since borrowers cohort_size retention",
        [(DECEMBER, 0, 2, 2, 1.0), (DECEMBER, 1, 1, 2, 0.5), (JANUARY, 0, 1, 1, 1.0)],
    ),
    "circulation_rollup": JobExample(
        LIBRARY_TABLES,
        "depth month category shift loans_count borrowers late_returns mean_days_out",
        [
            (0, None, None, None, 6, 3, 1, 15.0),
            (1, DECEMBER, None, None, 1, 1, 1, 20.0),
            (2, DECEMBER, "Science", None, 1, 1, 1, 20.0),
            (3, DECEMBER, "Science", "morning", 1, 1, 1, 20.0),
            (1, JANUARY, None, None, 5, 3, 0, 10.0),
            (2, JANUARY, "Science", None, 2, 1, 0, None),
            (3, JANUARY, "Science", "morning", 2, 1, 0, None),
            (2, JANUARY, "Art", None, 1, 1, 0, None),
            (3, JANUARY, "Art", "morning", 1, 1, 0, None),
            (2, JANUARY, None, None, 2, 2, 0, 10.0),
            (3, JANUARY, None, None, 1, 1, 0, 10.0),
            (3, JANUARY, None, "morning", 1, 1, 0, None),
        ],
    ),
    "fine_reconciliation": JobExample(
        LIBRARY_TABLES,
        "loan_id finding fine_count charged",
        [
            (1, "charged_repeatedly", 2, 10),
            (3, "not_late", 1, 0),
            (4, "uncharged", 0, 0),
            (77, "no_such_loan", 1, 1),
        ],
    ),
    "overdue_notices": JobExample(
        LIBRARY_TABLES,
        "student_id overdue_loans titles max_days_overdue total_unpaid",
        [(1, 2, ["Écume", "Tides"], 22, 10)],
    ),
    "student_statements": JobExample(
        LIBRARY_TABLES,
        "student_id line_number fine_id balance",
        [(1, 1, 6, 0), (1, 2, 1, 2.5), (1, 3, 2, 10), (1, 4, 4, 10), (2, 1, 3, 0)],
    ),
    "unpaid_fine_aging": JobExample(
        LIBRARY_TABLES,
        "major age_band fine_count debtors total_unpaid share",
        [
            ("Maths", "0-30", 1, 1, 7.5, 0.75),
            ("Maths", "31-90", 1, 1, 2.5, 0.25),
            (None, "0-30", 1, 1, 0, None),
        ],
    ),
    "borrowing_core": JobExample(
        CO_BORROWING_TABLES,
        "member_type member_id partners",
        list(product(("student", "book"), range(1, 6), [5])),
    ),
    "co_borrowed_books": JobExample(
        CO_BORROWING_TABLES,
        "book_a book_b shared similarity",
        [
            *((*pair, 6, 1.0) for pair in combinations(range(1, 5), 2)),
            *((book_id, 5, 5, 5 / 6) for book_id in range(1, 5)),
        ],
    ),
    "list_books": JobExample(
        LIBRARY_TABLES,
        "position book_id author",
        [(1, 11, ""), (2, 8, " Ng "), (3, 7, "Ng"), (4, 10, "ng"), (5, 9, "Ito")],
    ),
    "author_directory": JobExample(
        LIBRARY_TABLES,
        "author num_books num_titles first_year last_year categories loans_count",
        [
            ("Ng", 2, 2, 1990, 2001, ["Science"], 4),
            ("Ito", 1, 1, None, None, ["Science"], 1),
            ("ng", 1, 1, None, None, ["Art"], 1),
        ],
    ),
    "duplicate_book_clusters": JobExample(
        LIBRARY_TABLES,
        "book_id cluster_id cluster_size",
        [(7, 7, 3), (10, 7, 3), (11, 7, 3), (8, 8, 1), (9, 9, 1)],
    ),
    "answer_search_requests": JobExample(
        make_lookup_tables(
            "search",
            {"q": " TIDES "},
            {"q": "Écume"},
            {"q": "_cume"},
            {},
            {"q": "tides%ng"},
            {"q": "ito"},
        ),
        "term hits first_book_id",
        [
            ("tides", 3, 8),
            ("écume", 0, None),
            ("_cume", 1, 9),
            ("", 5, 11),
            ("tides%ng", 0, None),
            ("ito", 1, 9),
        ],
    ),
    "title_match_candidates": JobExample(
        TITLE_LOOKUP_TABLES,
        "title tier candidates book_id",
        [
            *[("tides", 1, 1, 7), ("tides", 2, 3, 8), ("tides", 3, 3, 7)],
            *[("Du-nes", 1, 0, None), ("Du-nes", 2, 0, None), ("Du-nes", 3, 1, 11)],
        ],
    ),
    "match_title_exact": JobExample(
        TITLE_LOOKUP_TABLES, "title book_id", [("tides", 7)]
    ),
    "match_title_partial": JobExample(
        TITLE_LOOKUP_TABLES, "title book_id", [("tides", 8)]
    ),
    "match_title_normalized": JobExample(
        TITLE_LOOKUP_TABLES, "title book_id", [("tides", 7), ("Du-nes", 11)]
    ),
    "unmet_title_demand": JobExample(
        make_lookup_tables(
            "average",
            *(
                {"title": title}
                for title in ("sea-fog", "sea-fog ", "Sea Fog", "tides", "???")
            ),
            {"title": "Sea Fog", "book_id": "7"},
        ),
        "title_key title requests spellings",
        [("seafog", "sea-fog", 3, 2)],
    ),
    "top_rated_available_books": JobExample(
        LIBRARY_TABLES,
        "category position book_id mean_rating review_count",
        [(None, 1, 8, 3.0, 3), ("Art", 1, 11, 1.0, 3)],
    ),
    "monthly_rating_trend": JobExample(
        MULTI_MONTH_REVIEWS,
        "month review_count mean_rating running_mean recent_mean",
        [
            (date(2023, 10, 1), 1, 1.0, 1.0, 1.0),
            (date(2023, 11, 1), 2, 4.0, 3.0, 3.0),
            (JANUARY, 1, 2.0, 2.75, 10 / 3),
        ],
    ),
    "rating_distribution": JobExample(
        MULTI_MONTH_REVIEWS,
        "review_count stars median_rating with_text",
        [(4, [1, 1, 1, 0, 1], 2.5, 2)],
    ),
    "repeat_review_impact": JobExample(
        make_reviews(
            *(
                ("7", rating, NOON + timedelta(seconds=offset_seconds))
                for rating, offset_seconds in [(5, 0), (5, 60), (5, 121), (1, 122)]
            ),
            ("7", 4, NOON, "Reader"),
            ("8", 1),
        ),
        "book_id review_count reviewers double_submissions mean_rating latest_mean",
        [("7", 5, 2, 1, 4.0, 2.5)],
    ),
    "review_bursts": JobExample(
        make_reviews(
            *[
                ("7", 5, NOON - timedelta(31)),
                *[("7", 5, NOON - timedelta(30))] * 4,
                *[("7", 1)] * 5,
            ],
            *[("8", 2, NOON - timedelta(1)), ("8", 4)] * 5,
        ),
        "book_id day review_count prior_count mean_rating other_mean",
        [("7", day(15), 5, 4, 1.0, 5.0), ("8", day(14), 5, 0, 2.0, 4.0)],
    ),
    "export_reviews_json": JobExample(
        make_reviews(("007", 5, NOON + timedelta(seconds=7.9), "Zoé", '"a"\n')),
        "review_id book_id created_at rating reviewer text",
        [("r00", "007", "Mon, 15 Jan 2024 12:00:07 GMT", 5, "Zoé", '"a"\n')],
    ),
    "handler_health_daily": JobExample(
        make_handler_calls(
            *((elapsed, None, 0) for elapsed in (40, 10, 30, 20, -5)),
            (1, "b", 0),
            (1, "", 0),
            (1, "x", 720),
        ),
        "day calls errors p50_us p95_us top_error",
        [(day(15), 7, 2, 20, 40, ""), (day(16), 1, 1, None, None, "x")],
    ),
    "handler_error_episodes": JobExample(
        make_handler_calls(
            *[(1, None, 0)] * 3,
            *[(1, None, 2)] * 4,
            *((1, "", minute) for minute in (0, 2, 5, 5, 11, 11)),
        ),
        "first_minute last_minute calls errors",
        [(NOON, NOON + timedelta(minutes=5), 6, 3)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")

    def run_job(name):
        tables, columns, _ = EXAMPLES[name]
        return rows(
            JOBS[name](spark, write_tables(root / name, **tables)), *columns.split()
        )

    return submit_all(run_job, get_selected_names(request))


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(name, results):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name].expected)
