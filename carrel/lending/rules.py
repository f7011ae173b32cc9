"""Shared SQL predicates, column defaults and declarative integrity constraints for the lending tables."""

from datetime import date
from typing import NamedTuple

IS_OPEN = "returned_on IS NULL"
IS_RETURNED_LATE = "returned_on > due_on"
IS_UNPAID = "status = 'unpaid'"


def overdue_condition(today: date) -> str:
    """Return a SQL predicate for loans that are still open after their due date."""
    return f"({IS_OPEN} AND due_on < DATE '{today}')"


def late_condition(today: date) -> str:
    """Return a SQL predicate, which never evaluates to null, for loans that were returned late or are overdue."""
    return f"coalesce(returned_on, DATE '{today}') > due_on"


def get_column_defaults(today: date) -> dict[str, dict[str, date | str]]:
    """Return the default values for omitted columns, by table. Explicit nulls are never replaced."""
    return {
        "loans": {"borrowed_on": today},
        "fines": {"issued_on": today, "status": "unpaid"},
    }


REQUIRED_COLUMNS = {
    "students": ("student_id", "name", "email"),
    "books": ("book_id", "title", "author"),
    "librarians": ("librarian_id", "name", "email", "shift"),
    "loans": ("loan_id", "student_id", "book_id", "borrowed_on", "due_on"),
    "fines": ("fine_id", "loan_id", "amount", "issued_on", "status"),
}

# CHECK constraints by table and column. As in SQL, a check that evaluates to null passes.
CHECK_CONSTRAINTS = {
    "students": {"year_of_study": "year_of_study BETWEEN 1 AND 8"},
    "books": {"publication_year": "publication_year BETWEEN 1400 AND 2100"},
    "librarians": {"shift": "shift IN ('morning', 'evening')"},
    "loans": {"due_on": "due_on >= borrowed_on"},
    "fines": {
        "amount": "amount >= 0",
        "status": "status IN ('unpaid', 'paid', 'waived')",
    },
}

TABLES_WITH_UNIQUE_EMAIL = ("students", "librarians")


class ForeignKey(NamedTuple):
    """A column whose non-null values must reference a primary key in the parent table."""

    column: str
    parent: str


FOREIGN_KEYS = {
    "loans": (
        ForeignKey("student_id", "students"),
        ForeignKey("book_id", "books"),
        ForeignKey("checked_out_by", "librarians"),
    ),
    "fines": (ForeignKey("loan_id", "loans"),),
}
