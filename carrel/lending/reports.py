"""Standard reports for the lending desk."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from carrel.lending.rules import IS_OPEN, IS_UNPAID
from carrel.operators.joins import union_all
from carrel.operators.ordering import with_row_numbers_presorted
from carrel.operators.tables import evolve_schema

_REPORT_SCHEMA = {
    "report": "string",
    "position": "bigint",
    "row_id": "bigint",
    "label": "string",
    "quantity": "bigint",
    "total_unpaid": "decimal(22,2)",
    "book": "string",
    "borrowed_on": "date",
    "due_on": "date",
    "librarian": "string",
    "shift": "string",
}


def active_loans(
    loans: DataFrame, students: DataFrame, books: DataFrame, librarians: DataFrame
) -> DataFrame:
    """Return open loans whose student and book exist, ordered by due date. ``librarian`` may be null."""
    return (
        loans.filter(IS_OPEN)
        .join(students.selectExpr("student_id", "name AS student"), "student_id")
        .join(books.selectExpr("book_id", "title AS book"), "book_id")
        .join(
            librarians.selectExpr(
                "librarian_id AS checked_out_by", "name AS librarian"
            ),
            "checked_out_by",
            "left",
        )
        .select("loan_id", "student", "book", "borrowed_on", "due_on", "librarian")
        .orderBy("due_on", "loan_id")
    )


def books_per_category(books: DataFrame) -> DataFrame:
    """Count the books in each category, in descending order. Null categories form their own group."""
    return (
        books.groupBy("category")
        .agg(expr("count(*) AS num_books"))
        .orderBy(desc("num_books"), "category")
    )


def frequent_borrowers(
    loans: DataFrame, students: DataFrame, min_loans: int = 2
) -> DataFrame:
    """Find students with at least ``min_loans`` loans, open or returned, ordered by descending loan count."""
    loan_counts = (
        loans.groupBy("student_id")
        .agg(expr("count(*) AS loans_count"))
        .filter(f"loans_count >= {min_loans}")
    )
    return (
        students.join(loan_counts, "student_id")
        .select("student_id", "name", "loans_count")
        .orderBy(desc("loans_count"), "name", "student_id")
    )


def join_fines_to_loans(fines: DataFrame, loans: DataFrame) -> DataFrame:
    """Add the loan's ``student_id`` to each fine, dropping fines with no matching loan."""
    return fines.join(loans.select("loan_id", "student_id"), "loan_id")


def with_total_unpaid(
    students: DataFrame, loans: DataFrame, fines: DataFrame
) -> DataFrame:
    """Add ``total_unpaid``, the exact sum of unpaid fines or 0.00, to a table with one row per student."""
    unpaid_totals = (
        join_fines_to_loans(fines.filter(IS_UNPAID), loans)
        .groupBy("student_id")
        .agg(expr("sum(amount) AS _owed"))
    )
    return students.join(unpaid_totals, "student_id", "left").selectExpr(
        *students.columns, "coalesce(_owed, 0) AS total_unpaid"
    )


def unpaid_fines_per_student(
    students: DataFrame, loans: DataFrame, fines: DataFrame
) -> DataFrame:
    """Sum the unpaid fines of every student, in descending order."""
    totals = with_total_unpaid(students.select("student_id", "name"), loans, fines)
    return totals.orderBy(desc("total_unpaid"), "name", "student_id")


def librarian_productivity(librarians: DataFrame, loans: DataFrame) -> DataFrame:
    """Count the loans processed by every librarian, in descending order."""
    loan_counts = loans.groupBy(expr("checked_out_by AS librarian_id")).count()
    return (
        librarians.join(loan_counts, "librarian_id", "left")
        .selectExpr(
            "librarian_id", "name", "shift", "coalesce(count, 0) AS loans_processed"
        )
        .orderBy(desc("loans_processed"), "name", "librarian_id")
    )


def build_desk_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all five reports from the lending tables, keyed by report name."""
    students, books, librarians, loans = (
        tables[name] for name in ("students", "books", "librarians", "loans")
    )
    return {
        "active_loans": active_loans(loans, students, books, librarians),
        "books_per_category": books_per_category(books),
        "frequent_borrowers": frequent_borrowers(loans, students),
        "unpaid_fines_per_student": unpaid_fines_per_student(
            students, loans, tables["fines"]
        ),
        "librarian_productivity": librarian_productivity(librarians, loans),
    }


def report_rows(name: str, report: DataFrame) -> DataFrame:
    """Convert a sorted report from ``build_desk_reports`` to the common schema, with row numbers in ``position``."""
    source_columns = {
        "row_id": ("loan_id", "student_id", "librarian_id"),
        "label": ("student", "category", "name"),
        "quantity": ("num_books", "loans_count", "loans_processed"),
    }
    renamed = report.withColumnsRenamed(
        {
            source: target
            for target, sources in source_columns.items()
            for source in sources
        }
    )
    return evolve_schema(
        with_row_numbers_presorted(renamed, "position").withColumn("report", lit(name)),
        _REPORT_SCHEMA,
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_all(
        table.select(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, table in tables.items()
    )


def first_unpaid_fine(fines: DataFrame, limit: int = 1) -> DataFrame:
    """Return the unpaid fines with the lowest ids, which are the next to be paid."""
    unpaid_fines = fines.filter(IS_UNPAID).selectExpr(
        "'BEFORE UPDATE' AS stage", "fine_id", "status"
    )
    return unpaid_fines.orderBy("fine_id").limit(limit)


def first_active_loan(loans: DataFrame, limit: int = 1) -> DataFrame:
    """Return the open loans with the lowest ids, which are the next to be returned."""
    open_loans = loans.filter(IS_OPEN).selectExpr(
        "'BEFORE RETURN' AS stage", "loan_id", "borrowed_on", "due_on", "returned_on"
    )
    return open_loans.orderBy("loan_id").limit(limit)
