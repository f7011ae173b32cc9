"""Read-only jobs over the lending tables: desk reports, audits, accounts and circulation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.lending import accounts, audits, circulation, integrity, reports
from carrel.plans.dates import TODAY
from carrel.reviews import scorecard
from carrel.sources.tables import scan_table, scan_tables


def active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active loans with borrower, book and librarian, ordered by due date."""
    return reports.active_loans(
        **scan_tables(spark, data_dir, "loans", "students", "books", "librarians")
    )


def books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books in each category."""
    return reports.books_per_category(scan_table(spark, data_dir, "books"))


def frequent_borrowers(
    spark: SparkSession, data_dir: str, min_loans: int = 2
) -> DataFrame:
    """List the students with at least ``min_loans`` loans."""
    return reports.frequent_borrowers(
        **scan_tables(spark, data_dir, "loans", "students"), min_loans=min_loans
    )


def unpaid_fines_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the unpaid fines per student."""
    return reports.unpaid_fines_per_student(
        **scan_tables(spark, data_dir, "students", "loans", "fines")
    )


def librarian_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans processed by each librarian."""
    return reports.librarian_productivity(
        **scan_tables(spark, data_dir, "librarians", "loans")
    )


def first_unpaid_fine(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """Return the first ``limit`` unpaid fines awaiting payment."""
    return reports.first_unpaid_fine(scan_table(spark, data_dir, "fines"), limit)


def first_active_loan(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """Return the first ``limit`` active loans awaiting return."""
    return reports.first_active_loan(scan_table(spark, data_dir, "loans"), limit)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loans and fines whose foreign keys reference a missing row."""
    return integrity.check_foreign_keys(scan_tables(spark, data_dir))


def check_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored rows with a missing required value or an invalid value."""
    return audits.check_stored_rules(scan_tables(spark, data_dir))


def duplicate_student_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate student accounts that share a normalized email address."""
    return audits.find_duplicate_student_accounts(
        **scan_tables(spark, data_dir, "students", "loans")
    )


def overlapping_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loans that started before an earlier loan of the same book was returned."""
    return audits.overlapping_loans(scan_table(spark, data_dir, "loans"))


def fine_reconciliation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Reconcile fines against loans to find missing, duplicate and unwarranted late fines."""
    return audits.fine_reconciliation(
        **scan_tables(spark, data_dir, "loans", "fines"), today=today
    )


def overdue_notices(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build a notice for each student with overdue books."""
    return accounts.overdue_notices(
        **scan_tables(spark, data_dir, "students", "loans", "books", "fines"),
        today=today
    )


def student_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each student's fines by date, with a running unpaid balance."""
    return accounts.student_statements(
        **scan_tables(spark, data_dir, "students", "loans", "fines")
    )


def unpaid_fine_aging(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build an aging report of unpaid fines by major."""
    return accounts.unpaid_fine_aging(
        **scan_tables(spark, data_dir, "fines", "loans", "students"), today=today
    )


def book_availability(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report whether each book is available, on loan or overdue."""
    return circulation.book_availability(
        **scan_tables(spark, data_dir, "books", "loans"), today=today
    )


def circulation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans by month, category and shift, with subtotals at every level."""
    return circulation.circulation_rollup(
        **scan_tables(spark, data_dir, "loans", "books", "librarians")
    )


def daily_loans_out(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the books on loan and overdue per category for each past day."""
    return circulation.daily_loans_out(
        **scan_tables(spark, data_dir, "loans", "books"), today=today
    )


def borrower_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in later months for each monthly cohort of new borrowers."""
    return circulation.borrower_retention(
        **scan_tables(spark, data_dir, "loans", "students")
    )


def book_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's loans, fines and reviews to support purchase and withdrawal decisions."""
    return scorecard.book_scorecard(
        **scan_tables(spark, data_dir, "books", "loans", "fines", "reviews")
    )
