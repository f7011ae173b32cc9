"""Data quality audits that validate the stored history against the lending rules."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carrel.functions.text import ascii_lower, strip
from carrel.lending.charges import LATENESS_REASONS
from carrel.lending.integrity import broken_rules
from carrel.lending.rules import IS_OPEN, late_condition
from carrel.operators.joins import lookup, union_all
from carrel.operators.ordering import with_preceding_max
from carrel.sources.schemas import key_of


def overlapping_loans(loans: DataFrame) -> DataFrame:
    """Return the loans that started before an earlier loan of the same book was returned.

    The blocking loan is the earlier loan with the latest return date. Open loans count as latest, and
    ties are broken by lowest id. A running maximum per book finds it without a self-join.
    """
    return_sort_key = expr(
        f"struct({IS_OPEN} AS is_open, returned_on, ~loan_id AS inverted_id)"
    )
    history = loans.select("loan_id", "book_id", "borrowed_on", "returned_on")
    return (
        with_preceding_max(
            history, ["book_id"], ["borrowed_on", "loan_id"], blocker=return_sort_key
        )
        .filter("blocker.is_open OR blocker.returned_on > borrowed_on")
        .selectExpr(
            "loan_id",
            "book_id",
            "borrowed_on",
            "~blocker.inverted_id AS blocking_loan_id",
            f"blocker.is_open AND {IS_OPEN} AS both_open",
        )
    )


def fine_reconciliation(loans: DataFrame, fines: DataFrame, today: date) -> DataFrame:
    """Reconcile lateness fines with loans and return mismatches: late loans need exactly one fine, others none."""
    charges = (
        fines.filter(col("reason").isin(*LATENESS_REASONS))
        .groupBy("loan_id")
        .agg(expr("count(*) AS fine_count"), expr("sum(amount) AS charged"))
    )
    finding_expr = """CASE
        WHEN is_late IS NULL THEN 'no_such_loan'
        WHEN is_late AND fine_count IS NULL THEN 'uncharged'
        WHEN is_late AND fine_count > 1 THEN 'charged_repeatedly'
        WHEN NOT is_late AND fine_count > 0 THEN 'not_late' END"""
    return (
        loans.selectExpr("loan_id", f"{late_condition(today)} AS is_late")
        .join(charges, "loan_id", "full")
        .selectExpr(
            "loan_id",
            f"{finding_expr} AS finding",
            "coalesce(fine_count, 0) AS fine_count",
            "coalesce(charged, 0) AS charged",
        )
        .filter("finding IS NOT NULL")
    )


def check_stored_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per violation of a required-field or value constraint in the stored tables.

    Loans with a return date before their borrow date are also reported, although no constraint rejects them.
    """

    def find_violations(name: str, table: DataFrame) -> DataFrame:
        violations_expr = broken_rules(name)
        if name == "loans":
            violations_expr += " || IF(returned_on < borrowed_on, array('returned_before_borrowed'), array())"
        return table.selectExpr(
            f"'{name}' AS table_name",
            f"{key_of(name)} AS row_id",
            f"explode({violations_expr}) AS rule",
        )

    return union_all(find_violations(name, table) for name, table in tables.items())


def find_duplicate_student_accounts(students: DataFrame, loans: DataFrame) -> DataFrame:
    """Return accounts whose emails differ only in case or outer whitespace, which the unique constraint allows.

    Each row has its ``open_loans`` count and ``keep_id``, the lowest id with the same normalized email (``mailbox``).
    """
    accounts = students.select(
        "student_id", "email", ascii_lower(strip("email")).alias("mailbox")
    )
    mailbox_stats = accounts.groupBy("mailbox").agg(
        expr("min(student_id) AS keep_id"), expr("count(*) AS accounts")
    )
    return (
        lookup(accounts, mailbox_stats.filter("accounts > 1"), "mailbox", "inner")
        .join(loans.filter(IS_OPEN).groupBy("student_id").count(), "student_id", "left")
        .selectExpr(
            *accounts.columns, "keep_id", "accounts", "coalesce(count, 0) AS open_loans"
        )
    )
