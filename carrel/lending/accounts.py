"""Student account reports: overdue notices, statements and fine aging."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carrel.lending.reports import join_fines_to_loans, with_total_unpaid
from carrel.lending.rules import IS_UNPAID, overdue_condition
from carrel.operators.ordering import with_running_sums

# Maps each age band's label to its inclusive upper bound in days.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-365": 365}
OLDEST_BAND = "366+"


def overdue_notices(
    students: DataFrame,
    loans: DataFrame,
    books: DataFrame,
    fines: DataFrame,
    today: date,
) -> DataFrame:
    """Build one notice per student with overdue books, listing the titles (most overdue first) and total unpaid."""
    overdue_books = (
        loans.filter(overdue_condition(today))
        .join(books.select("book_id", "title"), "book_id")
        .groupBy("student_id")
        .agg(
            expr("count(*) AS overdue_loans"),
            expr(
                "sort_array(collect_list(struct(due_on, loan_id, title))).title AS titles"
            ),
            expr(f"datediff(DATE '{today}', min(due_on)) AS max_days_overdue"),
        )
    )
    notices = students.select("student_id", "name", "email").join(
        overdue_books, "student_id"
    )
    return with_total_unpaid(notices, loans, fines)


def student_statements(
    students: DataFrame, loans: DataFrame, fines: DataFrame
) -> DataFrame:
    """Return each fine as a numbered line on its student's statement, with a running unpaid balance."""
    lines = (
        join_fines_to_loans(fines, loans)
        .join(students, "student_id", "left_semi")
        .select("fine_id", "student_id", "issued_on", "amount", "status")
    )
    lines_with_balance = with_running_sums(
        lines,
        ["student_id"],
        ["issued_on", "fine_id"],
        line_number=lit(1),
        balance=expr(f"IF({IS_UNPAID}, amount, 0)"),
    )
    return lines_with_balance.selectExpr(
        "fine_id",
        "student_id",
        "line_number",
        "issued_on",
        "amount",
        "status",
        "CAST(balance AS DECIMAL(22, 2)) AS balance",
    )


def unpaid_fine_aging(
    fines: DataFrame, loans: DataFrame, students: DataFrame, today: date
) -> DataFrame:
    """Aggregate unpaid fines by major and age band, with each band's share of the major's unpaid total."""
    age_days = f"datediff(DATE '{today}', issued_on)"
    when_clauses = " ".join(
        f"WHEN {age_days} <= {max_days} THEN '{label}'"
        for label, max_days in AGE_BANDS.items()
    )
    return (
        join_fines_to_loans(fines.filter(IS_UNPAID), loans)
        .groupBy(
            "student_id",
            expr(f"CASE {when_clauses} ELSE '{OLDEST_BAND}' END AS age_band"),
        )
        .agg(expr("count(*) AS fine_count"), expr("sum(amount) AS owed"))
        .join(students.select("student_id", "major"), "student_id")
        .groupBy("major", "age_band")
        .agg(
            expr("sum(fine_count) AS fine_count"),
            expr("count(*) AS debtors"),
            expr("CAST(sum(owed) AS DECIMAL(22, 2)) AS total_unpaid"),
        )
        .selectExpr(
            "*",
            "try_divide(double(total_unpaid), sum(total_unpaid) OVER (PARTITION BY major)) AS share",
        )
    )
