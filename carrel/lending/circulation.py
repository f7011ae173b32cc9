"""Circulation metrics by book, day, month and borrower cohort."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from carrel.functions.times import month_start
from carrel.lending.rules import IS_OPEN, IS_RETURNED_LATE
from carrel.operators.joins import union_all
from carrel.scratch import materialize


def with_category(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Add the ``category`` of each loan's book; null if the book is missing."""
    return loans.join(books.select("book_id", "category"), "book_id", "left")


def book_availability(books: DataFrame, loans: DataFrame, today: date) -> DataFrame:
    """Return each book's availability state, open loan count, next due date, last borrower and idle days."""
    loan_stats = loans.groupBy("book_id").agg(
        expr(f"count_if({IS_OPEN}) AS open_loans"),
        expr(f"min(IF({IS_OPEN}, due_on, NULL)) AS next_due"),
        expr("max_by(student_id, struct(borrowed_on, loan_id)) AS last_student_id"),
        expr("max(returned_on) AS last_return"),
    )
    state_sql = f"IF(next_due IS NULL, 'available', IF(next_due < DATE '{today}', 'overdue', 'on_loan'))"
    return books.join(loan_stats, "book_id", "left").selectExpr(
        "book_id",
        f"{state_sql} AS state",
        "coalesce(open_loans, 0) AS open_loans",
        "next_due",
        "last_student_id",
        f"IF(next_due IS NULL, datediff(DATE '{today}', last_return), NULL) AS idle_days",
    )


def circulation_rollup(
    loans: DataFrame, books: DataFrame, librarians: DataFrame
) -> DataFrame:
    """Roll up loan, borrower and late-return metrics by month, category and shift, with subtotals.

    ``depth`` is the number of grouping columns that apply to a row. It distinguishes subtotal
    rows from rows whose category or shift is actually null.
    """
    return (
        with_category(loans, books)
        .join(
            librarians.selectExpr("librarian_id AS checked_out_by", "shift"),
            "checked_out_by",
            "left",
        )
        .withColumn("month", month_start("borrowed_on"))
        .rollup("month", "category", "shift")
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            expr("count(*) AS loans_count"),
            expr("count(DISTINCT student_id) AS borrowers"),
            expr(f"count_if({IS_RETURNED_LATE}) AS late_returns"),
            expr(
                "avg(IF(returned_on >= borrowed_on, datediff(returned_on, borrowed_on), NULL)) AS mean_days_out"
            ),
        )
        .select(
            "depth",
            "month",
            "category",
            "shift",
            "loans_count",
            "borrowers",
            "late_returns",
            "mean_days_out",
        )
    )


def daily_loans_out(loans: DataFrame, books: DataFrame, today: date) -> DataFrame:
    """Count checkouts, open loans and overdue loans per category and day, from the first loan through today.

    Each loan expands to three events (checkout, overdue and return), regardless of its duration.
    Events are pre-aggregated by day, so the running totals scan days rather than individual loans.
    """
    events = (
        with_category(loans, books)
        .selectExpr(
            "category",
            "borrowed_on",
            "returned_on",
            "greatest(due_on + 1, borrowed_on) AS overdue_from",
            "int(coalesce(returned_on > borrowed_on, true)) AS goes_out",
            "int(coalesce(returned_on > overdue_from, true)) AS runs_over",
        )
        .selectExpr(
            "category",
            """stack(3, borrowed_on, 1, goes_out, 0,
                        overdue_from, 0, 0, runs_over,
                        returned_on, 0, -goes_out, -runs_over) AS (day, checkouts, out_change, overdue_change)""",
        )
    )
    delta_columns = ("checkouts", "out_change", "overdue_change")
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in delta_columns]
    daily_deltas = materialize(events.groupBy("category", "day").agg(*sum_exprs))

    date_spine = (
        daily_deltas.select("category")
        .distinct()
        .withColumn(
            "first_day", daily_deltas.filter("checkouts > 0").agg(F.min("day")).scalar()
        )
        .filter(f"first_day <= DATE '{today}'")
        .selectExpr(
            "category",
            f"explode(sequence(first_day, DATE '{today}')) AS day",
            "true AS listed",
        )
    )
    cumulative_window = "OVER (PARTITION BY category ORDER BY day)"
    return (
        union_all([daily_deltas, date_spine])
        .groupBy("day", "category")
        .agg(*sum_exprs, expr("any(listed) AS listed"))
        .filter("listed")
        .selectExpr(
            "day",
            "category",
            "checkouts",
            f"sum(out_change) {cumulative_window} AS loans_out",
            f"sum(overdue_change) {cumulative_window} AS overdue",
        )
    )


def borrower_retention(loans: DataFrame, students: DataFrame) -> DataFrame:
    """Compute monthly borrower retention, with cohorts defined by the month of each student's first loan."""
    return (
        loans.groupBy("student_id")
        .agg(collect_set(month_start("borrowed_on")).alias("months"))
        .join(students, "student_id")
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy(
            "cohort",
            expr(
                "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since"
            ),
        )
        .agg(expr("count(*) AS borrowers"))
        .selectExpr("*", "max(borrowers) OVER (PARTITION BY cohort) AS cohort_size")
        .selectExpr("*", "borrowers / cohort_size AS retention")
    )
