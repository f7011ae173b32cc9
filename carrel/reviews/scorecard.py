"""Per-book scorecard combining review, loan and fine metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carrel.lending.rules import IS_RETURNED_LATE
from carrel.operators.inequality import explode_ranges_above, explode_value_ranges
from carrel.operators.joins import lookup
from carrel.reviews.ratings import ratings_by_numeric_id
from carrel.scratch import materialize


def book_scorecard(
    books: DataFrame, loans: DataFrame, fines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per book with its loan, fine and review metrics and its rank by loan count."""
    fines_per_loan = fines.groupBy("loan_id").agg(expr("sum(amount) AS fined"))
    loan_stats = (
        loans.join(fines_per_loan, "loan_id", "left")
        .groupBy("book_id")
        .agg(
            expr("count(*) AS loans_count"),
            expr("count(DISTINCT student_id) AS borrowers"),
            expr(f"count_if({IS_RETURNED_LATE}) AS late_returns"),
            expr("sum(fined) AS fines_total"),
        )
    )
    scorecards = materialize(
        books.join(loan_stats, "book_id", "left")
        .join(ratings_by_numeric_id(reviews), "book_id", "left")
        .selectExpr(
            "book_id",
            "title",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("loans_count", "borrowers", "late_returns")
            ),
            "CAST(coalesce(fines_total, 0) AS DECIMAL(22, 2)) AS fines_total",
            "coalesce(review_count, 0) AS review_count",
            "mean_rating",
        )
    )
    return lookup(scorecards, _rank_by_loan_count(scorecards), "loans_count").select(
        *scorecards.columns, "demand_rank"
    )


def _rank_by_loan_count(scorecards: DataFrame) -> DataFrame:
    """Rank each ``loans_count`` using a histogram. The rank is 1 plus the number of books with a higher count."""
    histogram = scorecards.groupBy("loans_count").count()
    books_per_range = (
        histogram.select("count", explode_value_ranges("loans_count"))
        .groupBy("span")
        .agg(expr("sum(count) AS books"))
    )
    return (
        histogram.select("loans_count", explode_ranges_above("loans_count"))
        .join(books_per_range, "span", "left")
        .groupBy("loans_count")
        .agg(expr("1 + coalesce(sum(books), 0) AS demand_rank"))
    )
