"""Rating trends over time, and the review bursts and repeat reviews that distort them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carrel.functions.times import month_start
from carrel.operators.ordering import with_previous_row
from carrel.scratch import write_scratch

RECENT_MONTHS = 3
DOUBLE_SUBMISSION_SECONDS = 60


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    """Return the monthly, rolling three-month and cumulative mean rating for each book and month with reviews."""

    def build_window_mean(lookback: str) -> str:
        window = f"OVER (PARTITION BY book_id ORDER BY month_number RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW)"
        return f"sum(stars) {window} / sum(review_count) {window}"

    return (
        reviews.groupBy("book_id", month_start("created_at").alias("month"))
        .agg(expr("count(*) AS review_count"), expr("sum(rating) AS stars"))
        .selectExpr("*", "12 * year(month) + month(month) AS month_number")
        .selectExpr(
            "book_id",
            "month",
            "review_count",
            "stars / review_count AS mean_rating",
            f"{build_window_mean('UNBOUNDED')} AS running_mean",
            f"{build_window_mean(str(RECENT_MONTHS - 1))} AS recent_mean",
        )
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days when a book received at least ``min_reviews``, and more than in the preceding ``prior_days`` combined."""
    window_spec = "PARTITION BY book_id ORDER BY day"
    prior_window = (
        f"OVER ({window_spec} RANGE BETWEEN {prior_days} PRECEDING AND 1 PRECEDING)"
    )
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        reviews.groupBy("book_id", expr("to_date(created_at) AS day"))
        .agg(
            expr("count(*) AS review_count"),
            expr("sum(rating) AS stars"),
            expr("count(DISTINCT reviewer) AS reviewers"),
        )
        .selectExpr(
            "book_id",
            "day",
            "review_count",
            f"coalesce(sum(review_count) {prior_window}, 0) AS prior_count",
            "reviewers",
            "stars / review_count AS mean_rating",
            f"try_divide(sum(stars) {full_window} - stars, sum(review_count) {full_window} - review_count) AS other_mean",
        )
        .filter(f"review_count >= {min_reviews} AND review_count > prior_count")
    )


def repeat_review_impact(reviews: DataFrame) -> DataFrame:
    """For each book with repeat reviewers, return the mean of all reviews and of each reviewer's latest review.

    A double submission has the same rating and text as the reviewer's previous review of the book and
    follows it within a minute. Only the reviews of repeat reviewers are sorted; their superseded reviews
    are then subtracted from the book's totals.
    """
    reviewer_key = ["book_id", "reviewer"]
    repeat_reviewers = write_scratch(
        reviews.groupBy(*reviewer_key).count().filter("count > 1").select(*reviewer_key)
    )
    is_within_interval = f"created_at <= previous.created_at + INTERVAL {DOUBLE_SUBMISSION_SECONDS} SECONDS"
    repeat_stats = (
        with_previous_row(
            reviews.join(repeat_reviewers, reviewer_key, "left_semi"),
            reviewer_key,
            ["created_at", "review_id"],
            "rating",
            "text",
        )
        .groupBy("book_id")
        .agg(
            expr("count(previous) AS superseded"),
            expr("sum(previous.rating) AS superseded_stars"),
            expr(
                f"count_if(rating = previous.rating AND text = previous.text AND {is_within_interval}) AS double_submissions"
            ),
        )
    )
    return (
        reviews.groupBy("book_id")
        .agg(expr("count(*) AS review_count"), expr("sum(rating) AS stars"))
        .join(repeat_stats, "book_id")
        .selectExpr(
            "book_id",
            "review_count",
            "review_count - superseded AS reviewers",
            "double_submissions",
            "stars / review_count AS mean_rating",
            "(stars - superseded_stars) / reviewers AS latest_mean",
        )
    )
