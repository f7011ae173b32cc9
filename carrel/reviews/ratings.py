"""Average ratings and top-rated book rankings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, desc, expr

from carrel.catalog.titles import attach_titles, resolve_titles
from carrel.functions.numbers import (
    round_hundredths,
    parse_integer_param,
    unsigned_number,
)
from carrel.functions.text import is_blank
from carrel.lending.rules import IS_OPEN
from carrel.operators.inequality import explode_ranges_above, explode_value_ranges
from carrel.operators.joins import lookup
from carrel.operators.ordering import top_n_per_group, top_n
from carrel.scratch import write_scratch_with_metrics

STARS = (1, 2, 3, 4, 5)

# Top-rated lists default to 3 books. The requested limit is clamped to between 1 and 50.
DEFAULT_TOP_N = 3
MAX_TOP_N = 50

BOOK_REQUIRED_ERROR = "book_id or title required"


class RatingSummary(NamedTuple):
    """Precomputed ``book_ratings`` with each book's ``last_reviewed`` timestamp, and the total review count."""

    books: DataFrame
    total: int


def summarize_ratings(reviews: DataFrame) -> RatingSummary:
    """Aggregate reviews per book. Compute this once when serving several request types from the same reviews."""
    per_book = reviews.groupBy("book_id").agg(
        *_count_and_mean(), expr("max(created_at) AS last_reviewed")
    )
    books, metrics = write_scratch_with_metrics(
        per_book, total=expr("coalesce(sum(review_count), 0)")
    )
    return RatingSummary(books, metrics["total"])


def book_ratings(reviews: DataFrame | RatingSummary) -> DataFrame:
    """Return the ``review_count`` and unrounded ``mean_rating`` per ``book_id``."""
    if isinstance(reviews, RatingSummary):
        return reviews.books.drop("last_reviewed")
    return reviews.groupBy("book_id").agg(*_count_and_mean())


def _count_and_mean() -> list[Column]:
    return [expr("count(*) AS review_count"), expr("avg(rating) AS mean_rating")]


def ratings_by_numeric_id(reviews: DataFrame) -> DataFrame:
    """Return ``book_ratings`` with ids normalized to numbers, so that ``7`` and ``007`` are grouped together."""
    return book_ratings(reviews.withColumn("book_id", unsigned_number(col("book_id"))))


def _top_rated_order() -> list[Column | str]:
    return [desc("mean_rating"), desc("review_count"), "book_id"]


def _rounded_rating() -> Column:
    return round_hundredths(col("mean_rating")).alias("avg_rating")


def average_rating(
    reviews: DataFrame, requests: DataFrame, books: DataFrame
) -> DataFrame:
    """Return a book's average rating for each request (``request_id``, ``book_id``, ``title``).

    A book without reviews has count 0 and a null average. A request that does not resolve to a book gets an error.
    """
    return average_rating_for_resolved(reviews, resolve_titles(requests, books))


def average_rating_for_resolved(
    reviews: DataFrame | RatingSummary, resolved_requests: DataFrame
) -> DataFrame:
    """Like ``average_rating``, for requests with resolved titles."""
    return lookup(resolved_requests, book_ratings(reviews), "book_id").select(
        "request_id",
        "book_id",
        _rounded_rating(),
        expr("IF(book_id IS NULL, NULL, coalesce(review_count, 0)) AS count"),
        expr(f"IF(book_id IS NULL, '{BOOK_REQUIRED_ERROR}', NULL) AS error"),
    )


def top_rated_books(
    reviews: DataFrame,
    books: DataFrame,
    limit: int = DEFAULT_TOP_N,
    min_reviews: int = 1,
) -> DataFrame:
    """Return the top-rated books with at least ``min_reviews``, ranked by unrounded mean, then by review count."""
    eligible = book_ratings(reviews).filter(f"review_count >= {min_reviews}")
    top_rated = top_n(eligible, _top_rated_order(), min(max(limit, 1), MAX_TOP_N))
    # Broadcast the ids (at most MAX_TOP_N) to filter the catalog without a shuffle.
    numeric_ids = broadcast(
        top_rated.select(unsigned_number(col("book_id")).alias("book_id"))
    )
    return (
        attach_titles(top_rated, books.join(numeric_ids, "book_id", "left_semi"))
        .select(
            "book_id",
            "position",
            "title",
            _rounded_rating(),
            expr("review_count AS count"),
        )
        .orderBy("position")
    )


def top_rated_per_request(
    reviews: DataFrame | RatingSummary, requests: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the top-rated books for each request (``request_id``, ``row_limit``, ``min_reviews``).

    A request with a non-integer parameter returns no rows. The top books are computed once per range
    of review counts, and each distinct minimum merges the few ranges that satisfy it. This avoids
    comparing any request or minimum against all books.
    """
    valid_requests = (
        requests.select(
            "request_id",
            parse_integer_param("row_limit", DEFAULT_TOP_N).alias("length"),
            parse_integer_param("min_reviews", 1).alias("minimum"),
        )
        .dropna()
        .withColumn("minimum", expr("greatest(minimum, 1)"))
    )

    def select_top_rated(df: DataFrame, group_key: str) -> DataFrame:
        return top_n_per_group(
            df.drop("position"), [group_key], _top_rated_order(), MAX_TOP_N
        )

    top_per_count = select_top_rated(book_ratings(reviews), "review_count")
    top_per_range = select_top_rated(
        top_per_count.select("*", explode_value_ranges("review_count")), "span"
    )
    ranges = (
        valid_requests.select("minimum")
        .distinct()
        .select("minimum", explode_ranges_above("minimum - 1"))
    )
    top_per_minimum = attach_titles(
        select_top_rated(lookup(ranges, top_per_range, "span", "inner"), "minimum"),
        books,
    )
    return (
        lookup(valid_requests, top_per_minimum, "minimum", "inner")
        .filter("position <= greatest(length, 1)")
        .select(
            "request_id",
            "position",
            "book_id",
            "title",
            _rounded_rating(),
            expr("review_count AS count"),
        )
    )


def top_rated_available_books(
    reviews: DataFrame,
    books: DataFrame,
    loans: DataFrame,
    limit: int = 10,
    min_reviews: int = 3,
) -> DataFrame:
    """Return the top-rated books with no open loan in each category. Ids are normalized to ignore leading zeros."""
    eligible = ratings_by_numeric_id(reviews).filter(f"review_count >= {min_reviews}")
    on_loan_ids = loans.filter(IS_OPEN).select("book_id").distinct()
    available_books = books.join(on_loan_ids, "book_id", "left_anti").join(
        eligible, "book_id"
    )
    return top_n_per_group(
        available_books, ["category"], _top_rated_order(), limit
    ).select("book_id", "category", "position", "title", "mean_rating", "review_count")


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Return each book's rating histogram (``stars``), median rating and number of reviews with text."""
    window_prefix = (
        "PARTITION BY book_id ORDER BY rating ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    histogram = ", ".join(f"sum(IF(rating = {star}, given, 0))" for star in STARS)
    median_low, median_high = (
        f"min(IF(2 * reached {op} total, double(rating), NULL))" for op in (">=", ">")
    )
    return (
        reviews.groupBy("book_id", "rating")
        .agg(expr("count(*) AS given"), count_if(~is_blank("text")).alias("with_text"))
        .selectExpr(
            "*",
            f"sum(given) OVER ({window_prefix} AND CURRENT ROW) AS reached",
            f"sum(given) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS total",
        )
        .groupBy("book_id")
        .agg(
            expr("sum(given) AS review_count"),
            expr(f"array({histogram}) AS stars"),
            expr(f"({median_low} + {median_high}) / 2 AS median_rating"),
            expr("sum(with_text) AS with_text"),
        )
    )
