"""Read-only jobs over the reviews: lists, ratings, rankings and trends."""

from pyspark.sql import DataFrame, SparkSession

from carrel.catalog import titles
from carrel.reviews import listing, ratings, trends
from carrel.sources.tables import scan_lookups, scan_table, scan_tables


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "reviews")


def latest_reviews(
    spark: SparkSession, data_dir: str, limit: int = listing.DEFAULT_LIMIT
) -> DataFrame:
    """Return the latest reviews across all books."""
    latest = listing.latest_reviews(_read_reviews(spark, data_dir), limit)
    output_columns = ("book_id", "reviewer", "text", "rating", "created_at")
    return latest.selectExpr("review_id", "int(position) AS position", *output_columns)


def latest_reviews_per_book(
    spark: SparkSession, data_dir: str, on_unresolved: str = "none"
) -> DataFrame:
    """Return the latest reviews of the book in each request. By default, an unresolved title yields no rows."""
    requests = scan_lookups(
        spark, data_dir, ["reviews"], "book_id", "title", "row_limit"
    )
    tables = scan_tables(spark, data_dir, "reviews", "books")
    return listing.latest_reviews_per_book(
        **tables, requests=requests, on_unresolved=on_unresolved
    )


def latest_reviews_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reviews for each request, falling back to all books if no book is resolved."""
    return latest_reviews_per_book(spark, data_dir, on_unresolved="all")


def average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating of the book in each request."""
    requests = scan_lookups(spark, data_dir, ["average"], "book_id", "title")
    return ratings.average_rating(
        **scan_tables(spark, data_dir, "reviews", "books"), requests=requests
    )


def top_rated_books(
    spark: SparkSession,
    data_dir: str,
    limit: int = ratings.DEFAULT_TOP_N,
    min_reviews: int = 1,
) -> DataFrame:
    """Return the top-rated books with their titles."""
    return ratings.top_rated_books(
        **scan_tables(spark, data_dir, "reviews", "books"),
        limit=limit,
        min_reviews=min_reviews
    )


def top_rated_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated books for each request, using its row limit and minimum review count."""
    requests = scan_lookups(spark, data_dir, ["top"], "row_limit", "min_reviews")
    return ratings.top_rated_per_request(
        **scan_tables(spark, data_dir, "reviews", "books"), requests=requests
    )


def top_rated_available_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated books currently available in each category."""
    return ratings.top_rated_available_books(
        **scan_tables(spark, data_dir, "reviews", "books", "loans")
    )


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its book title, using a placeholder if the title is missing."""
    return titles.attach_titles(
        _read_reviews(spark, data_dir).select("review_id", "book_id"),
        scan_table(spark, data_dir, "books"),
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram and median rating of each reviewed book."""
    return ratings.rating_distribution(_read_reviews(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's monthly rating trend."""
    return trends.monthly_rating_trend(_read_reviews(spark, data_dir))


def repeat_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how repeat reviews by the same reviewer affect each book's average rating."""
    return trends.repeat_review_impact(_read_reviews(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a book's daily review count that may indicate a coordinated campaign."""
    return trends.review_bursts(_read_reviews(spark, data_dir))
