"""Newest-first review lists and the client-facing review format."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit

from carrel.catalog.titles import resolve_titles
from carrel.functions.numbers import MAX_BIGINT, parse_integer_param
from carrel.functions.times import http_date
from carrel.operators.joins import fan_out, bloom_prefilter, union_all
from carrel.operators.ordering import (
    with_row_numbers,
    with_running_sums,
    top_n_per_group,
    top_n,
)
from carrel.reviews.ratings import RatingSummary
from carrel.scratch import materialize, write_scratch_with_metrics, write_scratch

# Lists default to 50 reviews, and a positive limit is capped at 200.
# A limit of 0 returns all reviews. A negative limit is treated as its absolute value and is not capped.
DEFAULT_LIMIT = 50
MAX_LIMIT = 200

# Sentinel key for the all-books list. It cannot collide with a single-book request, as a blank id matches no book.
_ALL_BOOKS = ""
_BOOK_LIST_KEY = f"nullif(book_id, '{_ALL_BOOKS}') AS list"


def newest_first() -> list[Column]:
    """Return the sort order used by every review list."""
    return [desc("created_at"), desc("review_id")]


def latest_reviews(reviews: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the latest reviews across all books, each with its ``position``."""
    return _rank_latest_reviews(reviews, abs(min(limit, MAX_LIMIT)) or MAX_BIGINT)


def _rank_latest_reviews(reviews: DataFrame, limit: int) -> DataFrame:
    """Rank the latest reviews. ``position`` is always a bigint. Large limits filter by cutoff day before sorting."""
    if limit <= MAX_LIMIT:
        return top_n(reviews, newest_first(), limit).withColumn(
            "position", col("position").cast("bigint")
        )
    review_times = reviews.select(
        "created_at", lit(_ALL_BOOKS).alias("list"), lit(limit).alias("depth")
    )
    (cutoff_day,) = _get_cutoff_days(review_times).agg(F.min("since")).first()
    return with_row_numbers(
        _filter_created_since(reviews, cutoff_day), newest_first(), "position"
    ).filter(f"position <= {limit}")


def _rank_long_lists(
    keyed_reviews: DataFrame, cutoff_days: DataFrame, min_cutoff_day: str | None
) -> DataFrame:
    """Return the latest ``depth`` reviews per ``list`` with their ``position``. Older days are dropped before sorting."""
    recent = (
        _filter_created_since(keyed_reviews, min_cutoff_day)
        .join(cutoff_days, "list")
        .filter("date(created_at) >= since")
    )
    return with_running_sums(recent, ["list"], newest_first(), position=lit(1)).filter(
        "position <= depth"
    )


def _count_reviews_per_list(
    keyed_reviews: DataFrame, summary: RatingSummary | None
) -> DataFrame:
    """Return the review ``count`` for each book's ``list`` and for the all-books list."""
    if summary is None:
        return (
            keyed_reviews.selectExpr(f"explode(array(list, '{_ALL_BOOKS}')) AS list")
            .groupBy("list")
            .count()
        )
    total_count = keyed_reviews.sparkSession.sql(
        f"SELECT '{_ALL_BOOKS}' AS list, {summary.total}L AS count"
    )
    return summary.books.selectExpr(_BOOK_LIST_KEY, "review_count AS count").union(
        total_count
    )


def _get_cutoff_time(summary: RatingSummary | None, limit: int) -> str | None:
    """Return a lower time bound for the latest ``limit`` reviews, if known: that many books were reviewed since then."""
    if summary is None or limit > MAX_LIMIT:
        return None
    nth_latest_book = top_n(summary.books, [desc("last_reviewed")], limit).filter(
        f"position = {limit}"
    )
    return nth_latest_book.agg(F.min("last_reviewed").cast("string")).first()[0]


def _prefilter_reviews(
    keyed_reviews: DataFrame,
    cutoff_days: DataFrame,
    min_cutoff_day: str | None,
    cutoff_time: str,
) -> DataFrame:
    """Write the candidate reviews for the long lists and the all-books list to a scratch table in one pass."""
    lower_bound = least(
        *(lit(time).cast("timestamp_ntz") for time in (min_cutoff_day, cutoff_time))
    )
    recent = keyed_reviews.filter(col("created_at") >= lower_bound).join(
        cutoff_days, "list", "left"
    )
    candidates = recent.filter(
        f"date(created_at) >= since OR created_at >= TIMESTAMP_NTZ '{cutoff_time}'"
    )
    return write_scratch(candidates.select(*keyed_reviews.columns))


def _get_cutoff_days(reviews: DataFrame) -> DataFrame:
    """Return the day ``since`` which each ``list`` has ``depth`` reviews. A window partition holds only daily counts."""
    later_days_count = "sum(count) OVER (PARTITION BY list ORDER BY day DESC) - count"
    return (
        reviews.groupBy("list", "depth", expr("date(created_at) AS day"))
        .count()
        .withColumn("needed", expr(f"{later_days_count} < depth"))
        .groupBy("list", "depth")
        .agg(expr("min(day) FILTER (WHERE needed) AS since"))
    )


def _filter_created_since(reviews: DataFrame, cutoff: date | str | None) -> DataFrame:
    return reviews.filter(col("created_at") >= lit(cutoff).cast("timestamp_ntz"))


def latest_reviews_per_book(
    reviews: DataFrame,
    requests: DataFrame,
    books: DataFrame,
    on_unresolved: Literal["none", "all"] = "none",
) -> DataFrame:
    """Return a book's latest reviews for each request (``request_id``, ``book_id``, ``title``, ``row_limit``).

    A request that does not resolve to a book returns no rows, or the latest reviews across all books
    if ``on_unresolved="all"``. A request with a non-integer limit returns no rows.
    """
    return build_review_lists(
        reviews, resolve_titles(requests, books), on_unresolved
    ).drop("requested_book")


def build_review_lists(
    reviews: DataFrame,
    requests: DataFrame,
    on_unresolved: Literal["none", "all"],
    summary: RatingSummary | None = None,
) -> DataFrame:
    """Like ``latest_reviews_per_book``, for requests with resolved titles. Adds a ``requested_book`` column.

    Each list is ranked once, up to the largest limit requested for it. Each request is then exploded
    into one row per position and joined to the rankings, so the cost is proportional to the output and
    a frequently requested book is spread over one join key per position, which reduces skew. Passing
    a ``summary`` of the same reviews saves several scans.
    """
    if on_unresolved not in ("none", "all"):
        raise ValueError(
            f"on_unresolved must be 'none' or 'all', not {on_unresolved!r}"
        )
    effective_limit = expr(
        f"IF(asked = 0, {MAX_BIGINT}, abs(least(asked, {MAX_LIMIT})))"
    )
    valid_requests = requests.withColumn(
        "asked", parse_integer_param("row_limit", DEFAULT_LIMIT)
    ).filter("asked IS NOT NULL")
    resolved = valid_requests.select(
        "request_id", expr("book_id AS list"), effective_limit.alias("length")
    )
    list_requests = materialize(
        resolved.fillna({"list": _ALL_BOOKS})
        if on_unresolved == "all"
        else resolved.dropna()
    )

    keyed_reviews = reviews.selectExpr("*", _BOOK_LIST_KEY)
    depths, max_depths = write_scratch_with_metrics(
        list_requests.groupBy("list")
        .agg(expr("max(length) AS length"))
        .join(_count_reviews_per_list(keyed_reviews, summary), "list")
        .selectExpr("list", "least(length, count) AS depth"),
        overall=expr(f"coalesce(max(IF(list = '{_ALL_BOOKS}', depth, 0)), 0)"),
        of_one_book=expr(f"coalesce(max(IF(list = '{_ALL_BOOKS}', 0, depth)), 0)"),
    )

    candidates = bloom_prefilter(keyed_reviews, depths, "list")
    rankings = [top_n_per_group(candidates, ["list"], newest_first(), MAX_LIMIT)]
    recent = keyed_reviews
    cutoff_time = _get_cutoff_time(summary, max(max_depths["overall"], 1))
    if max_depths["of_one_book"] > MAX_LIMIT:
        long_list_reviews = keyed_reviews.select("list", "created_at").join(
            depths.filter(f"depth > {MAX_LIMIT}"), "list"
        )
        cutoff_days, metrics = write_scratch_with_metrics(
            _get_cutoff_days(long_list_reviews), since=F.min("since").cast("string")
        )
        if cutoff_time:
            recent = _prefilter_reviews(
                keyed_reviews, cutoff_days, metrics["since"], cutoff_time
            )
        rankings.append(
            _rank_long_lists(recent, cutoff_days, metrics["since"]).filter(
                f"position > {MAX_LIMIT}"
            )
        )
    if max_depths["overall"]:
        latest = _filter_created_since(recent, cutoff_time) if cutoff_time else recent
        rankings.append(
            _rank_latest_reviews(latest.drop("list"), max_depths["overall"]).withColumn(
                "list", lit(_ALL_BOOKS)
            )
        )

    request_positions = fan_out(
        list_requests.join(depths, "list"),
        "request_id",
        expr("least(length, depth)"),
        "position",
    )
    return (
        request_positions.select("request_id", "list", "position")
        .join(union_all(rankings), ["list", "position"], "left")
        .selectExpr(
            "request_id",
            "position",
            *reviews.columns,
            f"nullif(list, '{_ALL_BOOKS}') AS requested_book",
        )
    )


def to_client_documents(reviews: DataFrame) -> DataFrame:
    """Format reviews for clients: fields in alphabetical order, the id as ``_id``, the timestamp as an HTTP date."""
    return reviews.select(
        expr("review_id AS _id"),
        "book_id",
        http_date("created_at").alias("created_at"),
        "rating",
        "reviewer",
        "text",
    )
