"""Batch job for one period of web service traffic: apply all write requests, then answer all read requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from carrel.catalog.search import resolve_search_requests
from carrel.catalog.titles import (
    attach_titles,
    match_title_batches,
    resolve_titles,
    build_title_index,
)
from carrel.concurrency import run_concurrently
from carrel.operators.joins import union_all
from carrel.plans.catalog_loads import add_to_catalog
from carrel.plans.review_store import (
    apply_review_requests,
    open_review_store,
    read_pending,
)
from carrel.reviews.listing import build_review_lists
from carrel.reviews.ratings import (
    average_rating_for_resolved,
    summarize_ratings,
    top_rated_per_request,
)
from carrel.scratch import materialize, write_scratch
from carrel.sources.tables import scan_lookups, scan_table


def serve_web_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the submitted books, apply the review requests, and answer every lookup from the updated tables.

    Books are loaded first, so a review can reference a book from the same run by title. Returns one row per
    request and ``position``. Each route populates only the columns that apply to it.
    """
    store = open_review_store(spark, data_dir, output_dir)
    add_to_catalog(store, scan_table(spark, data_dir, "book_payloads"))
    books = store.read("books")
    title_index = build_title_index(books)
    book_lookups = scan_lookups(
        spark,
        data_dir,
        ["average", "reviews"],
        "route",
        "book_id",
        "title",
        "row_limit",
    )
    pending, book_requests, search_results = run_concurrently(
        spark,
        lambda: read_pending(store, scan_table(spark, data_dir, "review_requests")),
        lambda: materialize(book_lookups),
        lambda: resolve_search_requests(
            materialize(scan_lookups(spark, data_dir, ["search"], "q")), books
        ),
    )
    title_matches = match_title_batches(
        title_index, pending.submitted.rows, book_requests
    )
    _, resolved = run_concurrently(
        spark,
        lambda: apply_review_requests(store, pending, title_matches),
        lambda: write_scratch(
            resolve_titles(book_requests, title_matches).drop("title")
        ),
    )

    reviews = store.read("reviews")
    list_requests = resolved.filter("route = 'reviews'")
    top_rated_requests = scan_lookups(
        spark, data_dir, ["top"], "row_limit", "min_reviews"
    )
    rating_summary = summarize_ratings(reviews)
    review_lists = build_review_lists(
        reviews.select("review_id", "book_id", "created_at"),
        list_requests,
        "all",
        rating_summary,
    )
    responses_by_route = {
        "search": search_results.selectExpr(
            "request_id", "string(first_book_id) AS book_id", "hits AS count"
        ),
        "average": average_rating_for_resolved(
            rating_summary, resolved.filter("route = 'average'")
        ),
        "top": top_rated_per_request(
            rating_summary, materialize(top_rated_requests), books
        ).drop("title"),
        "reviews": review_lists.withColumn("book_id", col("requested_book")),
    }
    responses = union_all(
        df.withColumn("route", lit(route)) for route, df in responses_by_route.items()
    )
    output_columns = (
        "route",
        "book_id",
        "title",
        "count",
        "avg_rating",
        "review_id",
        "created_at",
        "error",
    )
    return attach_titles(responses, books).selectExpr(
        "request_id", "coalesce(position, 1L) AS position", *output_columns
    )
