"""Parse, validate and apply requests to add and delete reviews."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    when,
)

from carrel.catalog.titles import TitleMatches, TitleIndex, resolve_titles
from carrel.functions import json_values
from carrel.functions.numbers import MAX_BIGINT, parse_clamped_integer
from carrel.functions.text import strip
from carrel.operators.documents import with_parsed_json
from carrel.operators.joins import union_all
from carrel.operators.tables import Change, deduplicate_feed
from carrel.scratch import materialize, write_scratch
from carrel.sources.schemas import COLUMNS

# Error messages returned to the client.
BAD_TYPE = "bad type"
FIELDS_MISSING = "book_title/book_id, reviewer, and rating are required"
RATING_NOT_INTEGER = "rating must be an integer"
RATING_OUT_OF_RANGE = "rating must be between 1 and 5"
INVALID_ID = "invalid review id"

_SUBMISSION_SCHEMA = "struct<book_id: variant, book_title: variant, reviewer: variant, text: variant, rating: variant>"

# 8 hex digits for received_at in epoch seconds and 16 for the request id, so ids are unique and stable across retries.
_EPOCH_SECONDS = "bigint(CAST(received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND)) & 4294967295"
_NEW_REVIEW_ID = f"format_string('%08x%016x', {_EPOCH_SECONDS}, request_id)"


class ParsedSubmissions(NamedTuple):
    """Deduplicated add requests, with ``book_id``, ``title`` and the other body fields as typed columns."""

    rows: DataFrame


def parse_submissions(requests: DataFrame | ParsedSubmissions) -> ParsedSubmissions:
    """Deduplicate and parse the add requests. Reuse the result if their titles are needed before validation."""
    if isinstance(requests, ParsedSubmissions):
        return requests
    add_requests = deduplicate_feed(
        requests.filter("kind = 'add'"), "request_id", "body", "received_at"
    )
    return ParsedSubmissions(materialize(_extract_submission_fields(add_requests)))


def ingest_reviews(
    requests: DataFrame | ParsedSubmissions,
    books: DataFrame | TitleIndex | TitleMatches,
) -> DataFrame:
    """Return one row per add request, with its ``request_id`` and either the new review or an ``error``.

    A review references its book by ``book_id``, which is not validated, or by a ``book_title`` that must
    resolve. Rejected requests retain their ``body``.
    """
    error_expr = f"""CASE
        WHEN mistyped THEN '{BAD_TYPE}'
        WHEN book_id IS NULL OR reviewer = '' OR NOT rated THEN '{FIELDS_MISSING}'
        WHEN rating IS NULL THEN '{RATING_NOT_INTEGER}'
        WHEN rating NOT BETWEEN 1 AND 5 THEN '{RATING_OUT_OF_RANGE}' END"""
    review_exprs = dict(
        zip(
            COLUMNS["reviews"],
            (
                _NEW_REVIEW_ID,
                "book_id",
                "reviewer",
                "text",
                "int(rating)",
                "received_at",
            ),
        )
    )
    return (
        resolve_titles(parse_submissions(requests).rows, books)
        .withColumn("error", expr(error_expr))
        .selectExpr(
            "request_id",
            "error",
            *(
                f"IF(error IS NULL, {value}, NULL) AS {column}"
                for column, value in review_exprs.items()
            ),
            "IF(error IS NULL, NULL, body) AS body",
        )
    )


def _extract_submission_fields(add_requests: DataFrame) -> DataFrame:
    """Extract the fields of each JSON body into columns. ``rating`` is null if it cannot be parsed as an integer."""
    book_id, title, reviewer, text, rating = (
        col(f"member.{name}")
        for name in ("book_id", "book_title", "reviewer", "text", "rating")
    )
    # Numbers with more than 38 digits are parsed as doubles, so read the exact digits from the raw body.
    raw_digits = expr(
        r"nullif(regexp_extract(from_json(body, 'book_id string').book_id, r'^-?[1-9]\d*$', 0), '')"
    )
    numeric_id = coalesce(
        nullifzero(json_values.as_whole_number(book_id, "decimal(38, 0)")).cast(
            "string"
        ),
        when(json_values.is_number(book_id), raw_digits),
    )
    text_fields = array(when(isnull(numeric_id), book_id), title, reviewer, text)
    is_non_object = ~json_values.is_empty(expr("IF(member IS NULL, document, NULL)"))

    # Numbers are truncated toward zero and booleans cast to 1 or 0. A 64-bit overflow is out of range, not a parse error.
    overflow_fallback = when(json_values.is_number(rating), MAX_BIGINT)
    parsed_rating = when(
        json_values.is_string(rating),
        parse_clamped_integer(strip(json_values.as_text(rating))),
    ).otherwise(
        coalesce(json_values.try_cast_variant(rating, "bigint"), overflow_fallback)
    )
    return (
        with_parsed_json(add_requests, "request_id", "body")
        .withColumn(
            "member", json_values.try_cast_variant(col("document"), _SUBMISSION_SCHEMA)
        )
        .select(
            *add_requests.columns,
            (is_non_object | exists(text_fields, json_values.is_mistyped_text)).alias(
                "mistyped"
            ),
            coalesce(json_values.as_text(book_id), numeric_id).alias("book_id"),
            json_values.as_text(title).alias("title"),
            coalesce(strip(json_values.as_text(reviewer)), lit("")).alias("reviewer"),
            coalesce(strip(json_values.as_text(text)), lit("")).alias("text"),
            expr(
                "member.rating IS NOT NULL AND NOT is_variant_null(member.rating) AS rated"
            ),
            parsed_rating.alias("rating"),
        )
    )


def delete_reviews(reviews: DataFrame, requests: DataFrame) -> Change:
    """Apply the delete requests and return the remaining reviews and the outcome of each request.

    A valid id is 24 hex digits, case-insensitive. A valid id that matches no review is not an error. ``removed``
    is true for the first request that matches a stored review, and ``book_id`` is then that review's book.
    """
    is_valid_id = r"review_id RLIKE r'\A[0-9a-fA-F]{24}\z'"
    delete_requests = materialize(
        deduplicate_feed(requests.filter("kind = 'delete'"), "request_id", "review_id")
    ).selectExpr(
        "request_id",
        f"IF({is_valid_id}, translate(review_id, 'ABCDEF', 'abcdef'), NULL) AS review_id",
        f"IF({is_valid_id}, NULL, '{INVALID_ID}') AS error",
        f"IF({is_valid_id}, NULL, review_id) AS body",
    )
    first_requests = delete_requests.groupBy("review_id").agg(
        expr("min(request_id) AS request_id")
    )
    deletions = write_scratch(
        first_requests.join(reviews.select("review_id", "book_id"), "review_id")
    )
    requests_with_book = delete_requests.join(
        deletions.drop("review_id"), "request_id", "left"
    )
    outcomes = requests_with_book.withColumn("removed", isnotnull("book_id"))
    return Change(reviews.join(deletions, "review_id", "left_anti"), outcomes)


def summarize_review_changes(
    reviews: DataFrame, applied_requests: DataFrame
) -> DataFrame:
    """Return each book's mean rating and review counts before and after ``applied_requests`` (``kind``, ``book_id``)."""
    return (
        union_all(
            [
                reviews.select("book_id", "rating"),
                applied_requests.select("book_id", "kind"),
            ]
        )
        .groupBy("book_id")
        .agg(
            expr("count_if(kind = 'add') AS added"),
            expr("count_if(kind = 'delete') AS deleted"),
            expr("count(rating) AS count_after"),
            expr("avg(rating) AS mean_rating"),
        )
        .withColumn("count_before", expr("count_after - added + deleted"))
        .select(
            "book_id", "count_before", "added", "deleted", "count_after", "mean_rating"
        )
    )
