"""Test review rules on datasets small enough to verify by hand. All reviews are synthetic."""

import json
import re
from datetime import datetime, timedelta

import pytest

from carrel.catalog import titles
from carrel.operators.documents import with_parsed_json
from carrel.plans import review_store
from carrel.reviews import listing, ratings, submissions
from carrel.session import DUPLICATE_JSON_KEYS
from tests.helpers import to_multiset, make_df, rows, read_stored_tables, write_tables

NOON = datetime(2024, 1, 15, 12)


def make_reviews(**ratings_by_book):
    records = [
        (book, rating)
        for book, book_ratings in ratings_by_book.items()
        for rating in book_ratings
    ]
    return [
        (f"{n:024x}", book, "reader", "", rating, NOON + timedelta(minutes=n))
        for n, (book, rating) in enumerate(records)
    ]


def make_add_review_request(request_id, **overrides):
    return (
        request_id,
        "add",
        json.dumps({"book_id": "1", "reviewer": "reader", "rating": 5} | overrides),
        None,
        NOON,
    )


def test_ratings_are_parsed_leniently_and_validated_strictly(spark):
    accepted = [(4.7, 4), ("4", 4), (" +03 ", 3), (True, 1), (5.9, 5)]
    rejected = {
        submissions.FIELDS_MISSING: [None],
        submissions.RATING_NOT_INTEGER: ["4.7", "", [4], {}],
        submissions.RATING_OUT_OF_RANGE: [0, 6, False, 0.9, 10**40, "9" * 40],
    }
    cases = [(raw, (rating, None)) for raw, rating in accepted]
    cases += [
        (raw, (None, error)) for error, values in rejected.items() for raw in values
    ]
    requests = make_df(
        spark,
        "review_requests",
        [
            make_add_review_request(key, rating=raw)
            for key, (raw, _) in enumerate(cases)
        ],
    )
    validated_df = submissions.ingest_reviews(requests, make_df(spark, "books", []))
    assert rows(validated_df.orderBy("request_id"), "rating", "error") == [
        expected for _, expected in cases
    ]


def test_top_rated_books_ranks_by_unrounded_mean_and_returns_rounded_mean(spark):
    reviews = make_reviews(
        few=[4, 4, 5],
        many=[4] * 67 + [5] * 33,
        tie=[4] * 7 + [5],
        below=[2] * 13 + [3] * 27,
        one=[5],
    )
    top_df = ratings.top_rated_books(
        make_df(spark, "reviews", reviews),
        make_df(spark, "books", []),
        limit=99,
        min_reviews=2,
    )
    assert rows(top_df, "book_id", "avg_rating") == [
        ("few", 4.33),
        ("many", 4.33),
        ("tie", 4.12),
        ("below", 2.67),
    ]


@pytest.mark.parametrize(
    ("limit", "length"), [(3, 3), (500, 200), (0, 300), (-2, 2), (-250, 250)]
)
def test_list_limits(spark, limit, length):
    latest_df = listing.latest_reviews(
        make_df(spark, "reviews", make_reviews(book=[3] * 300)), limit
    )
    assert rows(latest_df, "position", "review_id") == [
        (n, f"{300 - n:024x}") for n in range(1, length + 1)
    ]
    assert dict(latest_df.dtypes)["position"] == "bigint"


@pytest.mark.parametrize("limit", ["2", "5"])
def test_preaggregation_preserves_results_for_null_blank_tied_and_duplicate_reviews(
    spark, limit
):
    edge_cases = [
        ("a", None, "", "", 1, NOON),
        ("b", "", "", "", 2, NOON),
        ("c", "undated"),
        ("d", "some", "", "", 4),
    ]
    reviews = make_df(
        spark, "reviews", make_reviews(some=[5, None] * 101, other=[3]) + edge_cases * 2
    )
    request_rows = [
        (1, None, limit),
        (2, "some", "0"),
        (3, "undated", limit),
        (4, "unknown", limit),
    ]
    requests = make_df(
        spark, "request_id bigint, book_id string, row_limit string", request_rows
    )
    summary_df = ratings.summarize_ratings(reviews)
    lists = [
        to_multiset(rows(listing.build_review_lists(reviews, requests, "all", df)))
        for df in (summary_df, None)
    ]
    averages = [
        to_multiset(rows(ratings.average_rating_for_resolved(df, requests)))
        for df in (summary_df, reviews)
    ]
    assert lists[0] == lists[1] and averages[0] == averages[1]


def test_shared_matches_resolve_null_blank_and_duplicate_titles(spark):
    batch_a = make_df(
        spark,
        "book_id string, title string",
        [(None, None), (" ", " IDE "), (None, "ide"), (None, "ide")],
    )
    batch_b = make_df(
        spark,
        "title string, book_id string",
        [("ide", " 9 "), ("Ide", None), (" ", None), ("z", None)],
    )
    matches = titles.match_title_batches(
        make_df(spark, "books", [(7, "Tides"), (7, "Tides"), (8, None)]),
        batch_a,
        batch_b,
    )
    actual = [
        to_multiset(
            rows(titles.resolve_titles(batch, matches), "book_id", "match_tier")
        )
        for batch in (batch_a, batch_b)
    ]
    assert actual == [
        {(None, None): 1, ("7", 2): 3},
        {("9", 0): 1, ("7", 2): 1, (None, None): 2},
    ]


def test_integer_book_id_of_any_length_is_cast_to_string(spark):
    raw_ids = [7, 10**38 + 1, -(10**400) - 1, 1.5]
    requests = make_df(
        spark,
        "review_requests",
        [
            make_add_review_request(key, book_id=book)
            for key, book in enumerate(raw_ids)
        ],
    )
    validated_df = submissions.ingest_reviews(
        requests, make_df(spark, "books", [])
    ).orderBy("request_id")
    assert rows(validated_df, "book_id", "error") == [
        *((str(book), None) for book in raw_ids[:3]),
        (None, submissions.BAD_TYPE),
    ]


def test_json_parsing_preserves_session_config(spark):
    session = spark.newSession()
    session.conf.set(DUPLICATE_JSON_KEYS, "false")
    parsed_df = with_parsed_json(
        make_df(session, "key int, body string", [(1, '{"a": 1, "a": 2}')]),
        "key",
        "body",
    )
    assert rows(parsed_df.selectExpr("string(document)")) == [('{"a":2}',)]
    assert session.conf.get(DUPLICATE_JSON_KEYS) == "false"


def test_refresh_writes_merged_store_and_quarantines_rejected_requests(spark, tmp_path):
    existing = make_reviews(kept=[1] * 10, gone=[2])
    requests = [
        make_add_review_request(1),
        make_add_review_request(1),
        make_add_review_request(2),
        make_add_review_request(3, rating=9),
    ]
    requests += [
        (4, "delete", None, existing[10][0].upper(), NOON),
        (5, "delete", None, "xyz", NOON),
    ]
    input_dir = write_tables(
        tmp_path / "in", reviews=existing, review_requests=requests
    )

    result = review_store.refresh_review_store(spark, input_dir, str(tmp_path / "out"))
    assert sorted(rows(result)) == [
        ("1", 0, 2, 0, 2, 5.0),
        ("gone", 1, 0, 1, 0, None),
        ("kept", 10, 0, 0, 10, 1.0),
    ]
    written = read_stored_tables(spark, tmp_path / "out")
    assert set(existing) - set(written["reviews"]) == {existing[10]}
    ids = {review[0] for review in written["reviews"]}
    assert len(ids) == written["reviews"].total() == 12 and all(
        re.fullmatch("[0-9a-f]{24}", key) for key in ids
    )
    assert sorted(written["refused_review_requests"]) == [
        (3, "add", submissions.RATING_OUT_OF_RANGE, requests[3][2]),
        (5, "delete", submissions.INVALID_ID, "xyz"),
    ]
