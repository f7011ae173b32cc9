"""Tests that approximate jobs stay within their error bounds, on inputs large enough for the sketches to be lossy."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import pytest

from carrel.jobs import JOBS
from carrel.plans.specifications import load_sql_spec
from tests.helpers import query_duckdb, rows, trigram_similarity, write_tables

CATEGORIES = {1: "Law", 2: "law", 3: "", 4: None}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(10)
    days = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 2, 1)]
    loans = [
        (
            key,
            rng.randrange(90_000),
            rng.choice([1, 1, 1, 2, 2, 4, 99]),
            None,
            rng.choice(days),
        )
        for key in range(200_000)
    ]
    calls = [
        (
            key,
            rng.choice("aab"),
            int(rng.lognormvariate(8, 2)) - 50,
            rng.choice([None] * 9 + [""]),
            datetime(2024, 1, 1, key % 3),
        )
        for key in range(120_000)
    ]
    terms = [
        rng.choice(
            [
                None,
                " ",
                " Tides",
                "TIDES",
                str(int(rng.paretovariate(0.7))),
                f"rare {key}",
            ]
        )
        for key in range(120_000)
    ]
    searches = [(key, "search", term) for key, term in enumerate(terms)]
    return {
        "books": [
            (key, "Title", None, category) for key, category in CATEGORIES.items()
        ],
        "loans": [*loans, (-1, -1, 3, None, days[0])],
        "handler_calls": [
            *calls,
            *calls[:5000],
            (-1, "lone", 7, None, datetime(2024, 1, 1)),
        ],
        "lookup_requests": searches + [(-1, "search", "resent")] * 5000,
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables)


def test_distinct_borrowers(spark, tables, folder):
    students_by_group = defaultdict(list)
    for _, student_id, book_id, _, day in tables["loans"]:
        for period in (str(day)[:7], str(day.year), "all"):
            students_by_group[CATEGORIES.get(book_id), period].append(student_id)
    estimates = {
        (category, period): rest
        for category, period, *rest in rows(
            JOBS["approx_distinct_borrowers"](spark, folder)
        )
    }
    assert estimates == {
        key: [len(ids), pytest.approx(len(set(ids)), rel=0.05)]
        for key, ids in students_by_group.items()
    }


def test_audience_overlap(spark, tables, folder):
    audience = defaultdict(set)
    for _, student_id, book_id, *_ in tables["loans"]:
        audience[CATEGORIES.get(book_id)].add(student_id)
    pairs = sorted(rows(JOBS["approx_audience_overlap"](spark, folder)))
    assert [pair[:2] for pair in pairs] == list(combinations(["", "Law", "law"], 2))
    for left, right, approx_union, approx_intersection in pairs:
        union = len(audience[left] | audience[right])
        assert [approx_union, approx_intersection] == pytest.approx(
            [union, len(audience[left] & audience[right])], abs=0.05 * union
        )


def test_latency_percentiles(spark, tables, folder):
    durations = defaultdict(list)
    for _, name, elapsed, error, ended_at in set(tables["handler_calls"]):
        if error is None and elapsed >= 0:
            durations[name, ended_at.hour].append(elapsed)
            durations[name, None].append(elapsed)
    result = rows(JOBS["approx_latency_percentiles"](spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in durations.items()
    }
    for name, hour, count, *estimates in result:
        values, tolerance = sorted(durations[name, hour]), 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_popular_searches(spark, tables, folder):
    counts = Counter(
        q.strip().lower()
        for _, _, q in set(tables["lookup_requests"])
        if q and q.strip()
    )
    total = counts.total()
    estimates = dict(rows(JOBS["approx_popular_searches"](spark, folder)))
    assert {
        term for term, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert (
            counts[term] >= 0.005 * total
            and abs(estimate - counts[term]) <= 0.0025 * total
        )


@pytest.mark.parametrize("library", ["sample_dir", "awkward_dir"])
def test_title_suggestions_meet_recall_target_against_brute_force(
    spark, request, library
):
    input_dir = request.getfixturevalue(library)
    _, unmatched_titles = query_duckdb(
        input_dir,
        f"SELECT DISTINCT title FROM ({load_sql_spec('resolved_lookups')}) WHERE book_id IS NULL",
    )
    _, books = query_duckdb(input_dir, "SELECT book_id, title FROM books")
    pairs = (
        (title, book_id, trigram_similarity(title, book_title))
        for (title,) in unmatched_titles
        for book_id, book_title in books
    )
    expected = {pair for pair in pairs if pair[2] >= 0.7}
    actual = rows(JOBS["suggest_titles"](spark, input_dir))
    assert (
        set(actual) <= expected
        and len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    )
