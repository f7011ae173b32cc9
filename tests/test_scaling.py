"""On populated tables with broadcasts disabled, work scales with request size rather than table size."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from carrel.catalog import titles
from carrel.jobs import JOBS
from carrel.operators import joins
from carrel.scratch import get_checkpoint_folder
from carrel.sources import store as store_module
from carrel.sources.store import TableStore
from tests.helpers import (
    add_parquet_file,
    make_df,
    on_computing,
    physical_plan,
    rows,
    write_tables,
)

START_TIME = datetime(2023, 1, 1)


@pytest.fixture
def computed(monkeypatch):
    """Disable size-based broadcasts and return a function that registers a callback for checkpoints and writes."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    return partial(on_computing, monkeypatch)


def get_row_counts_by_operator(df):
    """Execute the DataFrame's plan and return (operator name, output row count) pairs."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        nodes += map(children.apply, range(children.size()))
    nodes_with_counts = (
        node for node in nodes if node.metrics().contains("numOutputRows")
    )
    return [
        (node.nodeName(), node.metrics().apply("numOutputRows").value())
        for node in nodes_with_counts
    ]


def test_long_review_lists_scan_only_the_required_date_range(
    scattered_spark, computed, tmp_path
):
    session = scattered_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans = []
    computed(lambda df: plans.append(physical_plan(df)))
    reviews = [
        (f"{n:024x}", "78"[n % 2], "reader", "text", 3, START_TIME + timedelta(n // 10))
        for n in range(3000)
    ]
    requests = [
        (1, "reviews", None, None, "no such title", "-201"),
        (2, "reviews", None, None, "t-i-d", "-201"),
    ]
    input_dir = write_tables(
        tmp_path, books=[(7, "Tides")], reviews=reviews, lookup_requests=requests
    )

    actual = rows(
        JOBS["latest_reviews_per_request"](session, input_dir).checkpoint(),
        "request_id",
        "position",
        "review_id",
    )
    assert sorted(actual) == [
        (step, n, f"{3000 - step * n:024x}") for step in (1, 2) for n in range(1, 202)
    ]
    text_sort_plans = [
        plan
        for plan in plans[:-1]
        if "rangepartitioning" in plan and "text:string" in plan
    ]
    pushed_dates = [
        re.search(r"GreaterThanOrEqual\(created_at,([\d-]+)", plan)[1]
        for plan in text_sort_plans
    ]
    assert sorted(pushed_dates) == [
        str(START_TIME.date() + timedelta(days)) for days in (259, 279)
    ]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans))


def test_each_match_tier_processes_only_unmatched_titles(
    scattered_spark, computed, monkeypatch
):
    plans = []
    patterns = []
    join = titles.substring_join
    computed(lambda df: plans.append(physical_plan(df)))
    monkeypatch.setattr(
        titles,
        "substring_join",
        lambda left, right: patterns.append(left) or join(left, right),
    )
    requests = make_df(
        scattered_spark,
        "book_id string, title string",
        [(None, title) for title in ("TIDES", "ide", "t-i", "z")],
    )
    resolved_df = titles.resolve_titles(
        requests, make_df(scattered_spark, "books", [(7, "Tides")])
    ).checkpoint()
    assert dict(rows(resolved_df, "title", "match_tier")) == {
        "TIDES": 1,
        "ide": 2,
        "t-i": 3,
        "z": None,
    }
    assert [sorted(rows(tier, "folded")) for tier in patterns] == [
        [("ide",), ("t-i",), ("z",)],
        [("t-i",), ("z",)],
    ]
    assert "SortAggregate" not in "".join(plans)


def test_web_service_shares_scans_across_routes(
    scattered_spark, computed, monkeypatch, tmp_path
):
    session = scattered_spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans = []
    patterns = []
    join = titles.substring_join
    computed(lambda df: plans.append(physical_plan(df)))
    monkeypatch.setattr(
        titles,
        "substring_join",
        lambda left, right: patterns.append(left) or join(left, right),
    )
    # The reviews and requests are synthetic test data.
    reviews = [
        (
            f"{n:024x}",
            str(max(n - 292, 7)),
            "reader",
            "text",
            3,
            START_TIME + timedelta(n),
        )
        for n in range(303)
    ]
    body = json.dumps({"book_title": "ide", "reviewer": "reader", "rating": 3})
    input_dir = write_tables(
        tmp_path / "in",
        books=[(7, "Tides")],
        reviews=reviews,
        review_requests=[
            (1, "add", body, None, START_TIME),
            (2, "delete", None, reviews[0][0], START_TIME),
        ],
        lookup_requests=[
            (1, "average", None, None, "t-i"),
            (2, "reviews", None, "7", None, "-201"),
            (3, "reviews", None, None, None, "2"),
            (4, "top"),
            (5, "search", "ti"),
        ],
    )

    responses = JOBS["serve_web_requests"](
        session, input_dir, str(tmp_path / "out")
    ).checkpoint()
    assert Counter(key for (key,) in rows(responses, "request_id")) == {
        1: 1,
        2: 201,
        3: 2,
        4: 3,
        5: 1,
    }
    assert [sorted(rows(tier, "folded")) for tier in patterns] == [
        [("ide",), ("t-i",)],
        [("t-i",)],
    ]
    scans = re.findall("FileScan.*", "".join(plans))
    assert [
        sum(f"/in/{feed}_requests" in scan for scan in scans)
        for feed in ("lookup", "review")
    ] == [3, 2]
    review_scans = [scan for scan in scans if "/out/reviews/" in scan]
    scan_markers = (
        "FileScan",
        "rating:int",
        "text:string",
        "GreaterThanOrEqual(created_at",
    )
    assert [
        sum(marker in scan for scan in review_scans) for marker in scan_markers
    ] == [4, 1, 0, 1]


@pytest.mark.parametrize("job", ["reading_communities", "recommend_books"])
def test_heavy_borrowers_of_same_books_do_not_cause_quadratic_blowup(
    spark, computed, tmp_path, job
):
    row_counts = []
    computed(lambda df: row_counts.extend(get_row_counts_by_operator(df)))
    loans = [
        (n, n % 3, n // 3, None, date(2023, 1, 1), date(2023, 1, 9))
        for n in range(12_000)
    ]
    students = [(key, "name", None, str(key)) for key in range(3)]
    books = [(key, "title") for key in range(4010)]
    row_counts += get_row_counts_by_operator(
        JOBS[job](
            spark, write_tables(tmp_path, students=students, books=books, loans=loans)
        )
    )
    assert len(loans) <= max(count for _, count in row_counts) <= 4 * len(loans)


def test_micro_batch_cost_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PAGE_ROWS", 100)
    read_metrics = []
    read_matching = TableStore.read_matching

    def read_with_metrics(store, name, keys):
        matched_df = read_matching(store, name, keys)
        if keys is not None:
            scanned = sum(
                count
                for op, count in get_row_counts_by_operator(matched_df)
                if op.startswith("Scan parquet")
            )
            read_metrics.append((scanned, len(store.folders(name))))
        return matched_df

    monkeypatch.setattr(TableStore, "read_matching", read_with_metrics)
    add_parquet_file(
        tmp_path,
        "reviews",
        [(f"{n:024x}", str(n), "reader", "", 3, START_TIME) for n in range(20_000)],
    )
    for batch in range(1, 21):
        books = (7, 900 * batch)
        add_parquet_file(
            tmp_path,
            "reviews",
            [
                (f"{batch:012x}{n:012x}", str(n), "reader", "", 3, START_TIME)
                for n in books
            ],
        )
    scratch_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("carrel-*"))

    assert (
        JOBS["stream_latest_reviews"](
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        ).count()
        == 20_040
    )
    rows_read, part_counts = zip(*read_metrics)
    # Upper bound: one page per book from the large part, plus 21 reviews of book 7 and 2 of the other per small part.
    assert (
        len(read_metrics) == 20
        and max(part_counts) < 10
        and max(rows_read) <= 2 * 100 + max(part_counts) * 23
    )
    assert set(scratch_dir.glob("carrel-*")) == paths_before
