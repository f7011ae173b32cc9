"""Test that streaming jobs match their SQL specs across multiple micro-batches, a restart and a replayed batch."""

import random

import pytest

from carrel.jobs import JOBS
from carrel.plans.specifications import load_sql_spec
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    add_parquet_file,
    assert_matches_sql_spec,
    to_multiset,
    query_duckdb,
    rows,
    get_selected_names,
    submit_all,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    "stream_review_ingest": "review_requests",
    "stream_catalog_ingest": "book_payloads",
    "stream_book_ratings": "reviews",
    "stream_latest_reviews": "reviews",
    "stream_reviewer_sessions": "reviews",
    "stream_checkout_guard": "desk_requests",
    "stream_unpaid_balances": "desk_requests",
    "stream_call_windows": "handler_calls",
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run each stream and return its input directory, output columns, and output rows after two and three input files."""
    root = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        tables = generate_edge_case_tables()
        source_table = STREAM_SOURCE_TABLES[name]
        shuffled_rows = random.Random(9).sample(
            tables[source_table], len(tables[source_table])
        )
        input_dir = write_tables(
            root / name, **tables | {source_table: shuffled_rows[0::3]}
        )
        output_dir = root / f"{name}-out"
        add_parquet_file(input_dir, source_table, shuffled_rows[1::3])
        partial_rows = rows(
            JOBS[name](spark, input_dir, str(output_dir), files_per_batch=1)
        )

        # Delete the second micro-batch's commit log entry so Spark replays the batch, as it would after a crash.
        (commit_file,) = output_dir.glob("_streams/*/commits/1")
        commit_file.unlink()
        commit_file.with_name(".1.crc").unlink()
        add_parquet_file(input_dir, source_table, shuffled_rows[2::3])
        result_df = JOBS[name](spark, input_dir, str(output_dir), files_per_batch=1)
        return input_dir, result_df.columns, partial_rows, rows(result_df)

    return submit_all(run_stream, get_selected_names(request))


def test_every_stream_is_covered():
    assert set(STREAM_SOURCE_TABLES) == {
        name for name in JOBS if name.startswith("stream_")
    }


@pytest.mark.parametrize(
    "name", sorted(STREAM_SOURCE_TABLES.keys() - {"stream_catalog_ingest"})
)
def test_result_is_independent_of_batch_boundaries(name, runs):
    input_dir, columns, partial_rows, final_rows = runs[name].result()
    assert to_multiset(partial_rows) != to_multiset(final_rows)
    assert_matches_sql_spec(name, input_dir, columns, final_rows)


@pytest.mark.parametrize("name", ["stream_catalog_ingest"])
def test_book_ids_are_contiguous_stable_and_in_arrival_order(name, runs):
    input_dir, _, partial_rows, final_rows = runs[name].result()
    _, expected = query_duckdb(input_dir, load_sql_spec(name))
    assert set(partial_rows) < set(final_rows)
    assert to_multiset(book[:2] + book[3:] for book in final_rows) == to_multiset(
        book[:2] + book[3:] for book in expected
    )
    assert sorted(book[2] for book in final_rows) == sorted(
        book[2] for book in expected
    )
    assert sorted(final_rows) == sorted(final_rows, key=lambda book: (book[0], book[2]))


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "reviews.parquet").mkdir()
    assert rows(JOBS["stream_book_ratings"](spark, str(tmp_path))) == []
