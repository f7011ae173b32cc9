"""Streaming ingestion of reviews and books, using the same rules and tables as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from carrel.catalog.titles import build_title_index
from carrel.plans import catalog_loads, review_store
from carrel.sources.tables import open_store, stream_table
from carrel.streaming.runner import run_available_now


def stream_review_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming review submissions and store each valid one exactly once."""
    store = review_store.open_review_store(spark, data_dir, output_dir)
    title_index = build_title_index(store.read("books"))
    requests_df = stream_table(spark, data_dir, "review_requests", files_per_batch)
    run_available_now(
        requests_df,
        store,
        review_store.APPLIED,
        lambda batch_df, _: review_store.commit_submissions(
            store, batch_df, title_index
        ),
    )
    return review_store.read_accepted_reviews(store)


def stream_catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add each incoming book to the catalog exactly once, assigning it the next available ID."""
    store = open_store(spark, data_dir, output_dir, "books")
    payloads_df = stream_table(spark, data_dir, "book_payloads", files_per_batch)
    return run_available_now(
        payloads_df,
        store,
        catalog_loads.ADDED_BOOKS,
        lambda batch_df, _: catalog_loads.add_to_catalog(store, batch_df),
    )
