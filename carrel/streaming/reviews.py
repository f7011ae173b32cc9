"""Tables maintained incrementally from the stream of stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, window

from carrel.functions.numbers import round_hundredths
from carrel.operators.intervals import merge_intervals
from carrel.operators.ordering import top_n_per_group
from carrel.reviews.listing import DEFAULT_LIMIT, newest_first
from carrel.scratch import materialize, write_scratch_with_metrics
from carrel.sources.store import TableStore, Upsert
from carrel.sources.tables import stream_table
from carrel.streaming.runner import run_available_now

SESSION_GAP_MINUTES = 30


def stream_book_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the review count and average rating of each book."""
    ratings_df = (
        stream_table(spark, data_dir, "reviews", files_per_batch)
        .groupBy("book_id")
        .agg(
            expr("count(*) AS review_count"),
            expr("avg(rating) AS avg_rating"),
            expr("max(created_at) AS last_review_at"),
        )
        .withColumn("avg_rating", round_hundredths(col("avg_rating")))
    )
    store = TableStore(spark, output_dir)
    table = "book_ratings"

    def upsert_ratings(updates_df: DataFrame, _: int) -> None:
        store.commit(upsert={table: Upsert(updates_df, ["book_id"])})

    return run_available_now(
        ratings_df, store, table, upsert_ratings, output_mode="update"
    )


def stream_latest_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a page of the 50 most recent reviews for each book."""
    store = TableStore(spark, output_dir)
    table = "review_pages"

    def get_latest_reviews(reviews_df: DataFrame) -> DataFrame:
        return top_n_per_group(reviews_df, ["book_id"], newest_first(), DEFAULT_LIMIT)

    def merge_pages(batch_df: DataFrame, _: int) -> None:
        pages_df = get_latest_reviews(batch_df)
        if store.holds(table):
            stored_df = store.read_matching(table, batch_df.select("book_id"))
            pages_df = get_latest_reviews(
                pages_df.unionByName(stored_df).drop("position").distinct()
            )
        store.commit(upsert={table: Upsert(pages_df, ["book_id"])})

    pages_df = run_available_now(
        stream_table(spark, data_dir, "reviews", files_per_batch),
        store,
        table,
        merge_pages,
    )
    return pages_df.select(
        "book_id", "position", "review_id", "reviewer", "text", "rating", "created_at"
    )


def stream_reviewer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each reviewer's reviews, allowing gaps of up to 30 minutes, to detect bursts of posting.

    Spark's session windows require a watermark and would drop late reviews. Instead, each micro-batch is
    pre-aggregated into 30-minute tumbling windows and merged with the reviewer's adjacent stored sessions.
    """
    store = TableStore(spark, output_dir)
    table = "reviewer_sessions"
    last_batch_key = f"last batch of {table}"
    key = ["reviewer", "first_at", "last_at"]

    def merge_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if store.marks.get(last_batch_key) == batch_id:
            return
        spans = batch_df.groupBy(
            "reviewer", window("created_at", f"{SESSION_GAP_MINUTES} minutes")
        ).agg(
            expr("min(created_at) AS first_at"),
            expr("max(created_at) AS last_at"),
            expr("count(*) AS review_count"),
            expr("sum(rating) AS stars"),
        )
        spans = spans.drop("window")
        adjacent_df = (
            materialize(_read_adjacent_sessions(store, table, spans))
            if store.holds(table)
            else spans.limit(0)
        )
        sessions_df = merge_intervals(
            spans.unionByName(adjacent_df), *key, SESSION_GAP_MINUTES
        )
        store.commit(
            upsert={table: Upsert(sessions_df, key, removed=adjacent_df)},
            marks={last_batch_key: batch_id},
        )

    sessions_df = run_available_now(
        stream_table(spark, data_dir, "reviews", files_per_batch),
        store,
        table,
        merge_sessions,
    )
    return sessions_df.selectExpr(
        "reviewer",
        "first_at",
        "last_at",
        "review_count",
        "stars / review_count AS mean_rating",
    )


def _read_adjacent_sessions(
    store: TableStore, table: str, spans: DataFrame
) -> DataFrame:
    """Read the stored sessions that could merge with each reviewer's new spans, pruning other time ranges."""
    gap = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    reviewer_bounds_df, global_bounds = write_scratch_with_metrics(
        spans.groupBy("reviewer").agg(
            expr(f"min(first_at) - {gap} AS since"),
            expr(f"max(last_at) + {gap} AS until"),
        ),
        since=expr("string(min(since))"),
        until=expr("string(max(until))"),
    )
    since, until = (
        lit(global_bounds[bound]).cast("timestamp_ntz") for bound in ("since", "until")
    )
    return (
        store.read_matching(table, reviewer_bounds_df.select("reviewer"))
        .filter((col("last_at") >= since) & (col("first_at") <= until))
        .join(reviewer_bounds_df, "reviewer")
        .filter("last_at >= since AND first_at <= until")
        .drop("since", "until")
    )
