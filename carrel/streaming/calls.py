"""Streaming metrics for web handler calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from carrel.monitoring.calls import IS_FAILED, VALID_LATENCY_US
from carrel.scratch import materialize
from carrel.sources.store import TableStore, Upsert
from carrel.sources.tables import stream_table
from carrel.streaming.runner import run_available_now

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"


def stream_call_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain call counts, error counts and latency per handler in one-hour windows that slide every 15 minutes.

    Calls are deduplicated no matter how late a duplicate arrives, which requires retaining every processed
    call ID. The IDs are stored in a table because streaming state would keep them all on the executors.
    """
    store = TableStore(spark, output_dir)
    table = "call_windows"
    processed_table = "counted_calls"
    key = ["function_name", "window_start"]

    def upsert_windows(batch_df: DataFrame, _: int) -> None:
        calls_df = batch_df.selectExpr(
            "call_id",
            "function_name",
            "ended_at",
            f"{IS_FAILED} AS failed",
            f"{VALID_LATENCY_US} AS us",
        )
        new_calls_df = materialize(
            store.unseen(calls_df, "call_id", processed_table).distinct()
        )
        windows_df = _aggregate_sliding_windows(new_calls_df)
        if store.holds(table):
            stored_df = store.read_matching(table, windows_df.select(*key))
            windows_df = _aggregate_by_window(
                windows_df.unionByName(stored_df), col("window_start")
            )
        store.commit(
            append={processed_table: new_calls_df.select("call_id")},
            upsert={table: Upsert(windows_df, key)},
        )

    totals_df = run_available_now(
        stream_table(spark, data_dir, "handler_calls", files_per_batch),
        store,
        table,
        upsert_windows,
    )
    return totals_df.selectExpr(
        *key,
        "calls",
        "errors",
        "try_divide(total_us, timed_calls) AS mean_us",
        "max_us",
    )


def _aggregate_sliding_windows(calls_df: DataFrame) -> DataFrame:
    """Pre-aggregate calls per slide interval so that only those totals are expanded into overlapping windows."""
    call_metrics_df = calls_df.selectExpr(
        "function_name",
        "ended_at",
        "1 AS calls",
        "int(failed) AS errors",
        "int(us IS NOT NULL) AS timed_calls",
        "double(us) AS total_us",
        "us AS max_us",
    )
    slide_totals_df = _aggregate_by_window(
        call_metrics_df, window("ended_at", WINDOW_SLIDE)["start"]
    )
    return _aggregate_by_window(
        slide_totals_df, window("window_start", WINDOW_LENGTH, WINDOW_SLIDE)["start"]
    )


def _aggregate_by_window(parts: DataFrame, window_start: Column) -> DataFrame:
    """Aggregate per-call metrics or partial aggregates by handler and window."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("calls", "errors", "timed_calls", "total_us")
    )
    grouped = parts.groupBy("function_name", window_start.alias("window_start"))
    return grouped.agg(*sum_exprs, F.max("max_us").alias("max_us"))
