"""Monitoring jobs over the feed of web handler calls and their latencies."""

from pyspark.sql import DataFrame, SparkSession

from carrel.monitoring import calls
from carrel.sources.store import TableStore
from carrel.sources.tables import scan_table


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "handler_calls")


def build_call_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a log record for each call not yet logged, and return the full log."""
    store = TableStore(spark, output_dir)
    store.commit(
        append={
            "logs": calls.build_call_log(
                store.unseen(_read_calls(spark, data_dir), "call_id", "logs")
            )
        }
    )
    return store.read("logs")


def handler_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each handler's daily traffic, errors and exact latency percentiles."""
    return calls.handler_health_daily(_read_calls(spark, data_dir))


def handler_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each handler's outages and the calls they affected."""
    return calls.handler_error_episodes(_read_calls(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each handler's latency percentiles by hour of day."""
    return calls.approx_latency_percentiles(_read_calls(spark, data_dir))
