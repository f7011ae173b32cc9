"""Logs, latency and outages of the web handlers. Every function deduplicates redelivered calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carrel.functions.times import minute_start
from carrel.operators.intervals import merge_intervals
from carrel.operators.quantiles import exact_percentiles
from carrel.operators.tables import deduplicate_feed
from carrel.scratch import materialize

# A call failed if it raised, even with an empty message. Latency is valid only if non-negative and the call succeeded.
IS_FAILED = "error IS NOT NULL"
VALID_LATENCY_US = "IF(error IS NULL AND elapsed_us >= 0, elapsed_us, NULL)"

# Bounds the rank error of an approximate percentile to 1/5,000 of the group size.
PERCENTILE_ACCURACY = 5_000


def build_call_log(calls: DataFrame) -> DataFrame:
    """Return one log record per call: ``success`` with its seconds to four decimals, or ``error`` with its message."""
    seconds_expr = "double(round(CAST(elapsed_us AS DECIMAL(19, 0)) * 0.000001, 4))"
    return calls.distinct().selectExpr(
        "call_id",
        "function_name",
        f"IF({IS_FAILED}, 'error', 'success') AS status",
        f"IF({IS_FAILED}, NULL, {seconds_expr}) AS execution_time",
        "error AS message",
        "ended_at AS created_at",
    )


def handler_health_daily(calls: DataFrame) -> DataFrame:
    """Compute call and error counts, exact p50 and p95 latency, and the most frequent error per handler and day."""
    group_cols = ["function_name", "day"]
    dated_calls = calls.selectExpr(
        "*", "to_date(ended_at) AS day", f"{VALID_LATENCY_US} AS timed_us"
    )
    deduped_calls = materialize(
        deduplicate_feed(dated_calls, "call_id", *group_cols, "timed_us", "error").drop(
            "call_id"
        )
    )
    traffic = (
        deduped_calls.groupBy(*group_cols, "error")
        .count()
        .groupBy(*group_cols)
        .agg(
            expr("sum(count) AS calls"),
            expr(f"sum(IF({IS_FAILED}, count, 0)) AS errors"),
            expr(
                f"min(IF({IS_FAILED}, struct(-count, error), NULL)).error AS top_error"
            ),
        )
    )
    latency = exact_percentiles(
        deduped_calls, group_cols, "timed_us", {"p50_us": 50, "p95_us": 95}
    )
    return traffic.join(latency, group_cols, "left").select(
        *group_cols, "calls", "errors", "p50_us", "p95_us", "top_error"
    )


def handler_error_episodes(
    calls: DataFrame,
    min_error_rate: float = 0.25,
    max_gap_minutes: int = 5,
    min_errors: int = 3,
) -> DataFrame:
    """Detect each handler's outages by merging nearby minutes with an error rate of at least ``min_error_rate``."""
    flagged_calls = calls.withColumns(
        {"minute": minute_start("ended_at"), "failed": expr(IS_FAILED)}
    )
    high_error_minutes = (
        deduplicate_feed(flagged_calls, "call_id", "function_name", "minute", "failed")
        .groupBy("function_name", "minute")
        .agg(expr("count(*) AS calls"), expr("count_if(failed) AS errors"))
        .filter(f"errors >= calls * {min_error_rate}")
        .selectExpr(
            "function_name",
            "minute AS first_minute",
            "minute AS last_minute",
            "calls",
            "errors",
        )
    )
    episodes = merge_intervals(
        high_error_minutes,
        "function_name",
        "first_minute",
        "last_minute",
        max_gap_minutes,
    )
    return episodes.filter(f"errors >= {min_errors}")


def approx_latency_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate latency percentiles per handler and hour of day, with a rollup over all hours (null ``hour_of_day``)."""
    valid_calls = calls.selectExpr("*", "hour(ended_at) AS hour_of_day").filter(
        f"{VALID_LATENCY_US} IS NOT NULL"
    )
    return (
        deduplicate_feed(
            valid_calls, "call_id", "function_name", "hour_of_day", "elapsed_us"
        )
        .groupingSets(
            [("function_name", "hour_of_day"), ("function_name",)],
            "function_name",
            "hour_of_day",
        )
        .agg(
            expr("count(*) AS calls"),
            expr(
                f"percentile_approx(elapsed_us, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY}) AS at"
            ),
        )
        .selectExpr(
            "function_name",
            "hour_of_day",
            "calls",
            "at[0] AS p50_us",
            "at[1] AS p90_us",
            "at[2] AS p99_us",
        )
    )
