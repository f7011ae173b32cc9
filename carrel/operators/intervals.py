"""Merging of overlapping or nearby time intervals (gaps and islands)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str, max_gap_minutes: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_minutes`` apart, summing all other columns.

    All of a key's intervals go to one window partition. Callers should pre-aggregate events per minute
    or other time bucket, so the rows per key are bounded by the time range regardless of event volume.
    """
    window_spec = f"PARTITION BY {key} ORDER BY {start_col}, {end_col}"
    previous_max_end = f"max({end_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    measure_cols = [
        column
        for column in intervals.columns
        if column not in (key, start_col, end_col)
    ]
    return (
        intervals.selectExpr(
            "*",
            f"{start_col} > {previous_max_end} + INTERVAL {max_gap_minutes} MINUTES AS _after_gap",
        )
        .selectExpr("*", f"count_if(_after_gap) OVER ({window_spec}) AS _run")
        .groupBy(key, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
        .drop("_run")
    )
