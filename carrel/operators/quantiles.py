"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carrel.operators.joins import lookup
from carrel.operators.ordering import with_running_sums


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one output column per name in ``percentiles``.

    Each result is the non-null value at rank ceiling(n * percent / 100). Spark's built-in ``percentile``
    holds all of a group's distinct values in one buffer. This instead counts each value and uses a
    distributed running sum to find the first value that reaches each rank.
    """
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    group_sizes_df = non_null_df.groupBy(*group_cols).agg(expr("count(*) AS _size"))
    cumulative_df = with_running_sums(
        non_null_df.groupBy(*group_cols, value_col).count(),
        group_cols,
        [value_col],
        _place=col("count"),
    )
    percentile_exprs = (
        f"min(IF(100 * _place >= {percent} * _size, {value_col}, NULL)) AS {name}"
        for name, percent in percentiles.items()
    )
    return (
        lookup(cumulative_df, group_sizes_df, list(group_cols))
        .groupBy(*group_cols)
        .agg(*map(expr, percentile_exprs))
    )
