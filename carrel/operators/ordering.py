"""Row numbers, running aggregates and top-N per group, without sorting a table or a skewed group in one task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from carrel.scratch import materialize
from carrel.session import get_cluster_parallelism

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given order, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition row counts
    are collected to the driver, to compute each partition's offset.
    """
    return with_row_numbers_presorted(df.orderBy(*order), output_col, start)


def with_row_numbers_presorted(
    sorted_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Add row numbers like ``with_row_numbers`` to a DataFrame whose query plan already ends in a sort."""
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_expr = f"CAST(shiftright({output_col}, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(indexed_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return indexed_df.withColumn(
        output_col, F.expr(f"{offset_expr} + ({output_col} & {(1 << _ROW_BITS) - 1})")
    )


def with_sort_key(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Range-partition across the cluster and add an integer key that increases, with gaps, in the given order.

    Spark can use hash aggregation for the minimum of an integer, but needs sort aggregation for a string.
    """
    sorted_df = df.repartitionByRange(
        get_cluster_parallelism(df.sparkSession), *order
    ).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn(output_col, monotonically_increasing_id()))


def top_n(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``. Keep the limit small: one task ranks them."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``position``.

    For limits up to 1,000, Spark applies the group limit both before and after the shuffle, so a
    skewed group shuffles at most ``limit`` rows from each input partition.
    """
    ranked_df = df.withColumn(
        "position", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df.filter(f"position <= {limit}")


def with_running_sums(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, **exprs: Column
) -> DataFrame:
    """Add the running sum of each named expression within its group, including the current row."""

    def null_safe_add(local_sum: Column, carry_over: Column) -> Column:
        return coalesce(local_sum + carry_over, local_sum, carry_over)

    return _with_running_aggregate(
        df, group_cols, order, exprs, F.sum, null_safe_add, Window.currentRow
    )


def with_preceding_max(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, **exprs: Column
) -> DataFrame:
    """Add the maximum of each named expression over the group's preceding rows, or null for the first row."""
    return _with_running_aggregate(df, group_cols, order, exprs, F.max, greatest, -1)


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` and ``columns`` values of the group's previous row, like ``lag``."""
    return with_preceding_max(df, group_cols, order, previous=struct(*order, *columns))


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    exprs: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    """Compute a cumulative window aggregate over groups that may be too large for one task.

    Rows are range-partitioned evenly by (group, order), so a skewed group spans many partitions. The window
    runs within each partition and is then combined with the group's carry-over from earlier partitions.
    Only a partition's first group can have a carry-over, so the broadcast has at most one row per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct("_slice", *group_cols).alias("_piece")

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        partitioned_df.groupBy("_slice", *group_cols)
        .agg(*(aggregate(expr).alias(name) for name, expr in exprs.items()))
        .select(
            join_key,
            count("*").over(preceding_window).alias("_earlier_slices"),
            struct(
                *(aggregate(name).over(preceding_window).alias(name) for name in exprs)
            ).alias("_carried"),
        )
        .filter("_earlier_slices > 0")
    )

    local_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        partitioned_df.repartitionById(
            get_cluster_parallelism(df.sparkSession), "_slice"
        )
        .select(
            "*",
            join_key,
            *(
                aggregate(expr).over(local_window).alias(name)
                for name, expr in exprs.items()
            ),
        )
        .join(broadcast(carry_over_df), "_piece", "left")
        .select(
            *df.columns,
            *(
                combine(col(name), col(f"_carried.{name}")).alias(name)
                for name in exprs
            ),
        )
    )
