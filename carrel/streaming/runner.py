"""Helpers for running streaming queries that write to a table store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carrel.scratch import temporary_tables
from carrel.session import SHUFFLE_PARTITIONS, get_cluster_parallelism
from carrel.sources.store import TableStore


def run_available_now(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataFrame:
    """Process all available data with ``apply_batch``, which updates ``table``, and return that table.

    If a run stops before checkpointing its last micro-batch, Spark replays it with the same batch ID,
    so ``apply_batch`` must be idempotent. Its scratch tables are cleaned up after each batch.
    """

    def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(store.spark):
            apply_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_streams/{table}"
    )
    with _configure_state_partitions(store.spark):
        query = (
            writer.foreachBatch(apply_batch_with_cleanup)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.holds(table):
        apply_batch(store.spark.createDataFrame([], stream_df.schema), -1)
    return store.read(table)


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core for queries started in this context, unless shuffle partitions are set.

    Adaptive query execution never coalesces state partitions, and each writes several files per micro-batch.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, get_cluster_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)
