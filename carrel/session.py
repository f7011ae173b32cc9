"""SparkSession setup and recommended configuration for Carrel jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Target number of narrow rows per task for in-memory joins and aggregations.
ROWS_PER_TASK = 2_000_000

# These settings only affect performance and cleanup, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    DUPLICATE_JSON_KEYS: "true",
    # Streams never drop late data, so their state is unbounded. RocksDB stores it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("carrel").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the larger of the cluster's default parallelism and the configured number of shuffle partitions."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for ``rows`` rows at ``ROWS_PER_TASK`` each, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)
