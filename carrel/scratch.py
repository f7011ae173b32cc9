"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from carrel.files import HadoopDirectory

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="carrel-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{_temporary_folder.get() or get_checkpoint_folder(spark)}/carrel-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write the block's scratch tables to a new directory that is deleted on exit.

    Yields a function that works like ``write_scratch`` for results that must outlive the block.
    """
    temp_dir = new_scratch_path(spark)
    retained_dir = new_scratch_path(spark)
    token = _temporary_folder.set(temp_dir)
    try:
        yield lambda rows: _write_and_reload(rows, f"{retained_dir}/{uuid.uuid4().hex}")
    finally:
        _temporary_folder.reset(token)
        HadoopDirectory(spark, temp_dir).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage and preserving its partitioning and order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    A checkpoint inherits its plan's size estimate, which multiplies with every join, whereas a table's
    estimate comes from its file sizes. Prefer this in loops and for join inputs that may turn out small.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


def write_scratch_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_scratch``, but also compute the named aggregate metrics in the same pass."""
    return IterationTable().write(rows, **metrics)


class IterationTable:
    """A scratch table that is rewritten on each iteration of a loop. Only the latest version is retained."""

    def __init__(self) -> None:
        self._last_written: str | None = None

    def write(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next version and collect its metrics, then delete the previous version."""
        observation = Observation()
        path = new_scratch_path(rows.sparkSession)
        table = _write_and_reload(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            ),
            path,
        )
        if self._last_written:
            HadoopDirectory(rows.sparkSession, self._last_written).remove()
        self._last_written = path
        return table, observation.get


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
