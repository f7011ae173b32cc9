"""DataFrame helpers shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count

from carrel.llm.kernels.batches import CHUNK_BYTES, iter_text_chunks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tree aggregation: the number of partitions summed per group, and the number of subtotals collected to the driver.
_FAN_IN, _SUBTOTALS = 64, 4


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the tasks that process ``df``, pickling its classes by value."""
    return df.sparkSession.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (self._pickled,)


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("bigint")


def row_key() -> Column:
    """Return a non-null key for joining results back to documents. It distinguishes texts that share an id."""
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("text_hash")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, evaluating it only once."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def make_text_udf(
    compute: Callable[..., dict[str, object]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, and any extra columns, to a struct with the given ``schema``.

    ``compute`` receives a chunk of complete UTF-8 texts and the extra columns as Arrow arrays, and
    returns one array per struct field.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunk_results = (
            compute(texts, *(column[row_slice] for column in columns[1:]))
            for row_slice, texts in iter_text_chunks(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in chunk_results]
        )

    return arrow_udf(process_batch, schema)


def sum_over_partitions(
    df: DataFrame,
    num_counters: int,
    add_counts: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
) -> np.ndarray:
    """Accumulate each partition into ``num_counters`` integer counters, then sum them with a tree aggregation."""

    def serialize_counts(group: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"group": [group], "counts": [zstandard.compress(counts.data, 1)]}
        )

    def sum_serialized_counts(blobs: Iterable[bytes]) -> np.ndarray:
        counts = np.zeros(num_counters, np.int64)
        for blob in blobs:
            counts += np.frombuffer(zstandard.decompress(blob), np.int64)
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        add_counts(batches, counts)
        if counts.any():
            yield serialize_counts(TaskContext.get().partitionId() // _FAN_IN, counts)

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blobs = (blob.as_py() for batch in batches for blob in batch["counts"])
        yield serialize_counts(
            key[0].as_py() % _SUBTOTALS, sum_serialized_counts(blobs)
        )

    schema = "group bigint, counts binary"
    partial_sums = (
        df.mapInArrow(count_partition, schema)
        .groupBy("group")
        .applyInArrow(sum_group, schema)
    )
    return sum_serialized_counts(
        row.counts
        for row in partial_sums.groupBy("group")
        .applyInArrow(sum_group, schema)
        .collect()
    )
