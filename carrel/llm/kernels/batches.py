"""Conversion between Arrow batches and NumPy, in chunks small enough to bound a task's memory use."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrel.llm.kernels.arrays import mark_run_starts, lengths_to_offsets, run_offsets

CHUNK_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding each slice's last item, is within ``limit``."""
    bounds = run_offsets(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each chunk's row slice and its untruncated texts as UTF-8 bytes. Nulls become empty texts."""
    for row_slice in slice_by_size(byte_lengths(texts) + 1, limit):
        yield row_slice, [
            text or b"" for text in texts[row_slice].cast(pa.large_binary()).to_pylist()
        ]


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Apply ``iter_text_chunks`` to one column of a partition, yielding each chunk's full rows and its texts."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch[column]):
            yield batch[row_slice], texts


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition that is sorted by an integer ``key``, so that no key spans two batches."""
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        carryover = batch[last_group_start:]
    if carryover is not None:
        yield carryover


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from a ragged array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def stack_list_array(sequences: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list array from one NumPy array per row."""
    return to_list_array(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Nulls are treated as empty lists."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists).fill_null(0))
    )
