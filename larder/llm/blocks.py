"""Pass texts to NumPy in blocks of similar byte size, so that memory usage does not depend on text length."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

BLOCK_BYTES = 4 * 2**20


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode `text` as UTF-8, mapping null to empty bytes and invalid sequences to U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit("")).cast("binary")


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `kernel` to blocks of UTF-8 texts in an Arrow UDF. The kernel must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in balanced_slices(flatten_bytes(texts)[1], block_bytes):
                yield kernel(texts[block_slice])

    return arrow_udf(process_batches, result_type)(to_utf8_bytes(text))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the byte size of their `text` column."""
    for batch in batches:
        for block_slice in balanced_slices(
            flatten_bytes(batch["text"])[1], block_bytes
        ):
            yield batch[block_slice]


def balanced_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices of similar total size. No slice exceeds `target_size` by more than its last item."""
    total_size = int(offsets[-1])
    target_offsets = np.linspace(
        0, total_size, total_size // target_size + 1, endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(offsets) - 1)
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of `texts` and its offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. The inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(texts: pa.Array) -> list:
    """Convert `texts` to a Python list, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_by_parent_index(
    parent_indices: np.ndarray, items: pa.Array, num_lists: int
) -> pa.Array:
    """Group `items` into `num_lists` lists by `parent_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        items,
    )
