"""Views of Arrow text columns as NumPy arrays, for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batches: Iterable[pa.RecordBatch], column: str, limit: int = 256 << 10) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, or one longer row.

    The rows are views, not copies; the cut bounds what the numeric code holds at a time,
    which is up to a hundred bytes for each byte of text.
    """
    for batch in batches:
        ends = np.cumsum(lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text or binary value; 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets at which texts begin (one more at the end)."""
    sizes = lengths(texts)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    whole = b"".join(texts.cast(pa.large_binary()).drop_null().to_pylist())
    return np.frombuffer(whole, np.uint8), offsets


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` consecutive elements of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
