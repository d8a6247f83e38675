"""Small helpers for functions that map Arrow batches and keep the other columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string


def schema_with(df: DataFrame, added: str, without: str | None = None) -> StructType:
    """Schema of ``df`` less the column ``without``, followed by the ``added`` fields."""
    kept = [f for f in df.schema.fields if f.name != without]
    return StructType(kept + _parse_datatype_string(added).fields)


def with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array],
                 without: str | None = None) -> pa.RecordBatch:
    """The batch less the column ``without``, followed by the ``added`` arrays."""
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != without}
    return pa.RecordBatch.from_pydict(kept | added)


def binary_slices(data: pa.Buffer | bytes, bounds) -> pa.Array:
    """One binary value for each pair of neighbouring byte bounds, without a copy."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype("int32")), pa.py_buffer(data)])


#: Rows of a slice at most; their positions fit into 16 bits.
MOST_ROWS = 1 << 16


def text_slices(*columns: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about ``most_bytes`` together; a longer text is alone.

    Work arrays are many times as large as the text they are made from.
    """
    sizes = sum(pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                for c in columns)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        stop = min(stop, start + MOST_ROWS)
        yield start, stop
        start = stop
