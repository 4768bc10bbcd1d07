"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate chunk size for text processing, which bounds memory use per task.
CHUNK_BYTES = 1 << 19

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with pseudorandom output."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Group consecutive items into slices of about ``CHUNK_BYTES`` without splitting any item."""
    # Even empty strings use memory, so add a per-item overhead that caps a chunk at 1024 items.
    chunk_ids = lengths_to_offsets(sizes + CHUNK_BYTES // 1024)[:-1] // CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks bounded by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _text_slices(batch["text"])
    )


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of complete texts.

    The first column must contain the texts. Other columns are sliced at the same row boundaries.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [col[row_slice] for col in columns]
            for row_slice in _text_slices(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, return_type)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark SQL DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
