"""Find words at edit distance 1 by comparing blocks of words as dense matrices.

Two distinct words are one insertion, deletion or substitution apart if and only if the lengths of
their common prefix and common suffix sum to at least the longer word's length minus one.

Each input row assigns a word to a bucket. The bucket ``(longer, low, high, rest)`` covers the pairs
whose longer word has ``longer`` code points and whose first mismatch lies in ``[low, high)``. Its
words are identical outside that window, and ``rest`` is a hash of the identical part.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUCKET_KEYS = ("longer", "low", "high", "rest")
NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"

# Maximum block size for tiled comparisons. Blocks are smaller for very long words.
_BLOCK_WORDS = 64
_TILE_CELLS = 1 << 22

# Pads words that are one code point shorter than the matrix width. Not a valid code point.
_PAD = np.uint32(0xFFFFFFFF)


def to_code_point_matrices(
    words: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words of length ``width`` or ``width - 1`` as padded forward and reversed matrices."""
    forward = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    is_short = np.fromiter(map(len, words), np.int64, len(words)) < width
    forward[is_short, -1] = _PAD
    backward = forward[:, ::-1].copy()
    backward[is_short] = np.roll(backward[is_short], -1, axis=1)
    return forward, backward


def common_prefix_lengths(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in code points, for each pair of distinct padded words."""
    return (rows[:, None] != columns[None]).argmax(axis=2)


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour for each bucket entry that has any.

    Input must be sorted by bucket. The best has the largest ``n``, with ties broken in code-point
    order.
    """
    for batch in _rebatch_by_bucket(batches):
        bucket_sizes = np.diff(_find_group_offsets(batch, BUCKET_KEYS))
        batch = batch.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
        for start, stop in pairwise(_find_group_offsets(batch, ["longer"])):
            yield _compare(batch[start:stop])


def _find_group_offsets(batch: pa.RecordBatch, keys: Iterable[str]) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in (batch[key].to_numpy() for key in keys):
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no bucket is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = _find_group_offsets(combined, BUCKET_KEYS)[-2]
        yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending


def _iter_tiles(
    offsets: np.ndarray, bucket_ids: np.ndarray, block_size: int
) -> Iterator[tuple[slice, slice]]:
    """Pair each row block with the column blocks covering its buckets. Small buckets share a tile."""
    for start in range(0, bucket_ids.size, block_size):
        rows = slice(start, start + block_size)
        first = offsets[bucket_ids[rows][0]]
        stop = offsets[bucket_ids[rows][-1] + 1]
        for column in range(first, stop, 2 * block_size):
            yield rows, slice(column, min(column + 2 * block_size, stop))


def _compare(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute :func:`neighbours` for a batch of complete buckets with the same width."""
    width = batch["longer"][0].as_py()
    offsets = _find_group_offsets(batch, BUCKET_KEYS)
    bucket_ids = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))
    forward, backward = to_code_point_matrices(batch["word"].to_pylist(), width)
    is_full_width = forward[:, -1] != _PAD
    low, high = (batch[bound].to_numpy()[:, None] for bound in ("low", "high"))
    sort_order = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(sort_order)

    neighbour_counts = np.zeros(len(batch), np.int64)
    best_rank = np.full(len(batch), len(batch))
    block_size = min(max(isqrt(_TILE_CELLS // width), 1), _BLOCK_WORDS)
    for rows, columns in _iter_tiles(offsets, bucket_ids, block_size):
        prefix_lengths = common_prefix_lengths(forward[rows], forward[columns])
        is_neighbour = (
            prefix_lengths + common_prefix_lengths(backward[rows], backward[columns])
            >= width - 1
        )
        is_neighbour &= (bucket_ids[rows, None] == bucket_ids[columns]) & (
            rank[rows, None] != rank[columns]
        )
        is_neighbour &= is_full_width[rows, None] | is_full_width[columns]
        is_neighbour &= (low[rows] <= prefix_lengths) & (prefix_lengths < high[rows])
        neighbour_counts[rows] += is_neighbour.sum(axis=1)
        tile_best_rank = np.where(is_neighbour, rank[columns], len(batch)).min(axis=1)
        best_rank[rows] = np.minimum(best_rank[rows], tile_best_rank)

    has_neighbours = neighbour_counts > 0
    best = batch.take(sort_order[best_rank[has_neighbours]])
    arrays = [
        batch["word"].filter(has_neighbours),
        neighbour_counts[has_neighbours],
        best["word"],
        best["n"],
    ]
    return pa.record_batch(arrays, ["word", "n_near", "best", "best_n"])
