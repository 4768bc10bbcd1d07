"""Discretize training rows into blocks of bin indices for tree learners.

Each feature takes one byte per row, so a large cohort fits in executor memory and a pass needs only
a few array operations. Tasks only sum integers, and per-row random values are derived from row
keys, so training is deterministic regardless of row order or cluster.
"""

import math
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.schema import LABEL, ROW_KEY

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are quantiles of a sample of about this many rows. All rows are binned.
_EDGE_ROWS = 10_000
# Rows are distributed in small chunks to balance task load, then processed in larger blocks.
_PIECE_ROWS = 10_000
_BLOCK_ROWS = 120_000

# Holds ``bins`` with shape (features, rows), ``labels``, and row key ``hashes``.
Block = dict[str, np.ndarray]


class BinnedDataset(NamedTuple):
    """Binned training data. Values <= ``edges[feature][bin]`` fall in that bin or a lower one."""

    blocks: RDD
    n_rows: int
    total_weight: float
    features: Sequence[str]
    edges: Sequence[np.ndarray]
    class_weights: Sequence[float]


def bin_rows(
    df: DataFrame,
    features: Sequence[str],
    class_counts: Sequence[int],
    class_weights: Sequence[float],
    bins: int,
    seed: int,
) -> BinnedDataset:
    """Discretize each assembled feature into at most ``bins`` bins of roughly equal weight."""
    n_rows = sum(class_counts)
    total_weight = float(np.dot(class_counts, class_weights))
    hashed_df = df.select(
        F.col(LABEL).cast("double").alias("label"),
        F.shiftrightunsigned(F.xxhash64(F.lit(f"trees:{seed}"), *ROW_KEY), 32).alias(
            "hash"
        ),
        F.col("features").alias("values"),
    )
    sample_fraction = max(_EDGE_ROWS, bins**2) / n_rows
    edges = _compute_bin_edges(
        hashed_df.filter(F.col("hash") < sample_fraction * 2**32), class_weights, bins
    )
    dtypes = {
        "bins": np.min_scalar_type(bins - 1),
        "labels": np.uint8,
        "hashes": np.uint32,
    }

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PIECE_ROWS):
                chunk = batch.slice(start, _PIECE_ROWS)
                values, labels = _extract_values_and_labels(chunk)
                bin_indices = [
                    (x > e[:, None]).sum(0, dtypes["bins"])
                    for x, e in zip(values, edges)
                ]
                arrays = zip(
                    dtypes, (np.stack(bin_indices), labels, chunk["hash"].to_numpy())
                )
                yield pa.record_batch(
                    {n: [arr.astype(dtypes[n]).tobytes()] for n, arr in arrays}
                )

    def deserialize_blocks(chunks: Iterable) -> Iterator[Block]:
        for group in batched(chunks, _BLOCK_ROWS // _PIECE_ROWS):
            parts = {
                n: [np.frombuffer(chunk[n], dtypes[n]) for chunk in group]
                for n in dtypes
            }
            parts["bins"] = [part.reshape(len(edges), -1) for part in parts["bins"]]
            yield {name: np.hstack(arrays) for name, arrays in parts.items()}

    n_partitions = min(
        math.ceil(n_rows / _BLOCK_ROWS), df.sparkSession.sparkContext.defaultParallelism
    )
    chunks_df = hashed_df.mapInArrow(
        bin_and_serialize, "bins binary, labels binary, hashes binary"
    ).repartition(n_partitions)
    return BinnedDataset(
        chunks_df.rdd.mapPartitions(deserialize_blocks),
        n_rows,
        total_weight,
        features,
        edges,
        class_weights,
    )


def row_draws(hashes: np.ndarray, seed: int, tree_index: int) -> np.ndarray:
    """Return a deterministic, uniform 32-bit value per row for the given tree."""
    return hashes * np.uint32(
        np.random.SeedSequence([seed % 2**64, tree_index]).generate_state(1)[0] | 1
    )


def add_up(blocks: RDD, count: Callable[[Iterable[Block]], np.ndarray]) -> np.ndarray:
    """Sum each partition's ``count`` result on the executors and collect a single flat array."""

    def sum_and_compress(partials: Iterable[tuple[int, np.ndarray]]) -> list[bytes]:
        return [zlib.compress(sum(counts for _, counts in partials).tobytes(), 1)]

    partials_rdd = blocks.mapPartitions(
        lambda partition: [(0, count(partition).astype(np.int64))]
    )
    if blocks.getNumPartitions() > 1:
        partials_rdd = partials_rdd.partitionBy(1, int)
    (compressed,) = partials_rdd.mapPartitions(sum_and_compress).collect()
    return np.frombuffer(zlib.decompress(compressed), np.int64)


def _extract_values_and_labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = (
        batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
    labels = batch["label"].to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("Features must not be NaN or infinite")
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("Labels must be 0 or 1")
    return np.ascontiguousarray(values.T), labels.astype(np.intp)


def _compute_bin_edges(
    sample_df: DataFrame, class_weights: Sequence[float], bins: int
) -> list[np.ndarray]:
    def compute_feature_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(values, return_inverse=True)
        midpoints = (distinct[:-1] + distinct[1:]) / 2
        if midpoints.size < bins:
            return midpoints
        cum_weights = np.bincount(inverse, weights).cumsum()
        steps = np.arange(1, bins)
        nearest = np.searchsorted(
            cum_weights[:-1] + cum_weights[1:], 2 * cum_weights[-1] * steps / bins
        )
        # When quantiles collide on a frequent value, shift them to the following midpoints.
        edge_indices = np.maximum.accumulate(nearest - steps) + steps
        return midpoints[edge_indices[edge_indices < midpoints.size]]

    def compute_all_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values, labels = map(np.hstack, zip(*map(_extract_values_and_labels, batches)))
        edges = [
            compute_feature_edges(column, np.take(class_weights, labels))
            for column in values
        ]
        yield pa.record_batch({"edges": pa.array(edges, pa.list_(pa.float64()))})

    edge_rows = (
        sample_df.repartition(1)
        .mapInArrow(compute_all_edges, "edges array<double>")
        .collect()
    )
    return [np.array(edges) for (edges,) in edge_rows]
