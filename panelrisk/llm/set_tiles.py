"""Exact intersection sizes between two blocks of sets, computed within a single task."""

import numpy as np
import pyarrow as pa

from panelrisk.llm.arrays import lengths_to_offsets, concat_ranges

# Tokens shared by more set pairs than this use matrix multiplication instead of pair enumeration.
_MAX_LISTED_PAIRS = 64
_DENSE_TOKENS_PER_BATCH = 2048


def count_intersections(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and ``right``."""
    sides = (left, right)
    shape = (len(left), len(right))
    left_ids, right_ids = (side.value_parent_indices().to_numpy() for side in sides)
    encoded = pa.concat_arrays([side.flatten() for side in sides]).dictionary_encode()
    left_tokens, right_tokens = np.split(encoded.indices.to_numpy(), [left_ids.size])
    left_counts, right_counts = (
        np.bincount(tokens, minlength=len(encoded.dictionary))
        for tokens in (left_tokens, right_tokens)
    )
    is_dense = left_counts * right_counts > _MAX_LISTED_PAIRS

    n_matches = np.where(is_dense, 0, right_counts)[left_tokens]
    matched_ids = right_ids[np.argsort(right_tokens)][
        concat_ranges(lengths_to_offsets(right_counts)[left_tokens], n_matches)
    ]
    flat_indices = np.repeat(left_ids, n_matches) * shape[1] + matched_ids
    intersection_sizes = np.bincount(
        flat_indices, minlength=shape[0] * shape[1]
    ).reshape(shape)

    dense_index = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, is_dense.sum(), _DENSE_TOKENS_PER_BATCH):
        width = min(_DENSE_TOKENS_PER_BATCH, is_dense.sum() - start)
        left_sets, left_matrix = _build_incidence_matrix(
            left_ids, dense_index[left_tokens] - start, width
        )
        right_sets, right_matrix = _build_incidence_matrix(
            right_ids, dense_index[right_tokens] - start, width
        )
        intersection_sizes[np.ix_(left_sets, right_sets)] += (
            left_matrix @ right_matrix.T
        ).astype(np.int64)
    return intersection_sizes


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    root = np.arange(n_nodes)
    while src.size:
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _build_incidence_matrix(
    set_ids: np.ndarray, token_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of sets with a token in ``[0, width)``, and their 0/1 incidence matrix."""
    in_batch = (token_ids >= 0) & (token_ids < width)
    has_tokens = np.bincount(set_ids[in_batch]) > 0
    matrix = np.zeros((has_tokens.sum(), width), np.float32)
    matrix[np.cumsum(has_tokens)[set_ids[in_batch]] - 1, token_ids[in_batch]] = 1
    return np.flatnonzero(has_tokens), matrix
