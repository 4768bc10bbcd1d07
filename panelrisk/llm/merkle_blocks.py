"""Aligned subtrees of a Merkle tree, each stored as one array in van Emde Boas layout.

A tree is split at half its height. The top subtree is stored first and the bottom subtrees follow
from left to right, each laid out recursively. A leaf-to-root path then touches few contiguous
ranges of the array at any cache or page size, and no pointers are stored: a node's offset is
computed from its depth and index (H. Prokop, "Cache-Oblivious Algorithms", 1999).

A parent is the SHA-256 of its children's concatenated lower-case hex digests.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from panelrisk.llm.arrays import to_list_array

# One level of a proof: the hex digests of the siblings on either side of the path.
PROOF_STEP_TYPE = pa.struct([("left", pa.string()), ("right", pa.string())])

_DIGEST_DTYPE = np.dtype("V32")
_HEX_DIGITS = 2 * _DIGEST_DTYPE.itemsize


def node_offsets(
    depth: int, indices: np.ndarray, levels: int, fanout: int
) -> np.ndarray:
    """Return the array offsets of the given nodes at ``depth`` in a full tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(indices)
    top_levels = levels // 2
    if depth < top_levels:
        return node_offsets(depth, indices, top_levels, fanout)
    top_size, bottom_size = (
        (fanout**n - 1) // (fanout - 1) for n in (top_levels, levels - top_levels)
    )
    subtree, local_indices = np.divmod(indices, fanout ** (depth - top_levels))
    return (
        top_size
        + subtree * bottom_size
        + node_offsets(depth - top_levels, local_indices, levels - top_levels, fanout)
    )


@dataclass(frozen=True)
class Block:
    """A subtree with ``n_leaves`` left-aligned leaves, ``height`` levels below its root.

    ``nodes`` is truncated after the last leaf, so a mostly empty block uses little space.
    """

    nodes: np.ndarray
    n_leaves: int
    height: int
    fanout: int

    @classmethod
    def build(cls, leaves_hex: str, height: int, fanout: int) -> "Block":
        """Build a block bottom-up from concatenated hex leaf digests.

        The last parent on a level may have fewer than ``fanout`` children, or even just one.
        """
        digests = np.frombuffer(bytes.fromhex(leaves_hex), _DIGEST_DTYPE)
        leaf_offsets = node_offsets(height, np.arange(digests.size), height + 1, fanout)
        block = cls(
            np.zeros(leaf_offsets[-1] + 1, _DIGEST_DTYPE), digests.size, height, fanout
        )
        block.nodes[leaf_offsets] = digests
        for depth in reversed(range(height)):
            parents = np.arange(block.width(depth))
            parent_digests = (
                sha256(group.encode()).digest()
                for group in block.children(depth, parents)
            )
            block.nodes[block.locate(depth, parents)] = np.frombuffer(
                b"".join(parent_digests), _DIGEST_DTYPE
            )
        return block

    @classmethod
    def from_bytes(
        cls, nodes: bytes, n_leaves: int, height: int, fanout: int
    ) -> "Block":
        """Deserialize a block from the bytes of its ``nodes``."""
        return cls(np.frombuffer(nodes, _DIGEST_DTYPE), n_leaves, height, fanout)

    @property
    def root(self) -> str:
        """The hex digest of the root node, which is always stored first."""
        return self.nodes[:1].tobytes().hex()

    def width(self, depth: int) -> int:
        """Return the number of nodes at ``depth``."""
        return -(-self.n_leaves // self.fanout ** (self.height - depth))

    def locate(self, depth: int, indices: np.ndarray) -> np.ndarray:
        """Return the offsets into ``nodes`` for the given ``indices`` at ``depth``."""
        return node_offsets(depth, indices, self.height + 1, self.fanout)

    def children(self, depth: int, parents: np.ndarray) -> list[str]:
        """Return the concatenated hex digests of the children of each parent at ``depth``.

        ``parents`` must be sorted in ascending order.
        """
        indices = (parents[:, None] * self.fanout + np.arange(self.fanout)).ravel()
        offsets = self.locate(depth + 1, indices[indices < self.width(depth + 1)])
        digests_hex = self.nodes[offsets].tobytes().hex()
        group_length = self.fanout * _HEX_DIGITS
        return [
            digests_hex[start : start + group_length]
            for start in range(0, len(digests_hex), group_length)
        ]

    def proofs(
        self, leaf_indices: np.ndarray, root_proof: list[dict[str, str]]
    ) -> pa.ListArray:
        """Return the proof steps from each leaf to the block's root, followed by ``root_proof``."""
        steps = [(step["left"], step["right"]) for step in root_proof]
        step_indices = np.empty((leaf_indices.size, self.height + len(steps)), np.int64)
        step_indices[:, self.height :] = np.arange(len(steps))
        for level in range(self.height):
            path_nodes, inverse = np.unique(
                leaf_indices // self.fanout**level, return_inverse=True
            )
            step_indices[:, level] = len(steps) + inverse
            steps += self._siblings(self.height - level, path_nodes)
        offsets = np.arange(leaf_indices.size + 1) * step_indices.shape[1]
        return to_list_array(
            pa.array(steps, PROOF_STEP_TYPE).take(step_indices.ravel()), offsets
        )

    def _siblings(self, depth: int, indices: np.ndarray) -> list[tuple[str, str]]:
        parents, inverse = np.unique(indices // self.fanout, return_inverse=True)
        sibling_groups = self.children(depth - 1, parents)
        starts = indices % self.fanout * _HEX_DIGITS
        return [
            (
                sibling_groups[group_idx][:start],
                sibling_groups[group_idx][start + _HEX_DIGITS :],
            )
            for group_idx, start in zip(inverse.tolist(), starts.tolist())
        ]
