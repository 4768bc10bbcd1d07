"""Signatures for exact similarity joins: sets that meet a Jaccard threshold always share one.

The token universe is hash-partitioned into segments. A set can differ from a match of equal or
larger size in a bounded number of tokens, so by the pigeonhole principle it only needs to allocate
one more *probe unit* than that bound. The first unit on a segment finds sets with an identical
subset in that segment. A second finds subsets that differ by one token, using the one-deletion
neighbourhood. This is the partition scheme of D. Deng, G. Li, H. Wen and J. Feng, "An Efficient
Partition Based Method for Exact Set Similarity Joins" (2015).

Sets in the same *size band* use the same segments. A set is indexed in its own band, where it also
probes, and index-only (flagged ``GUEST``) in the lower bands that could contain a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelrisk.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    iter_text_chunks,
)
from panelrisk.llm.words import WHITESPACE_TABLE, TokenizedTexts

# Index schema: ``tag`` is the text's hash, and ``code`` packs the segment above three flag bits.
ENTRIES_SCHEMA = "signature long, tag long, code int"
DELETION, GUEST, REPEATED = 1, 2, 4
FLAG_BITS = 3

# Maximum set size in each band. Bounds grow by a factor of 1.5.
_BAND_UPPER_BOUNDS = (5 * 1.5 ** np.arange(52)).astype(np.int64)

# Number of entries a task buffers before checking for duplicate signatures.
_ENTRIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    One segment in every ``deletion_stride`` has its one-deletion neighbourhood indexed and can take
    a second probe unit. A lower stride produces a larger index and more flexible probe allocation;
    it does not affect results.
    """

    threshold: float = 0.85
    shingle_words: int = 4
    deletion_stride: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.deletion_stride) < 1
        ):
            raise ValueError(
                f"Need a threshold in (0, 1] and positive counts, not {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the set offsets."""
        tokens, offsets = TokenizedTexts(texts, WHITESPACE_TABLE).shingles(
            self.shingle_words
        )
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        is_first = np.ones(tokens.size + 1, bool)
        is_first[1:-1] = tokens[1:] != tokens[:-1]
        is_first[offsets] = True
        return tokens[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def units_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return one more than the maximum token difference from an equal or larger match."""
        numerator, denominator = self.ratio
        return sizes * (denominator - numerator) // numerator + 1

    def spare_units(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of its band's available probe units each set can leave unallocated."""
        n_segments = self.units_needed(
            _BAND_UPPER_BOUNDS[np.searchsorted(_BAND_UPPER_BOUNDS, sizes)]
        )
        return (
            n_segments - n_segments // -self.deletion_stride - self.units_needed(sizes)
        )

    def entries(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (signatures, set indices, codes) for the given sets."""
        sizes, (numerator, denominator) = np.diff(offsets), self.ratio
        own_band, min_band = (
            np.searchsorted(_BAND_UPPER_BOUNDS, n)
            for n in (sizes, -(sizes * numerator // -denominator))
        )
        for band_offset in range(np.max(own_band - min_band, initial=0) + 1):
            set_ids = np.flatnonzero((sizes > 0) & (own_band - band_offset >= min_band))
            set_tokens = (
                tokens[concat_ranges(offsets[set_ids], sizes[set_ids])]
                if band_offset
                else tokens
            )
            for signatures, indices, codes in self._in_bands(
                set_tokens, sizes[set_ids], own_band[set_ids] - band_offset
            ):
                yield signatures, set_ids[indices], codes | (
                    GUEST if band_offset else 0
                )

    def _in_bands(
        self, tokens: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield segment signatures, then one-deletion signatures, given one band per set."""
        n_segments = self.units_needed(_BAND_UPPER_BOUNDS[bands])
        set_ids = np.repeat(np.arange(sizes.size), n_segments)
        segment_ids = concat_ranges(np.zeros_like(n_segments), n_segments)
        # Segments are hash ranges, so each subset is a contiguous slice of the sorted set.
        subset_ids = (tokens >> np.uint64(32)).astype(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 32
        subset_ids += np.repeat(lengths_to_offsets(n_segments)[:-1], sizes)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
        signatures = np.diff(
            prefix_sums[
                lengths_to_offsets(np.bincount(subset_ids, minlength=set_ids.size))
            ]
        )
        signatures += splitmix64(
            (bands[set_ids] << 32 | segment_ids).astype(np.uint64) + GOLDEN_GAMMA
        )
        yield signatures, set_ids, segment_ids << FLAG_BITS

        is_deletable = (segment_ids % self.deletion_stride == 0)[subset_ids]
        subset_ids = subset_ids[is_deletable]
        deleted = tokens[is_deletable]
        yield signatures[subset_ids] - deleted, set_ids[subset_ids], segment_ids[
            subset_ids
        ] << FLAG_BITS | DELETION


def index_entries(
    resemblance: JaccardConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert rows of ``tag`` and ``text`` to index entries matching :data:`ENTRIES_SCHEMA`.

    When different texts in a task's buffer share a signature, all of its entries are flagged
    ``REPEATED`` and need no shuffle to detect the duplicate. One extra unflagged entry represents
    them, so even a very frequent signature contributes few entries to the global count.
    """
    buffer, n_buffered = [], 0
    for chunk in iter_text_chunks(batches):
        tags = chunk["tag"].to_numpy()
        shingled = resemblance.shingle_sets(chunk["text"])
        for signatures, set_ids, codes in resemblance.entries(*shingled):
            buffer.append(
                (signatures.view(np.int64), tags[set_ids], codes.astype(np.int32))
            )
            n_buffered += signatures.size
        if n_buffered >= _ENTRIES_PER_BATCH:
            yield _flag_duplicate_signatures(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _flag_duplicate_signatures(*map(np.concatenate, zip(*buffer)))


def _flag_duplicate_signatures(
    signatures: np.ndarray, tags: np.ndarray, codes: np.ndarray
) -> pa.RecordBatch:
    entries = pa.table([signatures, tags, codes], ["signature", "tag", "code"])
    distinct = entries.group_by(entries.column_names, use_threads=False).aggregate([])
    signatures, tags, codes = (values.to_numpy() for values in distinct.columns)
    order = np.argsort(signatures)
    group_starts = np.flatnonzero(np.r_[True, np.diff(signatures[order]) != 0])
    counts = np.diff(group_starts, append=order.size)
    indices = np.concatenate([order, order[group_starts[counts > 1]]])
    codes = codes[indices]
    codes[: order.size][np.repeat(counts > 1, counts)] |= REPEATED
    return pa.record_batch(
        [signatures[indices], tags[indices], codes], entries.column_names
    )
