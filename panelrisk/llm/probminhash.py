"""ProbMinHash signatures of weighted shingles, and the probability Jaccard that they estimate.

See O. Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity" (2020), and R. Moulton and Y. Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelrisk.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from panelrisk.llm.words import TokenizedTexts

_TAG_MASK = np.uint64(0xFFFF)

# Tolerate floating-point error so that a pair exactly at the threshold still matches.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s**band_rows)**bands``. With
    the defaults that is 3 in a million at the threshold, and falls quickly above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 42

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum matching registers per candidate: six standard deviations below the threshold."""
        expected = self.registers * self.threshold
        return expected - 6 * (expected * (1 - self.threshold)) ** 0.5 - 1


class ShingleBag(NamedTuple):
    """The distinct shingles of a text in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


class ShingleBags:
    """Concatenated shingle bags for a chunk of texts. Text ``i`` starts at offset ``bounds[i]``."""

    def __init__(self, texts: pa.Array | list[str | None], shingle_words: int):
        shingles, offsets = TokenizedTexts(texts).shingles(shingle_words)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        self.shingles = shingles[run_starts[:-1]]
        self.weights = np.diff(run_starts)
        self.bounds = np.searchsorted(run_starts, offsets)

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.diff(lengths_to_offsets(self.weights)[self.bounds])

    def each(self) -> list[ShingleBag]:
        """Return one :class:`ShingleBag` per text."""
        spans = pairwise(self.bounds.tolist())
        return [
            ShingleBag(self.shingles[start:stop], self.weights[start:stop])
            for start, stop in spans
        ]


def draw_arrivals(
    shingles: np.ndarray, start: int, count: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Draw unit exponential interarrival times and registers for ``count`` arrivals per shingle.

    Both arrays have one row per arrival and one column per shingle. Values depend only on the
    seed, the shingle and the arrival index, so they are consistent across texts.
    """
    arrival_indices = np.arange(start + 1, start + count + 1, dtype=np.uint64)[:, None]
    bits = splitmix64(
        (shingles ^ np.uint64(similarity.seed)) + arrival_indices * GOLDEN_GAMMA
    )
    high = (bits >> np.uint64(32)).view(np.int64)
    low = bits.view(np.int64) & 0xFFFFFFFF
    return -np.log((high + 0.5) * 2.0**-32), (low * similarity.registers) >> 32


def compute_signatures(bags: ShingleBags, similarity: SimilarityConfig) -> np.ndarray:
    """Return a 16-bit tag of the earliest-arriving shingle for each text and register.

    Each shingle is a Poisson process whose rate is its weight, and each arrival goes to a random
    register. A shingle is dropped once its arrival time exceeds the maximum in its text's
    registers, since it can no longer update any. This takes about ``n + m log m`` arrivals,
    compared with ``n * m`` for MinHash.
    """
    num_texts = len(bags.bounds) - 1
    num_registers = similarity.registers
    # Positive doubles sort like their bit patterns, so one minimum tracks both a time and its tag.
    earliest = np.full(num_texts * num_registers, np.iinfo(np.uint64).max, np.uint64)
    text_indices = np.repeat(np.arange(num_texts), np.diff(bags.bounds))
    shingles = bags.shingles
    weights = bags.weights
    last_times = np.zeros(len(text_indices))
    num_drawn = 0
    while len(shingles):
        batch_size = 1 + num_drawn // 2
        intervals, register_indices = draw_arrivals(
            shingles, num_drawn, batch_size, similarity
        )
        times = (
            last_times
            + (intervals.cumsum(axis=0) if batch_size > 1 else intervals) / weights
        )
        time_bits = times.view(np.uint64) & ~_TAG_MASK
        register_indices += text_indices * num_registers
        np.minimum.at(
            earliest,
            register_indices.ravel(),
            (time_bits | shingles & _TAG_MASK).ravel(),
        )
        stop_limits = earliest.reshape(num_texts, num_registers).max(axis=1)
        active = np.flatnonzero(time_bits[-1] <= stop_limits[text_indices])
        shingles = shingles[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = times[-1, active]
        num_drawn = num_drawn + batch_size
    return (earliest & _TAG_MASK).astype("<u2").reshape(num_texts, num_registers)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    This equals the ordinary Jaccard index when no shingle repeats. After sorting by ``x / y``, the
    maximum is the ``y`` term before ``i`` and the ``x`` term from ``i`` onward, so the inner sum
    can be computed with cumulative sums.
    """
    positions = np.searchsorted(right.shingles, left.shingles)
    is_shared = right.shingles.take(positions, mode="clip") == left.shingles
    x = left.weights[is_shared]
    y = right.weights[positions[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - x.cumsum()
    y_prefix_sum = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


class _OverlapBounds:
    """Upper bounds on the similarity of one bag to many, based on shared shingle weights."""

    def __init__(self, bags: list[ShingleBag]):
        self.sizes = np.array([len(bag.shingles) for bag in bags])
        self.bounds = lengths_to_offsets(self.sizes)
        self.shares = np.concatenate([bag.weights / bag.weights.sum() for bag in bags])
        all_shingles = np.concatenate([bag.shingles for bag in bags])
        _, self.ids, doc_frequencies = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        self.with_any = np.add.reduceat(
            self.shares * (doc_frequencies > 1)[self.ids], self.bounds[:-1]
        )
        self.scratch = np.zeros(len(doc_frequencies))

    def may_reach(
        self, probe: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the candidates whose similarity to ``probe`` could meet ``threshold``.

        With shared weight fractions ``a`` and ``b``, similarity is at most ``ab / (a + b - ab)``.
        """
        probe_slice = slice(self.bounds[probe], self.bounds[probe + 1])
        candidate_positions = concat_ranges(
            self.bounds[candidates], self.sizes[candidates]
        )
        self.scratch[self.ids[probe_slice]] = self.shares[probe_slice]
        matched_weights = self.scratch[self.ids[candidate_positions]]
        self.scratch[self.ids[probe_slice]] = 0
        starts = lengths_to_offsets(self.sizes[candidates])[:-1]
        a = np.add.reduceat(matched_weights, starts)
        b = np.add.reduceat(
            self.shares[candidate_positions] * (matched_weights > 0), starts
        )
        return a * b >= threshold * (a + b - a * b)


def merge_labels(
    bags: list[ShingleBag],
    signatures: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Assign each text the smallest label reachable through verified matches among these texts.

    A pair is verified only if its signatures share a band and match in enough registers, and the
    texts have different ``sides`` and are not already connected.
    """
    labels = labels.copy()
    threshold = similarity.threshold - ROUNDING_TOLERANCE
    hash_multipliers = splitmix64(
        np.arange(1, similarity.band_rows + 1, dtype=np.uint64)
    )
    band_hashes = (
        signatures.reshape(len(bags), similarity.bands, -1).astype(np.uint64)
        @ hash_multipliers
    )
    overlap_bounds = _OverlapBounds(bags)
    eligible = np.flatnonzero(overlap_bounds.with_any >= threshold)
    for start, probe in enumerate(eligible[:-1], 1):
        candidates = eligible[start:]
        candidates = candidates[
            (labels[candidates] != labels[probe]) & (sides[candidates] != sides[probe])
        ]
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[probe]).any(axis=1)
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[probe]).sum(axis=1)
            >= similarity.least_agreement
        ]
        if not len(candidates):
            continue
        for candidate in candidates[
            overlap_bounds.may_reach(probe, candidates, threshold)
        ]:
            min_label, max_label = sorted((labels[probe], labels[candidate]))
            if (
                min_label != max_label
                and probability_jaccard(bags[probe], bags[candidate]) >= threshold
            ):
                labels[labels == max_label] = min_label
    return labels
