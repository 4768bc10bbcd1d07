"""Word and stem features for text.

A *term* is a whole word or a stem: the first four to eight bytes of a longer word. Stems let one
lexicon entry match all inflections of a word, in any language.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import GOLDEN_GAMMA, iter_text_chunks
from panelrisk.llm.words import TokenizedTexts

_STEM_BYTES = (4, 5, 6, 7, 8)
_KIND_BITS = 3
_PREFILTER_BITS = 18


def extract_terms(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and their word indices for each stem length, then for whole words."""
    lengths = words.ends - words.starts
    prefixes = words.leading_bytes(words.starts, lengths)
    all_indices = np.arange(len(lengths))
    indices = all_indices
    for kind, width in enumerate(_STEM_BYTES):
        indices = indices[lengths[indices] > width]
        yield _tag_hashes(
            (prefixes[indices] & np.uint64((1 << 8 * width) - 1)) * GOLDEN_GAMMA, kind
        ), indices
    yield _tag_hashes(words.hashes(), len(_STEM_BYTES)), all_indices


def word_terms(text: str) -> np.ndarray:
    """Return the whole-word terms of ``text``, without stems."""
    return _tag_hashes(TokenizedTexts([text]).hashes(), len(_STEM_BYTES))


def specificity(terms: np.ndarray) -> np.ndarray:
    """Return a rank per term that increases with stem length and is highest for whole words."""
    return terms & ((1 << _KIND_BITS) - 1)


def _tag_hashes(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (hashes.view(np.int64) & (-1 << _KIND_BITS)) | kind


class SparseCounts(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Vocabulary:
    """A set of distinct terms, indexed in ascending order."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms.astype(np.int64))
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self.terms >> (64 - _PREFILTER_BITS)] = True

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term index of each occurrence of a vocabulary term."""
        matches = []
        for terms, word_indices in extract_terms(words):
            candidates = np.flatnonzero(self._sieve[terms >> (64 - _PREFILTER_BITS)])
            term_indices = np.searchsorted(self.terms, terms[candidates]) % max(
                len(self.terms), 1
            )
            is_match = self.terms[term_indices] == terms[candidates]
            matches.append(
                np.stack([word_indices[candidates], term_indices])[:, is_match]
            )
        return tuple(np.concatenate(matches, axis=1))

    def tally(
        self, words: TokenizedTexts, word_indices: np.ndarray, term_indices: np.ndarray
    ) -> SparseCounts:
        """Build the document-term count matrix from the result of :meth:`find`."""
        n_columns = max(len(self.terms), 1)
        text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
        flat_indices, counts = np.unique(
            text_indices * n_columns + term_indices, return_counts=True
        )
        return SparseCounts(flat_indices // n_columns, flat_indices % n_columns, counts)


def find_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` associated with the positive ``examples`` (``label`` above 0.5).

    A term must occur in at least two positive texts, and its relative document frequency must be
    at least twice as high in positives as in negatives. ``score`` is the standardized difference
    between those frequencies. ``marked_hits`` and ``plain_hits`` count its occurrences in positive
    and negative texts respectively, capped per text by the ``wanted`` column.
    """
    count_columns = ("marked", "plain", "marked_hits", "plain_hits")

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            max_hits = chunk["wanted"].to_numpy()
            word_to_text = words.owners()
            is_positive = chunk["label"].to_numpy() > 0.5
            for terms, word_indices in extract_terms(words):
                unique_terms, term_indices = np.unique(terms, return_inverse=True)
                pairs, hits = np.unique(
                    term_indices * len(chunk) + word_to_text[word_indices],
                    return_counts=True,
                )
                term_indices, text_indices = np.divmod(pairs, len(chunk))
                positive_mask = is_positive[text_indices]
                hits = np.minimum(hits, max_hits[text_indices])
                increments = (
                    positive_mask,
                    ~positive_mask,
                    hits * positive_mask,
                    hits * ~positive_mask,
                )
                sums = (
                    np.bincount(term_indices, increment).astype(np.int64)
                    for increment in increments
                )
                yield pa.record_batch([unique_terms, *sums], ["term", *count_columns])

    n_positive, n_negative = examples.selectExpr(
        "count_if(label > 0.5)", "count_if(label <= 0.5)"
    ).first()
    term_counts = (
        examples.select("text", "label", "wanted")
        .mapInArrow(
            count_terms, ", ".join(f"{name} long" for name in ("term", *count_columns))
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    positive_rate = F.col("marked") / max(n_positive, 1)
    negative_rate = F.col("plain") / max(n_negative, 1)
    score = (positive_rate - negative_rate) / F.sqrt(F.col("marked") + F.col("plain"))
    discriminative_terms = term_counts.filter(
        (F.col("marked") >= 2) & (positive_rate >= 2 * negative_rate)
    )
    return discriminative_terms.select(
        "term", score.alias("score"), "marked_hits", "plain_hits"
    )


def select_top_terms(scored_terms: DataFrame, limit: int) -> np.ndarray:
    """Return the ``limit`` highest-scoring terms from :func:`find_discriminative_terms` output."""
    return (
        scored_terms.orderBy(F.desc("score"), "term")
        .limit(limit)
        .toArrow()["term"]
        .to_numpy()
    )
