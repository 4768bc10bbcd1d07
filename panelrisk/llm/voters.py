"""Cheap, noisy labeling functions for abusive text: built-in lexicons, regexes, learned lexicons."""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrisk.llm.terms import SparseCounts, Vocabulary, specificity
from panelrisk.llm.words import TokenizedTexts

# Common abusive English words by category. Other languages are learned from labelled examples.
LEXICONS = {
    "insults": """buffoon clown coward cretin dumb dunce fool idiot idiotic idiots imbecile jerk
        liar loser losers moron moronic morons stupid""",
    "contempt": """contemptible despicable disgusting hideous incompetent pathetic repulsive
        revolting ugly useless vile worthless""",
    "dehumanising": """cockroaches filth garbage lowlife parasites scum scumbag subhuman trash
        vermin""",
    "profanity": """asshole bastard bitch bullshit crap damn dickhead fuck fucked fucking shit
        wanker""",
}

# RE2 patterns for abuse that single-word matching misses.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a (?:complete|total))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|deserves? to die|hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t)",
}

# Prior probability that a text is toxic when this pattern is its only signal.
PATTERN_PRIORS = {
    "name_calling": 0.4,
    "dismissal": 0.5,
    "threat": 0.9,
    "masked_profanity": 0.6,
}

# Labeling functions on the combined hits of all lexicons: (minimum hits, maximum words per hit).
HIT_RATE_THRESHOLDS = {
    "some_hits": (1, 500),
    "repeated_hits": (2, 250),
    "dense_hits": (2, 100),
}

# The classifier's rate features are normalized to a passage of this many words.
_PASSAGE_WORDS = 200


class TextSignals(NamedTuple):
    """Term counts, hits per lexicon and matches per pattern for a chunk of texts.

    The last column of ``hits`` counts the words that are in any lexicon.
    """

    n_words: np.ndarray
    terms: SparseCounts
    hits: np.ndarray
    matches: np.ndarray

    def votes(self) -> np.ndarray:
        """Return a boolean matrix of which labeling functions fire on each text."""
        total = self.hits[:, -1]
        rate_votes = (
            (total >= n) & (total * words_per_hit >= self.n_words)
            for n, words_per_hit in HIT_RATE_THRESHOLDS.values()
        )
        return np.column_stack([self.hits[:, :-1] > 0, self.matches, *rate_votes])

    def features(self) -> SparseCounts:
        """Build log-scaled classifier features: hit counts, hit rates, matches, then term rates."""
        length_scale = _PASSAGE_WORDS / np.maximum(self.n_words, _PASSAGE_WORDS)
        dense_features = np.column_stack(
            [self.hits, self.hits * length_scale[:, None], self.matches]
        )
        text_indices, columns = np.nonzero(dense_features)
        rows = np.concatenate([text_indices, self.terms.rows])
        values = [
            dense_features[text_indices, columns],
            self.terms.values * length_scale[self.terms.rows],
        ]
        columns = np.concatenate(
            [columns, self.terms.columns + dense_features.shape[1]]
        )
        order = np.argsort(rows, kind="stable")
        return SparseCounts(
            rows[order], columns[order], np.log1p(np.concatenate(values))[order]
        )


class LabelingFunctions:
    """A set of labeling functions, one per lexicon, pattern and hit rate threshold.

    ``extra_terms`` are counted as classifier features but do not affect the votes.
    """

    def __init__(
        self,
        lexicons: Mapping[str, np.ndarray],
        patterns: Mapping[str, str],
        extra_terms: Sequence[int] | np.ndarray = (),
    ):
        self.names = (*lexicons, *patterns, *HIT_RATE_THRESHOLDS)
        self.patterns = tuple(patterns.values())
        all_terms = np.concatenate(
            [np.array(extra_terms, np.int64), *lexicons.values()]
        )
        self.vocabulary = Vocabulary(all_terms)
        self._members = np.zeros((len(lexicons) + 1, len(self.vocabulary.terms)), bool)
        for mask, terms in zip(self._members, lexicons.values()):
            mask[:] = np.isin(self.vocabulary.terms, terms)
        self._members[-1] = self._members.any(axis=0)
        self.pattern_columns = dict(zip(patterns, count(2 * len(self._members))))
        self.n_features = (
            2 * len(self._members) + len(patterns) + len(self.vocabulary.terms)
        )

    def read(self, texts: pa.Array) -> TextSignals:
        """Extract term counts, lexicon hits and pattern matches from each full text."""
        words = TokenizedTexts(texts)
        word_indices, term_indices = self.vocabulary.find(words)
        hit_indices = (
            np.unique(word_indices[mask[term_indices]]) for mask in self._members
        )
        hits = np.column_stack(
            [np.diff(np.searchsorted(indices, words.bounds)) for indices in hit_indices]
        )
        matches = np.zeros((len(texts), len(self.patterns)), bool)
        if self.patterns:
            candidates = np.flatnonzero(
                _match_regex(texts, "|".join(f"(?:{p})" for p in self.patterns))
            )
            for i, pattern in enumerate(self.patterns):
                matches[candidates, i] = _match_regex(texts.take(candidates), pattern)
        return TextSignals(
            words.counts,
            self.vocabulary.tally(words, word_indices, term_indices),
            hits,
            matches,
        )


def _match_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def compute_evidence(
    toxic_hits: np.ndarray,
    clean_hits: np.ndarray,
    n_toxic_words: int,
    n_clean_words: int,
) -> np.ndarray:
    """Compute each term's log-likelihood ratio from its hit counts in toxic and clean texts.

    The ratio compares the observed share of hits in toxic texts with the share expected from text
    length alone. Terms that are not overrepresented in toxic texts get ``-inf``.
    """
    expected = (n_toxic_words + 1) / (n_toxic_words + 1 + n_clean_words)
    observed = (toxic_hits + 1e-9) / (toxic_hits + clean_hits + 2e-9)
    evidence = toxic_hits * np.log(observed / expected) + clean_hits * np.log(
        (1 - observed) / (1 - expected)
    )
    return np.where(observed > expected, evidence, -np.inf)


def learn_lexicon(
    terms: np.ndarray,
    counts: SparseCounts,
    n_words: np.ndarray,
    is_toxic: np.ndarray,
    min_evidence: float,
    max_hits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select ``terms`` by evidence to cover the toxic examples.

    Return the selected terms, best first, and the number of hits each example still needs. A toxic
    text is covered once it has ``max_hits`` hits and is excluded from later rounds, which keeps
    the harmless words of a heavily duplicated text from being selected.
    """
    rows = counts.rows
    columns = counts.columns
    hits = np.minimum(counts.values, max_hits)
    clean_hits = np.bincount(columns, hits * ~is_toxic[rows], len(terms))
    n_clean_words = n_words[~is_toxic].sum()
    hits_needed = max_hits * is_toxic
    is_available = np.ones(len(terms), bool)
    selected = []
    while n_clean_words and hits_needed.any() and is_available.any():
        is_uncovered = hits_needed[rows] > 0
        rows = rows[is_uncovered]
        columns = columns[is_uncovered]
        hits = hits[is_uncovered]
        toxic_hits = np.bincount(
            columns, np.minimum(hits, hits_needed[rows]), len(terms)
        )
        evidence = compute_evidence(
            toxic_hits, clean_hits, n_words[hits_needed > 0].sum(), n_clean_words
        )
        eligible = (
            is_available
            & np.isfinite(evidence)
            & (np.bincount(columns, None, len(terms)) > 1)
        )
        best = np.argmax(np.where(eligible, evidence + 1e-6 * specificity(terms), -1))
        if not eligible[best] or evidence[best] < min_evidence:
            break
        selected.append(best)
        is_available[best] = False
        is_best_term = columns == best
        hits_needed[rows[is_best_term]] = np.maximum(
            hits_needed[rows[is_best_term]] - hits[is_best_term], 0
        )
    return terms[selected], hits_needed
