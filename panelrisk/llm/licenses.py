"""Fuzzy matching of short license notices in text.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any occurrence contains at least
one exact seed. One Aho-Corasick pass finds all seeds, and the ``regex`` library's bounded-error
matching then runs only on the few words around each hit. The scan needs no shuffle.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelrisk.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    chunked_text_udf,
    to_struct_array,
)
from panelrisk.llm.tables import text_or_empty, with_struct_fields
from panelrisk.llm.words import SPACE, TokenizedTexts, normalize

_SCAN_RESULT_SCHEMA = """n_words long, notices array<struct<
    label: string, phrase: string, edits: long, similarity: double,
    first_word: long, n_words: long, start: long, end: long>>"""


@dataclass(frozen=True)
class Notice:
    """A phrase that indicates a license, and the maximum byte-level edit distance for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if not 0 <= self.max_edits < len(normalize(self.phrase)):
            raise ValueError(f"A notice needs more characters than edits: {self}")


# Common license names and opening words. Short or easily confused phrases must match exactly.
NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache", "apache license", 2),
    Notice("apache", "apache software license", 2),
    Notice("gpl", "general public license", 2),
    Notice("gpl", "gnu gpl"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("isc", "isc license"),
    Notice("unlicense", "free and unencumbered software", 3),
    Notice("cc0", "cc0 1.0"),
    Notice("cc-by", "cc by 4.0"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-sa", "cc by-sa"),
    Notice("cc-by-sa", "attribution-sharealike", 2),
    Notice("cc-by-nc", "cc by-nc"),
    Notice("cc-by-nc", "attribution-noncommercial", 2),
    Notice("cc-by-nd", "cc by-nd"),
    Notice("cc-by-nd", "attribution-noderivatives", 2),
    Notice("proprietary", "all rights reserved", 2),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all matches ordered by position.

    Matches span whole words and ignore case and separators. Each has the notice's ``label`` and
    ``phrase``, the edit distance ``edits``, a ``similarity`` of ``1 - edits / phrase bytes``, a
    zero-based ``first_word``, ``n_words``, and ``start`` and ``end`` code point offsets into the
    original text. Every exact match is reported. A fuzzy match is dropped if it overlaps a match
    with fewer edits, or an earlier match of the same notice.

    Each row is scanned independently, regardless of length. A null or empty text gives zero words
    and an empty array. Existing columns with the output names are overwritten; others pass through.
    """
    if not notices:
        raise ValueError("There is no notice to look for")
    return with_struct_fields(
        docs,
        chunked_text_udf(NoticeFinder(notices).scan, _SCAN_RESULT_SCHEMA)(
            text_or_empty(text_column)
        ),
    )


class _Match(NamedTuple):
    """A matched word range ``[first, stop)`` in a chunk, with its notice index and edit distance."""

    first: int
    stop: int
    notice: int
    edits: int


class NoticeFinder:
    """Seed automaton and fuzzy patterns for a set of notices. Bytes are held as Latin-1 strings."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = tuple(notices)
        self.phrases = [normalize(n.phrase).encode().decode("latin-1") for n in notices]
        self.patterns = []
        seeds = {}
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            edit_limits, escaped = range(notice.max_edits + 1), regex.escape(phrase)
            self.patterns.append(
                [regex.compile(f"(?:{escaped}){{e<={k}}}") for k in edit_limits]
            )
            seed_offsets = [
                len(phrase) * i // len(edit_limits) for i in range(len(edit_limits) + 1)
            ]
            for start, stop in pairwise(seed_offsets):
                seeds.setdefault(phrase[start:stop], []).append((notice_idx, stop))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array | list[str | None]) -> pa.StructArray:
        """Return the word count and notice matches for each text."""
        words = TokenizedTexts(texts)
        data = np.frombuffer(words.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[words.ends] = True
        normalized_text = data[keep_mask].tobytes().decode("latin-1")
        word_starts = lengths_to_offsets(words.ends - words.starts + 1)
        candidates = {
            (notice_idx, hit_end + 1 - seed_stop)
            for hit_end, occurrences in self.seeds.iter(normalized_text)
            for notice_idx, seed_stop in occurrences
        }
        text_indices = words.owners()
        matches = {
            match
            for notice_idx, approx_start in candidates
            for match in self._verify(
                normalized_text, memoryview(word_starts), notice_idx, approx_start
            )
            if text_indices[match.first] == text_indices[match.stop - 1]
        }
        return to_struct_array(
            n_words=words.counts,
            notices=self._report(_resolve_overlapping_matches(matches), words),
        )

    def _verify(
        self, text: str, word_starts: memoryview, notice_idx: int, approx_start: int
    ) -> Iterator[_Match]:
        """Yield the matching word spans that start and end near the offsets a seed hit implies."""
        max_edits = self.notices[notice_idx].max_edits
        length = len(self.phrases[notice_idx])

        def find_words_near(offset: int) -> range:
            return range(
                bisect_left(word_starts, offset - max_edits),
                bisect_right(word_starts, offset + max_edits),
            )

        for first in find_words_near(approx_start):
            for stop in find_words_near(word_starts[first] + length + 1):
                span, patterns = (
                    text[word_starts[first] : word_starts[stop] - 1],
                    self.patterns[notice_idx],
                )
                if patterns[-1].fullmatch(span):
                    edits = next(
                        k
                        for k, pattern in enumerate(patterns)
                        if pattern.fullmatch(span)
                    )
                    yield _Match(first, stop, notice_idx, edits)

    def _report(self, matches: list[_Match], words: TokenizedTexts) -> pa.ListArray:
        first, stop, notice_indices, edits = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        text_indices = np.searchsorted(words.bounds, first, "right") - 1
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_code_point_offsets(words.text_starts[text_indices])
        match_structs = to_struct_array(
            label=pa.array([n.label for n in self.notices]).take(notice_indices),
            phrase=pa.array([n.phrase for n in self.notices]).take(notice_indices),
            edits=edits,
            similarity=1
            - edits
            / np.array([len(phrase) for phrase in self.phrases])[notice_indices],
            first_word=first - words.bounds[text_indices],
            n_words=stop - first,
            start=to_code_point_offsets(words.starts[first]) - text_starts,
            end=to_code_point_offsets(words.ends[stop - 1]) - text_starts,
        )
        return to_list_array(match_structs, np.searchsorted(first, words.bounds))


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Return all exact matches and the fuzzy ones that overlap no better match, in text order."""
    accepted, matches_by_word = [], {}
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        span = range(match.first, match.stop)
        overlapping = (
            other for word_idx in span for other in matches_by_word.get(word_idx, ())
        )
        if match.edits and any(
            m.edits < match.edits or m.notice == match.notice for m in overlapping
        ):
            continue
        accepted.append(match)
        for word_idx in span:
            matches_by_word.setdefault(word_idx, []).append(match)
    return sorted(accepted)
