"""Vectorized tokenization, word hashing and shingle hashing for batches of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are
lowercased, so tokenization can operate directly on UTF-8 bytes.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from panelrisk.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

SPACE = ord(" ")

_NORMALIZE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()

# Translation table for splitting on ASCII whitespace only. The hash cannot distinguish a trailing
# NUL from zero padding, so NUL maps to "A", which is unused after lowercasing.
WHITESPACE_TABLE = (
    b"A" + bytes(SPACE if 9 <= b <= 13 else b for b in range(1, 256)).lower()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalize(text: str) -> str:
    """Return the normalized words of ``text`` joined by single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZE_TABLE).split()).decode()


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed across the batch. Null texts have no words.

    ``data`` holds the lowercased texts, byte for byte, with each separator replaced by a space.
    ``starts`` and ``ends`` are the byte offsets of each word, and ``text_starts`` of each text.
    Text ``i`` has ``counts[i]`` words, starting at word index ``bounds[i]``.
    ``translation_table`` maps each input byte to its normalized value.
    """

    def __init__(
        self,
        texts: pa.Array | Iterable[str | None],
        translation_table: bytes = _NORMALIZE_TABLE,
    ):
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with spaces so an 8-byte read from any position in a word stays in bounds.
        self.data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in encoded])
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, start: int, stop: int) -> list[str]:
        """Decode the words in the index range ``[start, stop)``."""
        if start >= stop:
            return []
        span = self.data[self.starts[start] : self.ends[stop - 1]]
        return [word.decode() for word in span.split()]

    def leading_bytes(
        self, starts: np.ndarray, n_bytes: np.ndarray | int
    ) -> np.ndarray:
        """Read ``n_bytes`` (at most 8) at each offset in ``starts`` as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        word_hashes = splitmix64(self.leading_bytes(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_idx = concat_ranges(np.ones_like(long_words), n_extra_blocks)
        blocks = self.leading_bytes(
            self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
        )
        np.add.at(
            word_hashes,
            word_idx,
            splitmix64(splitmix64(blocks) + block_idx.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return word_hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and per-text offsets.

        A text with at least one word but fewer than ``width`` yields one shingle of all its words.
        """
        word_hashes = self.hashes()
        shingle_counts = np.where(
            self.counts > 0, np.maximum(self.counts - width + 1, 1), 0
        )
        shingle_starts = concat_ranges(self.bounds[:-1], shingle_counts)
        word_counts = np.repeat(self.counts, shingle_counts)
        shingle_hashes = word_hashes[shingle_starts]
        for offset in range(1, width):
            extended = shingle_hashes * GOLDEN_GAMMA + word_hashes.take(
                shingle_starts + offset, mode="clip"
            )
            shingle_hashes = np.where(word_counts > offset, extended, shingle_hashes)
        return splitmix64(shingle_hashes), lengths_to_offsets(shingle_counts)
