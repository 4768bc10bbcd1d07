"""Test the vectorised tokenizer against a regex reference implementation."""

from hypothesis import given
from hypothesis import strategies as st

from panelrisk.llm.words import TokenizedTexts
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none() | st.text("abAB0 é\n_-\0É😀", max_size=40) | st.text(), max_size=6
)


@given(TEXTS)
def test_words_are_split_and_lower_cased(texts):
    words = TokenizedTexts(texts)
    actual = [
        words.spelled(start, stop)
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [words_of(text) for text in texts]


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    expected = [
        tuple(words[start : start + width])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - width, 0) + 1)
    ]
    hashes = TokenizedTexts(texts).shingles(width)[0].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(TokenizedTexts(texts).hashes().tolist())) == len(texts)
