"""Tests for language identification, using synthetic languages with overlapping alphabets."""

import re
import string
from dataclasses import replace

import numpy as np
import pytest

from panelrisk.llm.language import (
    MAX_LANGUAGES,
    LanguageModel,
    TrainingConfig,
    identify_language,
    hash_subwords,
    train_language_model,
)
from tests.llm.corpora import documents, prose, with_conflicting_columns

ALPHABETS = {"aa": "aeinrstlmk", "bb": "aeinrstlöz", "cc": "aeinrstlñq"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(f"{lang}{n}", 1 + n % 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(400)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "no label", None),
        *rows[:5],
    ]
    return with_conflicting_columns(documents(spark, rows + edge_cases))


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_unseen_texts_with_calibrated_scores(spark, model):
    rows = [
        (n_words, prose(f"new {lang} {n_words} {n}", n_words, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n_words in (1, 2, 30)
        for n in range(200)
    ]
    result = identify_language(documents(spark, rows), model).toPandas()
    result["right"] = result.lang == result.lang_pred
    long = result[result.doc_id == 30]
    short = result[result.doc_id < 30]
    assert model.languages == tuple(ALPHABETS)
    assert long.right.all() and not long.rejected.any()
    assert short.score.mean() == pytest.approx(short.right.mean(), abs=0.06)
    assert (
        short.right[short.rejected].mean()
        < 0.6
        < 0.85
        < short.right[~short.rejected].mean()
    )


def test_handles_edge_case_texts(spark, model):
    mixed_text = (
        f"{prose(1, 80_000, ALPHABETS['aa'])} {prose(2, 200_000, ALPHABETS['bb'])}"
    )
    texts = [None, "", "12 + 3 = ?", "\N{COMBINING ACUTE ACCENT}", "漢字", mixed_text]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    result = sorted(identify_language(docs, model).drop("text").collect())
    assert [(r.lang_pred, r.score, r.rejected) for r in result[:4]] == [
        ("und", 0.0, True)
    ] * 4
    assert result[4].lang_pred in ALPHABETS and result[4].rejected
    assert (result[5].lang_pred, result[5].label) == ("bb", "mine")
    assert identify_language(documents(spark, []), model).collect() == []


def test_scores_match_softmax_over_mean_subword_embedding(spark, model):
    def hash_to_bucket(subword: str) -> int:
        hashed = 0
        for char in subword:
            hashed = ((hashed ^ hashed >> 15) + ord(char) + 1) * 0x9E3779B1 % 2**32
        return max(hashed >> 15, 1)

    texts = [prose(n, 1 + n, "aeinrstl") for n in range(20)] + [
        "Tal, 7 tal! " * 60 + "mak"
    ]
    for row in identify_language(documents(spark, enumerate(texts)), model).collect():
        words = [f"\0{word}\0" for word in re.findall("[a-z]+", row.text.lower())]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        )
        buckets = [hash_to_bucket(subword) for subword in ngrams if subword != "\0"]
        scale = model.sharpness * len(buckets) / (len(buckets) + model.half_length)
        exp_logits = np.exp(
            scale * model.embeddings[buckets].mean(axis=0, dtype=float) @ model.weights
        )
        assert row.lang_pred == model.languages[exp_logits[:-1].argmax()]
        assert row.score == pytest.approx(
            exp_logits[:-1].max() / exp_logits.sum(), abs=1e-4
        )


def test_random_letters_are_rejected(spark, model):
    texts = [prose(n, 5 + n, string.ascii_lowercase) for n in range(200)]
    result = identify_language(documents(spark, enumerate(texts)), model).toPandas()
    assert result.rejected.mean() > 0.95 and set(result.lang_pred) <= set(ALPHABETS)


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = replace(model, embeddings=np.zeros_like(model.embeddings))
    row = identify_language(documents(spark, [(1, "word")]), uniform_model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("aa", 0.25, True)


def test_raises_on_too_many_labels(spark):
    docs = documents(spark, [(n, "word", str(n)) for n in range(MAX_LANGUAGES + 1)])
    with pytest.raises(ValueError, match=f"at most {MAX_LANGUAGES}"):
        train_language_model(docs)


def test_calibration_uses_full_holdout_texts(spark, monkeypatch):
    rows = [
        (n, prose(n, 1000, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(10)
    ]
    full_counts = {
        np.count_nonzero(hash_subwords([text], 1 << 17)[0]) for _, text, _ in rows
    }
    observed_counts = set()
    original_probabilities = LanguageModel.probabilities

    def spy_probabilities(model, logit_sums, subword_counts):
        observed_counts.update(subword_counts.tolist())
        return original_probabilities(model, logit_sums, subword_counts)

    monkeypatch.setattr(LanguageModel, "probabilities", spy_probabilities)
    train_language_model(documents(spark, rows), TrainingConfig(steps=20))
    assert (
        set(sorted(observed_counts)[-3:]) <= full_counts and min(observed_counts) < 16
    )


def test_training_samples_from_entire_long_text(spark):
    rows = [
        (n, prose(n, 300, ALPHABETS[lang]), lang) for n, lang in enumerate(ALPHABETS)
    ]
    buckets, _ = hash_subwords([text for _, text, _ in rows], 1 << 17)
    model = train_language_model(documents(spark, rows), TrainingConfig(steps=300))
    assert model.embeddings[np.unique(buckets[buckets > 0])].any(axis=1).mean() == 1


def test_sampled_training_is_independent_of_partitioning(labelled):
    config = TrainingConfig(sample_rows=90, steps=20)
    model_a, model_b = (
        train_language_model(labelled.repartition(n), config) for n in (1, 7)
    )
    np.testing.assert_array_equal(model_a.embeddings, model_b.embeddings)


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    rows = [(n, prose(n, 20, ALPHABETS["aa"]), "aa") for n in range(100)]
    rows += [(n, prose(n % 3, 20, ALPHABETS["bb"]), "bb") for n in range(100, 6000)]
    model = train_language_model(
        documents(spark, rows), TrainingConfig(sample_rows=20, steps=20)
    )
    assert model.languages == ("aa", "bb")


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "42")])
    result = sorted(identify_language(docs, train_language_model(docs)).collect())
    assert [(row.lang_pred, row.rejected) for row in result] == [
        ("und", False),
        ("und", True),
    ]
