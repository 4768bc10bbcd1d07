"""Tests for weakly supervised toxicity scoring. The abusive texts and slang are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelrisk.llm.label_model import fit_label_model
from panelrisk.llm.terms import word_terms
from panelrisk.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from panelrisk.llm.voters import PATTERNS, LabelingFunctions
from panelrisk.operators.frames import create_local_dataframe
from tests.llm.corpora import documents, replace_words, prose, with_conflicting_columns

INSULTS = ["idiot", "Moron", "pathetic", "worthless", "scum", "trash"]
SLANG = [
    stem + suffix
    for stem in ("zorx", "quabw")
    for suffix in ("a", "ish", "en", "ung", "os")
]


def make_abusive_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed, 60).split() + rng.choices(insults, k=3)
    return " ".join(rng.sample(words, len(words)))


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(6)
    true_labels = rng.random(60_000) < 0.2
    vote_probs = np.array([[0.02, 0.05, 0.1, 0.03, 0.3], [0.7, 0.6, 0.8, 0.5, 0.6]])
    votes = (
        rng.random((len(true_labels), 5)) < vote_probs[true_labels.astype(int)]
    ).astype(int)
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, patterns.mean(axis=1), np.zeros(len(counts), bool)
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[v == 1].mean() for v in votes.T], abs=0.03
    )
    for tree in model.trees:
        assert (
            tree.parents.tolist() == [-1, -1, -1, -1, -1, 4]
            and tree.correlations[4, 5] > 0.99
        )


def test_posteriors_match_enumerated_joint_distribution():
    votes = np.array(list(product((0, 1), repeat=4)))
    counts = np.random.default_rng(7).integers(1, 50, 16) * (
        1 + 9 * (votes[:, 0] == votes[:, 1])
    )
    model = fit_label_model(votes, counts, votes.mean(axis=1), np.zeros(16, bool))
    joint = np.tile([1 - model.prior, model.prior], (16, 1))
    for (row, row_votes), (label, tree) in product(
        enumerate(votes), enumerate(model.trees)
    ):
        for lf_index, parent in enumerate(tree.parents):
            vote_prob = tree.firing[lf_index, row_votes[parent] if parent >= 0 else 0]
            joint[row, label] *= vote_prob if row_votes[lf_index] else 1 - vote_prob
    assert joint.sum() == pytest.approx(1)
    assert model.posterior(votes) == pytest.approx(joint[:, 1] / joint.sum(axis=1))


def test_pattern_labeling_functions_match_phrases():
    texts = [
        "You are nothing but trouble",
        "SHUT UP",
        "I will hurt you",
        "sh!t",
        "shut upstairs",
    ]
    assert (
        LabelingFunctions({}, PATTERNS).read(pa.array(texts)).matches.tolist()
        == np.eye(5, 4).tolist()
    )


def test_trains_classifier_from_labeling_functions_alone(spark):
    texts = [
        make_abusive_text(n, INSULTS) if n % 8 == 0 else prose(n, 60)
        for n in range(800)
    ]
    model = train_toxicity_model(documents(spark, enumerate(texts)))
    toxic_score, clean_score = model.score(
        pa.array([make_abusive_text(-1, INSULTS), prose(-1, 60)])
    )
    assert clean_score < 0.1 and toxic_score > 0.7
    test_texts = [
        "I will kill you. You deserve to die. Go to hell.",
        "You are such a good friend.",
    ]
    threat_score, praise_score = model.score(pa.array(test_texts))
    assert praise_score < 0.7 < threat_score


def test_learns_slang_from_labels_without_overfitting_to_near_duplicates(spark):
    base_text = prose("copied", 60)
    texts = [
        make_abusive_text(n, SLANG) if n % 6 == 0 else prose(n, 60) for n in range(900)
    ]
    texts += [
        f"{replace_words(base_text, n, 1)} zorxa zorxen quabwos" for n in range(60)
    ]
    label_rows = [(n, int(n % 6 == 0 or n >= 900)) for n in range(400, 960)]
    label_rows += [(None, 1), (1, None), (5000, 1), *label_rows[:9]]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, None), (401, "")])
    )
    labels = with_conflicting_columns(
        create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    )
    model = train_toxicity_model(docs, labels, TrainingConfig(sample_rows=300))

    toxic_suffix_text = f"{prose(1, 100_000)} {' '.join(make_abusive_text(n, SLANG) for n in range(1500))}"
    test_texts = [
        None,
        "",
        base_text,
        prose(-1, 5000),
        make_abusive_text(-1, ["zorxiest", "quabwly"]),
        toxic_suffix_text,
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, enumerate(test_texts))), model
    )
    scores = [
        row.score for row in scored.select("doc_id", "score").sort("doc_id").collect()
    ]
    assert scores[0] == scores[1] == min(scores) >= 0
    assert [score >= 0.7 for score in scores] == [False] * 4 + [True] * 2


def make_long_near_duplicates() -> list[str]:
    base_text = prose("long", 2000)
    return [
        f"{replace_words(base_text, n, 5)} idiot pathetic scum {'trash ' * 20}"
        for n in range(100)
    ]


def test_learns_slang_of_another_language_despite_long_near_duplicates(spark):
    texts = [
        make_abusive_text(n, SLANG) if n % 20 == 0 else prose(n, 60) for n in range(900)
    ]
    docs = documents(spark, enumerate(texts + make_long_near_duplicates()))
    label_rows = [(n, int(n % 20 == 0 or n >= 900)) for n in range(1000)]
    model = train_toxicity_model(
        docs, create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    )
    toxic_scores = model.score(
        pa.array([make_abusive_text(n, SLANG) for n in range(2000, 2020)])
    )
    clean_scores = model.score(
        pa.array([prose("long", 2000), *(prose(n, 60) for n in range(2000, 2020))])
    )
    assert ((toxic_scores >= 0.7).sum(), (clean_scores >= 0.5).sum()) == (20, 0)


def test_long_near_duplicates_do_not_displace_vocabulary_terms(spark):
    texts = [
        f"{make_abusive_text(n, INSULTS)} zorx" if n % 20 == 0 else prose(n, 60)
        for n in range(900)
    ]
    model = train_toxicity_model(
        documents(spark, enumerate(texts + make_long_near_duplicates()))
    )
    assert word_terms("zorx")[0] in model.voters.vocabulary.terms


def test_model_trained_on_empty_corpus_detects_no_toxicity(spark):
    docs = documents(spark, [])
    model = train_toxicity_model(
        docs, create_local_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert model.score(pa.array(["idiot"]))[0] < 0.1
    assert score_toxicity(docs, model).collect() == []
