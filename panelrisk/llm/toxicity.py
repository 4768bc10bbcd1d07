"""Toxicity scoring with weak supervision.

1. Labeling functions based on lexicons and regex patterns vote on every text in the corpus. Any
   labelled texts are used to learn extra lexicons for the corpus's languages and slang.
2. A generative label model estimates the accuracies and correlations of the labeling functions
   from vote pattern counts, and assigns every text a probability of being toxic.
3. A linear classifier is trained on those probabilities rather than on the supplied labels. Its
   features include terms correlated with them, so it can generalize beyond the labeling functions.

Text is shuffled only for two bounded samples, and scoring requires no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import to_list_array, chunked_text_udf, to_struct_array
from panelrisk.llm.label_model import LabelModel, fit_label_model, logistic
from panelrisk.llm.tables import column, text_or_empty, with_struct_fields
from panelrisk.llm.terms import (
    SparseCounts,
    select_top_terms,
    find_discriminative_terms,
    word_terms,
)
from panelrisk.llm.voters import (
    LEXICONS,
    PATTERN_PRIORS,
    PATTERNS,
    HIT_RATE_THRESHOLDS,
    TextSignals,
    LabelingFunctions,
    compute_evidence,
    learn_lexicon,
)
from panelrisk.operators.frames import (
    collect_small,
    create_local_dataframe,
    stored,
    union_all,
)

# With n labeling functions there are at most 2**n vote patterns, regardless of corpus size.
_MAX_LABELING_FUNCTIONS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Lexicons are learned from at most ``sample_rows`` labelled texts per class, and the classifier
    from up to that many likely toxic and likely clean texts each. Both stages add terms in batches
    of ``candidate_terms`` until no new term reaches ``min_evidence`` on the uncovered toxic texts.
    The selected terms are distributed round-robin across ``learned_lexicons`` labeling functions.

    During term selection, hits are capped at ``most_repeats`` per term and text to limit the
    influence of repeated lines; scoring counts all hits. ``penalty`` is the L1 penalty on the
    classifier's summed log loss. Each pattern's prior in ``pattern_priors`` (0.5 if absent) has
    the weight of ``prior_texts`` texts, so a pattern contributes even if it never occurs in the
    corpus, while enough data can override the prior.
    """

    sample_rows: int = 3000
    candidate_terms: int = 2048
    min_evidence: float = 12.0
    learned_lexicons: int = 4
    most_repeats: int = 3
    penalty: float = 0.5
    pattern_priors: Mapping[str, float] = field(default_factory=PATTERN_PRIORS.copy)
    prior_texts: float = 20.0
    steps: int = 500
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier with its labeling functions and label model."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = self.voters.read(texts).features()
        return logistic(self.bias + _margins(features, self.weights, len(texts)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    config: TrainingConfig = TrainingConfig(),
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the texts in ``docs``, with optional ``labels`` (ids labelled 0 or 1).

    Null labels, null ids and labels with no matching document are ignored. An id with conflicting
    labels is treated as toxic. Texts are deduplicated in the samples. Null text is treated as
    empty, and other columns are never read. An empty corpus produces a model that flags nothing as
    toxic. The result is deterministic for given rows and seed, regardless of order or partitioning.
    """
    if (
        len(lexicons)
        + len(patterns)
        + config.learned_lexicons
        + len(HIT_RATE_THRESHOLDS)
        > _MAX_LABELING_FUNCTIONS
    ):
        raise ValueError(
            f"There may be at most {_MAX_LABELING_FUNCTIONS} voters; merge some lexicons"
        )
    corpus = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    corpus = corpus.withColumn("draw", F.xxhash64(F.lit(config.seed), "text"))
    lexicon_terms = {name: word_terms(words) for name, words in lexicons.items()}
    labelled_examples = None
    if labels is not None:
        doc_labels = labels.select(
            column(id_column).alias("id"), column(label_column).alias("label")
        )
        labelled_examples = _sample_labelled_examples(corpus, doc_labels, config)
        lexicon_terms |= _learn_lexicons(labelled_examples, config)

    labeling_functions = LabelingFunctions(lexicon_terms, patterns)
    votes = stored(
        corpus.select("draw", _vote_bitmask(labeling_functions).alias("pattern")),
        "votes",
    )
    label_model, posteriors = _fit_label_model(
        votes, labelled_examples, labeling_functions
    )
    training_examples = _sample_posterior_examples(corpus, votes, posteriors, config)
    _, candidates = _fit_lexicon(training_examples, config)
    featurizer = LabelingFunctions(lexicon_terms, patterns, candidates)
    metadata, features = _collect_examples(
        training_examples, featurizer, lambda signals: signals.features()
    )
    weights, bias = _fit_classifier(features, metadata, featurizer, config)
    return ToxicityModel(featurizer, label_model, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from each row's full text.

    Null and empty texts get the lowest score. An existing ``score`` column is replaced.
    """
    score_udf = chunked_text_udf(
        lambda texts: to_struct_array(score=model.score(texts)), "score double"
    )
    return with_struct_fields(docs, score_udf(text_or_empty(text_column)))


def _sample_by_label(df: DataFrame, limit: int) -> DataFrame:
    """Take a stratified sample of the ``limit`` rows with the lowest ``draw`` in each class.

    Classes are split at a ``label`` of 0.5. ``weight`` is the inverse sampling fraction.
    """
    df = stored(df.withColumn("is_high", F.col("label") > 0.5), "population")
    class_counts = dict(df.groupBy("is_high").count().collect())
    return union_all(
        df.filter(F.col("is_high") == is_positive)
        .orderBy("draw")
        .limit(limit)
        .withColumn("weight", F.lit(max(class_counts.get(is_positive, 0) / limit, 1.0)))
        for is_positive in (False, True)
    ).drop("is_high")


def _sample_labelled_examples(
    corpus: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return ``draw``, ``text``, ``label`` and ``weight`` for a bounded sample of labelled texts."""
    labels = labels.withColumn("label", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    max_label = F.max("label").alias("label")
    labelled = corpus.select("id", "draw").join(
        labels.groupBy("id").agg(max_label), "id"
    )
    deduplicated = labelled.groupBy("draw").agg(max_label)
    return _with_texts(_sample_by_label(deduplicated, config.sample_rows), corpus)


def _sample_posterior_examples(
    corpus: DataFrame, votes: DataFrame, posteriors: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a bounded sample of the corpus with the label model's posterior as ``label``."""
    soft_labels = (
        votes.distinct().join(F.broadcast(posteriors), "pattern").drop("pattern")
    )
    return _with_texts(_sample_by_label(soft_labels, config.sample_rows), corpus)


def _with_texts(sample: DataFrame, corpus: DataFrame) -> DataFrame:
    return stored(
        corpus.drop("id").join(F.broadcast(sample), "draw").distinct(), "examples"
    )


def _learn_lexicons(
    examples: DataFrame, config: TrainingConfig
) -> dict[str, np.ndarray]:
    terms, _ = _fit_lexicon(examples, config)
    n_lexicons = config.learned_lexicons
    return {
        f"learned_{i + 1}": terms[i::n_lexicons]
        for i in range(min(n_lexicons, len(terms)))
    }


def _fit_lexicon(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lexicon covering the toxic ``examples``, and all candidate terms considered.

    Near-duplicates of one long text can fill an entire candidate batch with harmless words, so
    further batches are drawn from the uncovered texts until they yield no new terms.
    """
    batch_size = config.candidate_terms
    min_evidence = config.min_evidence
    max_hits = config.most_repeats
    terms = select_top_terms(
        find_discriminative_terms(examples.withColumn("wanted", F.lit(max_hits))),
        batch_size,
    )
    while True:
        featurizer = LabelingFunctions({}, {}, terms)
        metadata, counts = _collect_examples(
            examples, featurizer, lambda signals: signals.terms
        )
        terms = featurizer.vocabulary.terms
        is_toxic = metadata["label"] > 0.5
        lexicon, hits_needed = learn_lexicon(
            terms, counts, metadata["n_words"], is_toxic, min_evidence, max_hits
        )
        if not hits_needed.any() or not metadata["n_words"][~is_toxic].any():
            return lexicon, terms
        seen_terms = create_local_dataframe(
            examples.sparkSession, zip(terms.tolist()), "term long"
        )
        eligible_terms = _filter_terms_by_evidence(
            examples, metadata, hits_needed, config
        )
        new_terms = select_top_terms(
            eligible_terms.join(F.broadcast(seen_terms), "term", "anti"), batch_size
        )
        if not len(new_terms):
            return lexicon, terms
        terms = np.concatenate([terms, new_terms])


def _filter_terms_by_evidence(
    examples: DataFrame,
    metadata: Mapping[str, np.ndarray],
    hits_needed: np.ndarray,
    config: TrainingConfig,
) -> DataFrame:
    """Return discriminative terms that reach ``min_evidence`` on the uncovered toxic examples."""
    is_clean = metadata["label"] <= 0.5
    word_totals = (
        metadata["n_words"][hits_needed > 0].sum(),
        metadata["n_words"][is_clean].sum(),
    )

    @F.arrow_udf("double")
    def evidence(toxic_hits: pa.Array, clean_hits: pa.Array) -> pa.Array:
        return pa.array(
            compute_evidence(toxic_hits.to_numpy(), clean_hits.to_numpy(), *word_totals)
        )

    cap_rows = zip(
        metadata["draw"].tolist(),
        np.where(is_clean, config.most_repeats, hits_needed).tolist(),
    )
    hit_caps = create_local_dataframe(
        examples.sparkSession, cap_rows, "draw long, wanted int"
    ).filter("wanted > 0")
    discriminative_terms = find_discriminative_terms(
        examples.join(F.broadcast(hit_caps), "draw")
    )
    return discriminative_terms.filter(
        evidence("marked_hits", "plain_hits") >= config.min_evidence
    )


def _vote_bitmask(labeling_functions: LabelingFunctions) -> Column:
    """Encode the votes on ``text`` as a bitmask with one bit per labeling function."""
    bits = 1 << np.arange(len(labeling_functions.names))
    return chunked_text_udf(
        lambda texts: pa.array(labeling_functions.read(texts).votes() @ bits), "long"
    )("text")


def _fit_label_model(
    votes: DataFrame, examples: DataFrame | None, labeling_functions: LabelingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and its posterior ``label`` per vote ``pattern`` in the corpus."""
    pattern_counts = sorted(
        collect_small(votes.groupBy("pattern").count(), 1 << _MAX_LABELING_FUNCTIONS)
    )
    observations = [(pattern, np.nan, n_texts) for pattern, n_texts in pattern_counts]
    if examples is not None:
        labelled_votes = examples.select(
            _vote_bitmask(labeling_functions).alias("pattern"), "label", "weight"
        )
        labelled_counts = sorted(
            labelled_votes.groupBy("pattern", "label", "weight").count().collect()
        )
        # Scale the labelled texts so that their total weight equals the corpus size.
        # Otherwise the two latent classes could drift to a property unrelated to toxicity.
        scale = sum(n_texts for _, n_texts in pattern_counts) / max(
            sum(w * n for *_, w, n in labelled_counts), 1
        )
        if len({row.label for row in labelled_counts}) == 2:
            observations += [
                (pattern, label, scale * w * n)
                for pattern, label, w, n in labelled_counts
            ]
    patterns, labels, counts = np.array(observations).reshape(-1, 3).T
    vote_matrix = (
        patterns.astype(int)[:, None] >> np.arange(len(labeling_functions.names))
    ) & 1
    is_labelled = ~np.isnan(labels)
    initial_posteriors = np.where(
        is_labelled, labels, logistic(2.0 * vote_matrix.sum(axis=1) - 5)
    )
    model = fit_label_model(vote_matrix, counts, initial_posteriors, is_labelled)
    posteriors = zip(
        (pattern for pattern, _ in pattern_counts),
        model.posterior(vote_matrix).tolist(),
    )
    return model, create_local_dataframe(
        votes.sparkSession, posteriors, "pattern long, label double"
    )


def _collect_examples(
    examples: DataFrame,
    featurizer: LabelingFunctions,
    to_matrix: Callable[[TextSignals], SparseCounts],
) -> tuple[dict[str, np.ndarray], SparseCounts]:
    """Collect each example's ``draw``, ``label``, ``weight``, ``n_words`` and sparse feature row."""

    def featurize(texts: pa.Array) -> pa.Array:
        signals = featurizer.read(texts)
        rows, columns, values = to_matrix(signals)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_struct_array(
            n_words=signals.n_words,
            columns=to_list_array(columns.astype(np.int32), offsets),
            values=to_list_array(values.astype(np.float32), offsets),
        )

    features = chunked_text_udf(
        featurize, "n_words long, columns array<int>, values array<float>"
    )("text")
    table = (
        with_struct_fields(examples, features)
        .drop("text")
        .toArrow()
        .sort_by("draw")
        .combine_chunks()
    )
    matrix = SparseCounts(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
    )
    metadata_columns = ("draw", "label", "weight", "n_words")
    return {name: table[name].to_numpy() for name in metadata_columns}, matrix


def _margins(features: SparseCounts, weights: np.ndarray, n_rows: int) -> np.ndarray:
    return np.bincount(
        features.rows, features.values * weights[features.columns], n_rows
    )


def _fit_classifier(
    features: SparseCounts,
    metadata: Mapping[str, np.ndarray],
    featurizer: LabelingFunctions,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels using projected gradient descent with Adam-style steps.

    Weights are constrained to be non-negative, so adding harmless words cannot cancel an insult.
    """
    n_features = featurizer.n_features
    pattern_cols = list(featurizer.pattern_columns.values())
    match_value = np.log(2)
    pattern_priors = [
        config.pattern_priors.get(name, 0.5) for name in featurizer.pattern_columns
    ]
    labels = metadata["label"]
    sample_weights = metadata["weight"] / metadata["weight"].min(initial=np.inf)
    class_prior = (sample_weights @ labels + 0.01) / (sample_weights.sum() + 1)
    parameters = np.append(
        np.zeros(n_features), np.log(class_prior / (1 - class_prior))
    )
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(config.steps):
        margins = parameters[-1] + _margins(features, parameters, len(labels))
        errors = sample_weights * (logistic(margins) - labels)
        loss_gradient = np.bincount(
            features.columns, features.values * errors[features.rows], n_features
        )
        gradient = np.append(loss_gradient + config.penalty, errors.sum())
        pattern_probs = logistic(
            parameters[-1] + match_value * parameters[pattern_cols]
        )
        gradient[pattern_cols] += (
            config.prior_texts * match_value * (pattern_probs - pattern_priors)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.2 * (1 - step / config.steps)
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
