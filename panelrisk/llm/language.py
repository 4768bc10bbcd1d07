"""Language identification with averaged subword embeddings and a linear softmax classifier.

The model follows A. Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
It is trained and calibrated on a fixed-size sample of untruncated texts. Prediction also uses the
full text and needs no shuffle.

A softmax over languages alone would assign every text to one of them, so the model has an extra
*noise* class trained on random letters. Probability assigned to that class lowers a text's score.
"""

import random
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import cycle, groupby, islice, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    chunk_slices,
    chunked_text_udf,
    to_struct_array,
    iter_text_chunks,
)
from panelrisk.llm.tables import (
    column,
    constant,
    text_or_empty,
    deterministic_uniform,
    with_struct_fields,
)
from panelrisk.operators.frames import collect_small, create_local_dataframe, stored

UNDETERMINED = "und"

MAX_LANGUAGES = 1000

_MAX_SUBWORD_LENGTH = 4
_NOISE_WORDS = 100
_LATIN_1_LETTERS = "".join(filter(str.islower, map(chr, range(256))))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    At most ``sample_rows`` distinct texts are sampled, with an equal quota per language. Each of
    the ``steps`` samples ``batch_subwords`` subwords from anywhere in each of ``batch_rows`` texts,
    which bounds training memory. One in ``calibrate_every`` texts is held out to calibrate the
    scores. Noise texts are generated from the ``noise_alphabets`` in round-robin order.
    """

    sample_rows: int = 12_000
    calibrate_every: int = 10
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 1500
    batch_rows: int = 64
    batch_subwords: int = 32
    learning_rate: float = 0.5
    noise_alphabets: tuple[str, ...] = (string.ascii_lowercase, _LATIN_1_LETTERS)
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Subword ``embeddings``, softmax ``weights`` and score calibration parameters.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + half_length)``,
    since an average over few subwords is less reliable. The last class, after all ``languages``,
    is noise.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def probabilities(
        self, logit_sums: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated class probabilities from each text's summed subword logits."""
        lengths = np.maximum(subword_counts + self.half_length, 1)[:, None]
        return _softmax(self.sharpness * logit_sums / lengths)


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the labelled rows whose text contains a letter, ignoring other columns.

    The model depends on those rows and the seed, not on row order or partitioning. If no row
    qualifies, the model has no languages. More than ``MAX_LANGUAGES`` distinct labels raise an
    error, since such a column is unlikely to hold languages.
    """
    languages, labels, sample_df = _sample_training_texts(
        docs, config, text_column, label_column
    )
    rng = np.random.default_rng(config.seed)
    # Zero-initialize embeddings so unseen subwords (e.g. from an unknown script) favour no class.
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    shape = config.dimensions, len(languages) + 1
    weights = rng.normal(0, config.dimensions**-0.5, shape)
    model = LanguageModel(languages, embeddings, weights.astype(np.float32))
    if not languages:
        return model
    noise = _generate_noise_texts(
        max(len(labels) // len(languages), config.calibrate_every), config
    )
    noise_rows = enumerate(noise, start=len(labels))
    sample_df = sample_df.union(
        create_local_dataframe(docs.sparkSession, noise_rows, "row long, text string")
    )
    labels = np.append(labels, [len(languages)] * len(noise))
    is_holdout = np.arange(1, len(labels) + 1) % config.calibrate_every == 0
    is_holdout &= np.bincount(labels)[labels] >= config.calibrate_every
    train_ids = np.flatnonzero(~is_holdout)
    holdout_ids = np.flatnonzero(is_holdout)
    batches = rng.choice(train_ids, (config.steps, config.batch_rows))
    _run_sgd(
        model, _sample_subwords(sample_df, batches, config), labels[batches], config
    )
    return _calibrate(model, sample_df, holdout_ids, labels)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    A text is rejected unless its score is above ``min_score``. The default requires the prediction
    to be more likely than all other languages and noise combined. Every subword occurrence counts.
    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model
    with no languages labels every text ``und`` and rejects only null or letterless texts. Ties go
    to the first language in code point order. Duplicate rows are each scored, empty input gives
    empty output, and existing columns with the output names are overwritten.
    """
    # The model is linear, so tasks can average precomputed subword logits instead of embeddings.
    logits = model.weights.T @ model.embeddings.T
    model = replace(model, embeddings=model.embeddings[:0])

    def predict(texts: pa.Array) -> pa.Array:
        logit_sums, subword_counts = _sum_subword_logits(texts.to_pylist(), logits)
        has_letter = subword_counts > 0
        pred_indices = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        rejected = ~has_letter
        if model.languages:
            probs = (
                has_letter[:, None]
                * model.probabilities(logit_sums, subword_counts)[:, :-1]
            )
            pred_indices = has_letter * (1 + probs.argmax(axis=1))
            score = probs.max(axis=1)
            rejected |= score <= min_score
        names = pa.array([UNDETERMINED, *model.languages])
        return to_struct_array(
            lang_pred=names.take(pred_indices), score=score, rejected=rejected
        )

    predict_udf = chunked_text_udf(
        predict, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(docs, predict_udf(text_or_empty(text_column)))


def hash_subwords(texts: list[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the subwords starting at each character, and the text offsets.

    A word is a run of lower-cased letters and combining marks, with a boundary symbol on each side.
    Row ``n - 1`` holds the buckets of the character n-grams, with 0 where there is none.
    """
    lowered = [
        f" {text.lower()}" if any(map(str.isalpha, text)) else " " for text in texts
    ]
    code_points = np.frombuffer("".join([*lowered, " "]).encode("utf-32-le"), np.uint32)
    is_letter = np.bincount(code_points) > 0
    distinct_points = np.flatnonzero(is_letter)
    is_letter[distinct_points] = [
        unicodedata.category(chr(point))[0] in "LM" for point in distinct_points
    ]
    in_word = is_letter[code_points]
    positions = np.flatnonzero(in_word[:-1] | in_word[1:])
    padded = np.concatenate(
        [(code_points * in_word)[positions], np.zeros(_MAX_SUBWORD_LENGTH, np.uint32)]
    )
    bucket_ids = np.empty((_MAX_SUBWORD_LENGTH, len(positions)), np.uint32)
    hashes = np.zeros(len(positions), np.uint32)
    in_same_word = np.ones(len(positions), bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        last_chars = padded[offset : offset + len(positions)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars + 1) * _HASH_MULTIPLIER
        buckets = np.maximum(hashes >> (33 - n_buckets.bit_length()), 1)
        np.multiply(
            buckets, in_same_word if offset else last_chars > 0, out=bucket_ids[offset]
        )
        if offset:
            in_same_word &= last_chars > 0
    return bucket_ids, np.searchsorted(
        positions, lengths_to_offsets([len(text) for text in lowered])
    )


def _generate_noise_texts(count: int, config: TrainingConfig) -> list[str]:
    """Generate texts whose words have random letters and random lengths."""
    rng = random.Random(config.seed)
    alphabets = islice(cycle(config.noise_alphabets), count)

    def generate_word(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, 12)))

    return [
        " ".join(generate_word(alphabet) for _ in range(_NOISE_WORDS))
        for alphabet in alphabets
    ]


def _sum_subword_logits(
    texts: list[str], logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's summed subword ``logits`` and subword count. Long texts are chunked."""
    chunk_starts = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(0, len(text), CHUNK_BYTES)
    ]
    chunks = [texts[row][start : start + CHUNK_BYTES] for row, start in chunk_starts]
    text_indices = np.array([row for row, _ in chunk_starts], int)
    sums = np.zeros((len(logits), len(texts)))
    counts = np.zeros(len(texts), int)
    for batch_slice in chunk_slices(np.array([len(chunk) for chunk in chunks], int)):
        bucket_ids, offsets = hash_subwords(chunks[batch_slice], logits.shape[1])
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        rows = text_indices[batch_slice][non_empty]
        for buckets in bucket_ids.astype(np.intp):
            np.add.at(counts, rows, np.add.reduceat(buckets > 0, starts, dtype=int))
            for class_sums, class_logits in zip(sums, logits):
                np.add.at(
                    class_sums,
                    rows,
                    np.add.reduceat(class_logits.take(buckets), starts),
                )
    return sums.T, counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_training_texts(
    docs: DataFrame, config: TrainingConfig, text_column: str, label_column: str
) -> tuple[tuple[str, ...], np.ndarray, DataFrame]:
    """Sample distinct texts, stratified by language.

    Return the languages, each sampled row's language index, and a DataFrame of ``row`` and ``text``.
    """

    def contains_letter(texts: pa.Array) -> pa.Array:
        return pa.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], pa.bool_()
        )

    label_col = column(label_column).cast("string").alias("label")
    labelled_df = docs.select(
        label_col, text_or_empty(text_column).alias("text")
    ).filter("label IS NOT NULL")
    labelled_df = labelled_df.withColumn(
        "draw", deterministic_uniform(F.lit(config.seed), "text")
    )
    # Duplicates share one draw value. Counting them would undersample a language or drop it.
    distinct_counts_df = labelled_df.groupBy("label").agg(
        F.approx_count_distinct("draw")
    )
    counts = dict(collect_small(distinct_counts_df, MAX_LANGUAGES))
    quota = max(1, config.sample_rows // max(1, len(counts)))
    fractions = constant(
        {name: quota / n for name, n in counts.items()}, "map<string, double>"
    )
    texts_df = stored(
        labelled_df.filter(F.col("draw") < fractions[F.col("label")]).distinct(),
        "sample",
    )
    has_letter_col = chunked_text_udf(contains_letter, "boolean")("text")
    candidates = sorted(texts_df.select("label", "draw", has_letter_col).collect())
    strata = (
        islice(rows, quota) for _, rows in groupby(candidates, lambda row: row.label)
    )
    keys = [
        (name, draw)
        for stratum in strata
        for name, draw, has_letter in stratum
        if has_letter
    ]
    languages = tuple(dict.fromkeys(name for name, _ in keys))
    labels = np.array([languages.index(name) for name, _ in keys], int)
    indexed_keys = ((row, *key) for row, key in enumerate(keys))
    keys_df = create_local_dataframe(
        docs.sparkSession, indexed_keys, "row long, label string, draw double"
    )
    return (
        languages,
        labels,
        texts_df.join(F.broadcast(keys_df), ["label", "draw"]).select("row", "text"),
    )


def _sample_subwords(
    sample_df: DataFrame, batches: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Sample subwords from the full text of each row id in ``batches``."""

    def sample_chunk(texts: pa.Array, row_ids: pa.Array, counts: pa.Array) -> pa.Array:
        bucket_ids, offsets = hash_subwords(texts.to_pylist(), 1 << config.bucket_bits)
        samples = []
        for (start, stop), row_id, n in zip(
            pairwise(offsets), row_ids.to_pylist(), counts.to_pylist()
        ):
            subwords = bucket_ids[:, start:stop]
            rng = np.random.default_rng([config.seed, row_id])
            subwords = subwords[subwords > 0].astype(np.int32)
            samples.append(rng.choice(subwords, n * config.batch_subwords))
        return pa.array(samples, pa.list_(pa.int32()))

    row_counts = Counter(batches.ravel().tolist()).items()
    counts_df = create_local_dataframe(
        sample_df.sparkSession, row_counts, "row long, visits long"
    )
    subwords = chunked_text_udf(sample_chunk, "array<int>")(
        "text", "row", "visits"
    ).alias("subwords")
    train_df = sample_df.join(F.broadcast(counts_df), "row")
    subwords_by_row = train_df.select("row", subwords).toArrow().sort_by("row")
    samples = np.empty((batches.size, config.batch_subwords), np.int32)
    positions = np.argsort(batches.ravel(), kind="stable")
    samples[positions] = (
        pc.list_flatten(subwords_by_row["subwords"]).to_numpy().reshape(samples.shape)
    )
    return samples.reshape(*batches.shape, config.batch_subwords)


def _run_sgd(
    model: LanguageModel,
    subwords: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Minimize cross-entropy in place, using SGD with linear learning rate decay.

    Each step uses only a few subwords per text, which also trains the model for short texts.
    """
    flat_embeddings = model.embeddings.reshape(-1)
    dim = config.dimensions
    for step, (batch, targets) in enumerate(zip(subwords, labels)):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        hidden = model.embeddings[batch].mean(axis=1)
        errors = _softmax(hidden @ model.weights)
        errors[np.arange(len(targets)), targets] -= 1
        update = errors @ model.weights.T * (-learning_rate / config.batch_subwords)
        model.weights[:] -= learning_rate * hidden.T @ errors / len(targets)
        indices = batch[:, :, None].astype(int) * dim + np.arange(dim)
        np.add.at(
            flat_embeddings,
            indices.ravel(),
            np.repeat(update, config.batch_subwords, axis=0).ravel(),
        )


def _calibrate(
    model: LanguageModel,
    sample_df: DataFrame,
    holdout_ids: np.ndarray,
    labels: np.ndarray,
) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss on the holdout rows of ``sample_df``.

    Each text is scored in full, as in prediction. Its prefixes of 2, 4, 8, ... characters are
    scored too, since the sample may contain no short texts.
    """
    if not len(holdout_ids):
        return model
    logits = model.weights.T @ model.embeddings.T

    def score_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].to_pylist()
            prefix_counts = [max(len(text) - 1, 1).bit_length() for text in texts]
            prefixes = [
                text[: 2 << k]
                for text, n in zip(texts, prefix_counts)
                for k in range(n)
            ]
            logit_sums, subword_counts = _sum_subword_logits(prefixes, logits)
            row_ids = np.repeat(chunk["row"].to_numpy(), prefix_counts)
            yield pa.record_batch(
                {"row": row_ids, "subwords": subword_counts, "sums": list(logit_sums)}
            )

    holdout_df = create_local_dataframe(
        sample_df.sparkSession, zip(holdout_ids.tolist()), "row long"
    )
    parts = (
        sample_df.join(F.broadcast(holdout_df), "row")
        .mapInArrow(score_prefixes, "row long, subwords long, sums array<double>")
        .filter("subwords > 0")
        .toArrow()
        .sort_by([("row", "ascending"), ("subwords", "ascending")])
    )
    logit_sums = (
        pc.list_flatten(parts["sums"]).to_numpy().reshape(len(parts), len(logits))
    )
    targets = labels[parts["row"].to_numpy()]
    lengths = parts["subwords"].to_numpy()

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logit_sums, lengths)[
            np.arange(len(targets)), targets
        ]
        return -np.log(probs + 1e-6).mean()

    grid = product(2 ** np.arange(-3, 4.1, 0.25), [0, *(4 << np.arange(8))])
    parts = model.languages, model.embeddings, model.weights
    return min(
        (LanguageModel(*parts, float(s), float(h)) for s, h in grid), key=log_loss
    )
