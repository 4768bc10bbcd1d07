"""Settings and helpers shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.language import LanguageModel, train_language_model
from panelrisk.llm.tables import text_or_empty
from panelrisk.operators.ordering import with_position

SHARDS = 24

# Weights are assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)

# Per-record storage overhead on top of the text.
_RECORD_OVERHEAD_BYTES = 8


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    """Flag the quarter of documents held out to evaluate language identification."""
    return _is_in_fold(2, 4)


def is_toxicity_holdout() -> Column:
    """Flag the third of documents held out to evaluate toxicity scores."""
    return _is_in_fold(1, 3)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the ``lang`` labels of non-holdout documents."""
    return train_language_model(docs.filter(~is_language_holdout()))


def word_count() -> Column:
    """Count words separated by ASCII whitespace. Used as the document size when mixing sources."""
    return F.regexp_count(text_or_empty("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def record_bytes() -> Column:
    """Return a document's size in a shard: its text bytes plus the record overhead."""
    return F.octet_length(text_or_empty("text")).cast("long") + _RECORD_OVERHEAD_BYTES


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code-point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    weight_index = ((F.col("position") - 1) % len(WEIGHT_CYCLE)).cast("int")
    ordered = with_position(sources, [], ["unnamed", "source"])
    return ordered.select(
        "source", F.lit(list(WEIGHT_CYCLE))[weight_index].alias("weight")
    )
