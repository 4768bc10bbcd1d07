"""Synthetic text and DataFrame helpers shared by the corpus tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_NAMES = """row id key tie size copy copies node root fingerprint position count range
    shard slot score label draw host n_words words weight target rejected rank _salt _ a.b a`b"""

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize the text into words with a regular expression."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def prose(seed: int | str, n_words: int, alphabet: str = "abcdefghiklmnoprstué") -> str:
    """Generate random words. Texts with different seeds have no word sequences in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def chained_hash(seed: int, *values: int | str) -> int:
    """Reproduce Spark's ``xxhash64`` for an int followed by longs and strings."""
    state = xxhash.xxh64_intdigest(seed.to_bytes(4, "little", signed=True), 42)
    for value in values:
        is_text = isinstance(value, str)
        encoded = (
            value.encode() if is_text else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_NAMES``."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_NAMES.split())
    )
