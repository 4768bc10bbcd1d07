"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, and each window is represented by its
shingles and their offsets. A document span of the same length *contains* the window if it has a
given fraction of those shingles at the same offsets; a fraction of 1 requires an exact match.

1. Count the frequency of each benchmark shingle across the corpus.
2. A span missing at most ``k`` of a window's shingles must have one of its ``k + 1`` rarest. Join
   only on that prefix, so phrases that are common in the corpus generate no candidates.
3. Apply length and position filters to drop candidates that fall outside the document.
4. Verify the remaining candidates on the actual words, so hash collisions cause no false matches.

Both corpus scans apply a size-bounded Bloom filter. Tasks emit only the shingles that may belong to
the benchmark, and full document texts are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.arrays import (
    to_list_array,
    chunked_text_udf,
    to_struct_array,
    iter_text_chunks,
)
from panelrisk.llm.tables import (
    join_sized_lookup,
    column,
    fingerprint,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from panelrisk.llm.words import TokenizedTexts
from panelrisk.operators.frames import stored
from panelrisk.session import max_broadcast_bytes

# Bit offsets into a shingle hash that select the bits within a Bloom filter cell, and the cell.
_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24
_MIN_CELLS = 1 << 16

_PROBES_SCHEMA = """n_words long, probes array<struct<
    shingle: long, position: long, context_start: long, context: array<string>>>"""


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for matching benchmark text and flagging a document as contaminated.

    An item with fewer than ``window_words`` words is a single window. ``containment`` is the
    fraction of a window's shingles that a span must match. A document is contaminated if matching
    spans cover at least one word and at least ``contaminated_pct`` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    contaminated_pct: float = 5

    def __post_init__(self):
        if not (0 < self.containment <= 1 <= self.shingle_words <= self.window_words):
            raise ValueError(f"Not a usable rule: {self}")


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the overlap with ``benchmark`` (``item_id``, ``text``) for each row of ``docs``.

    The output columns are the id, ``n_words``, ``n_hit`` (words covered by any window occurrence),
    ``item_ids`` (sorted), ``spans`` (ranges of matched words, ``start`` inclusive and ``end``
    exclusive) and ``contaminated``.

    Null and empty texts have no words in either input. Results depend only on the text, so null
    and duplicate document ids pass through. Duplicate item ids are listed once; an item with a null
    id still matches but is not listed. An empty benchmark matches nothing, and an empty ``docs``
    returns no rows. Texts are never truncated. Other columns are ignored.
    """
    windows = _build_benchmark_windows(benchmark, rule)
    doc_probes, occurrences = _search_corpus(
        docs, windows, rule, id_column, text_column
    )
    occurrences = stored(occurrences, "occurrences")
    overlaps = _summarize_occurrences(occurrences, rule).join(
        _collect_item_ids(occurrences, windows), "fingerprint"
    )
    doc_lengths = doc_probes.select("id", "fingerprint", "n_words")
    return join_sized_lookup(
        doc_lengths, overlaps, ["fingerprint"], ["id"], "left"
    ).select(
        F.col("id").alias(id_column),
        "n_words",
        F.expr("coalesce(n_hit, 0L) AS n_hit"),
        F.expr("coalesce(item_ids, array()) AS item_ids"),
        F.expr("coalesce(spans, array()) AS spans"),
        F.expr("coalesce(contaminated, false) AS contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_benchmark_overlaps`, unchanged."""
    _, occurrences = _search_corpus(
        docs, _build_benchmark_windows(benchmark, rule), rule, id_column, text_column
    )
    overlaps = _summarize_occurrences(occurrences, rule)
    packed_docs = pack_columns(
        docs, id=column(id_column), fingerprint=fingerprint(text_or_empty(text_column))
    )
    contaminated = overlaps.filter("contaminated").select("fingerprint", "contaminated")
    flagged_docs = join_sized_lookup(
        packed_docs, contaminated, ["fingerprint"], ["id"], "left"
    )
    return unpack_columns(flagged_docs.filter("contaminated IS NULL"))


@dataclass(frozen=True)
class _BloomFilter:
    """Blocked Bloom filter for shingles of the given ``widths``; each sets a few bits in one cell."""

    widths: list[int]
    cells: Broadcast

    def _passing(self, shingles: np.ndarray) -> np.ndarray:
        cells = self.cells.value[
            (shingles >> _CELL_SHIFT) & (len(self.cells.value) - 1)
        ]
        match_indices = np.flatnonzero(cells)
        for shift in _BIT_SHIFTS:
            bit = (shingles[match_indices] >> shift) & 63
            match_indices = match_indices[(cells[match_indices] >> bit) & 1 == 1]
        return match_indices

    def sift(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingles that pass, with their text indices and positions, ordered by text."""
        matches = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            hashes, offsets = words.shingles(width)
            shingles = hashes.view(np.int64)
            match_indices = self._passing(shingles)
            text_indices = np.searchsorted(offsets, match_indices, "right") - 1
            matches.append(
                np.stack(
                    [
                        shingles[match_indices],
                        text_indices,
                        match_indices - offsets[text_indices],
                    ]
                )
            )
        matches = np.concatenate(matches, axis=1)
        return tuple(matches[:, np.argsort(matches[1], kind="stable")])


def _build_bloom_filter(shingles: DataFrame, widths: list[int]) -> _BloomFilter:
    """Build a Bloom filter on ``shingle`` with a false positive rate of about 1 in 20,000.

    The filter grows with the input up to the broadcast limit. Beyond that the false positive rate
    rises, which increases runtime but does not affect results.
    """
    spark = shingles.sparkSession
    target_cells = max(
        min(4 * shingles.count(), max_broadcast_bytes(spark) // 8), _MIN_CELLS
    )
    cells = np.zeros(1 << (target_cells.bit_length() - 1), np.int64)
    cell_index = F.expr(f"shiftright(shingle, {_CELL_SHIFT}) & {len(cells) - 1}").alias(
        "cell"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    cell_masks = (
        shingles.groupBy(cell_index).agg(F.expr(f"bit_or({bitmask}) AS bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return _BloomFilter(widths, spark.sparkContext.broadcast(cells))


def _search_corpus(
    docs: DataFrame,
    windows: DataFrame,
    rule: OverlapRule,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return every document with its probes, and the spans that contain a benchmark window."""
    corpus = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    windows = stored(windows.drop("item_id").distinct(), "distinct-windows")
    widths = windows.selectExpr(f"least(size(words), {rule.shingle_words})").distinct()
    widths = [width for (width,) in widths.collect()]
    window_shingles = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    frequencies = _count_shingle_frequencies(
        corpus, _build_bloom_filter(window_shingles, widths)
    )
    prefixes = _select_prefix_shingles(
        windows, window_shingles.join(frequencies, "shingle", "left"), rule
    )
    doc_probes = _probe_corpus(corpus, _build_bloom_filter(prefixes, widths), rule)
    return doc_probes, _find_window_occurrences(doc_probes, prefixes, rule)


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per ``item_id`` and ``window``, with its ``words`` and ``shingles``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        shingles, offsets = words.shingles(rule.shingle_words)
        word_strings = pa.array(words.spelled(0, len(words.starts)), pa.string())
        shingles = to_list_array(shingles.view(np.int64), offsets)
        return to_struct_array(
            words=to_list_array(word_strings, words.bounds), shingles=shingles
        )

    tokenized = chunked_text_udf(tokenize, "words array<string>, shingles array<long>")(
        text_or_empty("text")
    )
    window_size = rule.window_words
    windows = (
        benchmark.select("item_id", tokenized.alias("item"))
        .select("item_id", "item.*")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS start",
        )
        .selectExpr(
            "item_id",
            f"slice(words, start, {window_size}) AS words",
            f"slice(shingles, start, {window_size - rule.shingle_words + 1}) AS shingles",
        )
        .filter("size(words) > 0")
    )
    return stored(
        windows.withColumn("window", fingerprint(F.array_join("words", " "))), "windows"
    )


def _count_shingle_frequencies(
    corpus: DataFrame, bloom_filter: _BloomFilter
) -> DataFrame:
    """Count the corpus occurrences of each ``shingle`` that passes the Bloom filter."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, _, _ = bloom_filter.sift(TokenizedTexts(chunk["text"]))
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "n"]
            )

    counts = corpus.select("text").mapInArrow(count_shingles, "shingle long, n long")
    return stored(
        counts.groupBy("shingle").agg(F.sum("n").alias("frequency")), "frequencies"
    )


def _select_prefix_shingles(
    windows: DataFrame, window_shingles: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Select each window's ``k + 1`` rarest shingles, where a matching span may miss up to ``k``."""
    shingle_struct = F.expr(
        "struct(coalesce(frequency, 0) AS frequency, shingle, offset)"
    )
    ranked = window_shingles.groupBy("window").agg(
        F.sort_array(F.collect_list(shingle_struct)).alias("tokens")
    )
    min_matches = F.expr(
        f"greatest(int(ceil(size(tokens) * {rule.containment}D - 1e-9)), 1)"
    )
    prefixes = windows.join(ranked, "window").withColumn("needed", min_matches)
    prefix_expr = "inline(slice(tokens, 1, size(tokens) - needed + 1))"
    prefixes = prefixes.selectExpr("window", "words", "needed", prefix_expr)
    return stored(prefixes.filter("frequency > 0").drop("frequency"), "prefixes")


def _probe_corpus(
    corpus: DataFrame, bloom_filter: _BloomFilter, rule: OverlapRule
) -> DataFrame:
    """Return each document's word count and Bloom filter hits, with a window of context per side."""

    def extract_probes(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        shingles, text_indices, positions = bloom_filter.sift(words)
        starts = np.maximum(positions - rule.window_words + 1, 0)
        stops = np.minimum(positions + rule.window_words, words.counts[text_indices])
        contexts = map(
            words.spelled,
            words.bounds[text_indices] + starts,
            words.bounds[text_indices] + stops,
        )
        probes = to_struct_array(
            shingle=shingles,
            position=positions,
            context_start=starts,
            context=pa.array(contexts, pa.list_(pa.string()), size=len(text_indices)),
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return to_struct_array(
            n_words=words.counts, probes=to_list_array(probes, offsets)
        )

    text = F.col("text")
    doc_probes = corpus.select(
        "id",
        fingerprint(text).alias("fingerprint"),
        chunked_text_udf(extract_probes, _PROBES_SCHEMA)(text).alias("found"),
    )
    return stored(doc_probes.select("id", "fingerprint", "found.*"), "probes")


def _find_window_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the word spans (``start``, ``length``) that contain a benchmark ``window``."""
    probes = doc_probes.selectExpr("fingerprint", "n_words", "inline(probes)")
    width = f"least(size(words), {rule.shingle_words})"
    match_count = f"""size(filter(sequence(1, size(words) - {width} + 1),
        at -> slice(context, start - context_start + at, {width}) = slice(words, at, {width})))"""
    in_bounds = "n_words >= size(words) AND start BETWEEN 0 AND n_words - size(words)"
    return (
        join_sized_lookup(probes, prefixes, ["shingle"], ["fingerprint", "position"])
        .withColumn("start", F.expr("position - offset"))
        .filter(f"CASE WHEN {in_bounds} THEN {match_count} ELSE 0 END >= needed")
        .selectExpr(
            "fingerprint", "n_words", "window", "start", "size(words) AS length"
        )
    )


def _collect_item_ids(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect each text's ``item_ids``. These are joined last because many items may share a window."""
    matches = occurrences.select("fingerprint", "window").distinct()
    window_items = windows.select("window", "item_id").distinct()
    window_items = join_sized_lookup(
        window_items, matches.select("window").distinct(), ["window"], ["item_id"]
    )
    matched_items = join_sized_lookup(
        matches, window_items, ["window"], ["fingerprint"]
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return matched_items.groupBy("fingerprint").agg(item_ids)


def _summarize_occurrences(occurrences: DataFrame, rule: OverlapRule) -> DataFrame:
    """Merge each text's occurrences into spans. The collected set is bounded by the text's length."""
    covered_positions = (
        "flatten(transform(stretches, s -> sequence(s.start, s.start + s.length - 1)))"
    )
    span_starts = "filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1)"
    to_span = "(first, last) -> named_struct('start', first, 'end', last + 1)"
    return (
        occurrences.groupBy("fingerprint", "n_words")
        .agg(F.expr("collect_set(struct(start, length)) AS stretches"))
        .withColumn("hit", F.expr(f"sort_array(array_distinct({covered_positions}))"))
        .selectExpr(
            "fingerprint",
            "bigint(size(hit)) AS n_hit",
            f"zip_with({span_starts}, {span_ends}, {to_span}) AS spans",
            f"100L * size(hit) >= {rule.contaminated_pct} * n_words AS contaminated",
        )
    )
