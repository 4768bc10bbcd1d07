"""Mix sources to target weights by pivotal dependent rounding, using only built-in functions.

A sampling rate of 1.4 gives every document in a source one copy and a 0.4 probability of a second.
Independent draws would miss the target by the accumulated sampling error of all documents. Pivotal
sampling instead pairs two undecided documents and transfers probability mass between them until
one reaches 0 or 1, preserving both inclusion probabilities and their combined expected size. See
J.-C. Deville and Y. Tillé, "Unequal Probability Sampling without Replacement through a
Splitting Method" (1998).

Each small group of documents is reduced to one undecided residual. The residuals are then
regrouped, so a source of any size is processed as a tree reduction over small groups.
"""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.tables import (
    join_sized_lookup,
    column,
    constant,
    number_duplicates,
    pack_columns,
    deterministic_uniform,
    unpack_columns,
)
from panelrisk.operators.frames import stored, union_all
from panelrisk.operators.ordering import with_running_sums

# Size-weighted probability mass is a fixed-point integer, so transfers have no rounding error.
_PROBABILITY_SCALE = 1 << 24

_ROW_KEY = ["key", "copy"]
_ADDED_COLUMNS = ["size", "source_size", "target", "copies"]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    size: Column | str,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    source_column: str = "source",
    id_column: str = "doc_id",
    fan_in: int = 128,
    seed: int = 42,
) -> DataFrame:
    """Add per-row ``size`` and integer ``copies``, and per-source ``source_size`` and ``target``.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``. The budget is
    ``budget_share`` times the total size of all rows, allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its own size, and any excess is redistributed to the others.
    Each source's sampled size matches its target to within half the size of one of its rows.

    Null is treated as a regular source. A source without a positive weight is not sampled. Null
    or negative sizes count as 0, and those rows get no copies. Rows with null or duplicate ids
    are sampled individually. The result depends only on the rows and the arguments. Existing
    columns with the output names are replaced, and all others pass through. Rows are never split,
    regardless of size, and empty input produces empty output.
    """
    if fan_in < 2 or budget_share < 0 or max_epochs < 0:
        raise ValueError(
            "fan_in must be at least 2, and the budget and epochs not negative"
        )
    if isinstance(weights, Mapping):
        entries = [
            {"source": name, "weight": weight} for name, weight in weights.items()
        ]
        weights_array = constant(
            entries, "array<struct<source: string, weight: double>>"
        )
        weights = docs.sparkSession.range(1).select(F.inline(weights_array))
    source_key = _source_join_key(column(source_column))
    rows = pack_columns(
        docs,
        source=source_key,
        key=F.xxhash64(F.lit(seed), source_key, column(id_column)),
        size=F.greatest(column(size).cast("long"), F.lit(0)),
    )
    duplicate_keys = rows.groupBy("key").count().filter("count > 1").select("key")
    rows = number_duplicates(rows, stored(duplicate_keys, "repeated-ids"))
    row_sizes = stored(rows.drop("row"), "sizes")
    sources = _compute_source_targets(row_sizes, weights, budget_share, max_epochs)
    rate = F.least(
        F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(float(max_epochs))
    )
    row_sizes = join_sized_lookup(
        row_sizes, sources.withColumn("rate", rate), ["source"], _ROW_KEY
    )
    max_source_rows = sources.agg(F.max("source_rows")).first()[0] or 0
    rounded_up = _select_rounded_up_rows(row_sizes, max_source_rows, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copy_counts = row_sizes.join(rounded_up, _ROW_KEY, "left").withColumn(
        "copies", F.expr("if(size > 0, floor(rate) + coalesce(extra, 0), 0)")
    )
    copy_counts = copy_counts.select(
        *_ROW_KEY, *_ADDED_COLUMNS, F.lit(1).alias("n_rows")
    )
    mixed = join_sized_lookup(
        rows.select("row", *_ROW_KEY),
        copy_counts,
        _ROW_KEY,
        _ROW_KEY,
        counted_in="n_rows",
    )
    return unpack_columns(mixed, *_ADDED_COLUMNS)


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each row of ``mixed`` the number of times given by its ``copies`` column."""
    rows = pack_columns(mixed, copies=F.col("copies").cast("int"))
    return unpack_columns(
        rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _source_join_key(source: Column) -> Column:
    """Build a non-null string join key, so that null sources also match in joins."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _compute_source_targets(
    row_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute ``source_rows``, ``source_size`` and ``target`` for each ``source``.

    Sources with a low size-to-weight ratio reach their cap first. For each source, assume that
    only those with a lower ratio are capped and compute the target per unit of weight for the
    rest. The maximum of these candidates is the correct value.
    """
    weights_by_source = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_join_key(F.col("source")).alias("source")
    )
    sources = (
        row_sizes.groupBy("source")
        .agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
    )
    sources = stored(sources, "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.filter("weight > 0").withColumn(
        "ratio", F.expr("source_size / weight")
    )
    running_sums = with_running_sums(
        weighted_sources, [], ["ratio DESC", "source"], ["source_size", "weight"]
    )
    capped_size = max_epochs * (
        F.col("source_size_total") - F.col("source_size_through")
    )
    target_per_weight = (
        running_sums.agg(
            F.max((budget - capped_size) / F.col("weight_through"))
        ).first()[0]
        or 0.0
    )
    target = F.least(
        max_epochs * F.col("source_size"),
        target_per_weight * F.coalesce("weight", F.lit(0.0)),
    )
    return sources.withColumn("target", target.cast("double")).drop("weight")


def _select_rounded_up_rows(
    row_sizes: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Return the keys of rows whose fractional copy count is rounded up."""
    capacity = F.col("size") * _PROBABILITY_SCALE
    mass = F.round((F.col("rate") - F.floor("rate")) * capacity).cast("long")
    candidates = row_sizes.select(
        "source", "source_rows", *_ROW_KEY, capacity.alias("room"), mass.alias("mass")
    )
    rounded_up = []
    for level in count(1):
        num_groups = F.ceil(F.col("source_rows") / float(fan_in**level))
        draw = deterministic_uniform(F.lit(-level), *_ROW_KEY)
        # Sort large rows first, so that the many small rows can absorb their residual mass.
        entry = F.struct(-F.col("room"), *_ROW_KEY, "room", "mass", draw.alias("draw"))
        outcomes = (
            candidates.filter("mass > 0")
            .groupBy(
                "source",
                "source_rows",
                F.pmod(F.xxhash64(F.lit(level), *_ROW_KEY), num_groups),
            )
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(
                "source",
                "source_rows",
                _pivotal_sample(F.col("entries")).alias("outcome"),
            )
        )
        outcomes = stored(outcomes, "duels")
        rounded_up.append(outcomes.select(F.inline("outcome.raised")))
        candidates = outcomes.select("source", "source_rows", "outcome.residual.*")
        if fan_in**level >= max_source_rows:
            return union_all(
                [*rounded_up, candidates.filter("2 * mass >= room").select(*_ROW_KEY)]
            )


def _pivotal_sample(entries: Column) -> Column:
    """Run sequential pivotal sampling on one group.

    Return a struct of the rounded-up rows (``raised``) and the undecided row (``residual``).
    """

    def with_mass(row: Column, mass: Column) -> Column:
        return F.struct(
            *(row[n].alias(n) for n in (*_ROW_KEY, "room")), mass.alias("mass")
        )

    def build_state(rounded_up: Column, decided: Column, residual: Column) -> Column:
        row_key = F.struct(*(decided[n].alias(n) for n in _ROW_KEY))
        updated = F.when(
            decided["mass"] > 0, F.concat(rounded_up, F.array(row_key))
        ).otherwise(rounded_up)
        return F.struct(updated.alias("raised"), residual.alias("residual"))

    def apply_pivotal_step(state: Column, candidate: Column) -> Column:
        pivot = state["residual"]
        total_mass = pivot["mass"] + candidate["mass"]
        max_mass = F.least(pivot["room"], total_mass)
        min_mass = F.greatest(total_mass - candidate["room"], F.lit(0))
        pivot_gains_mass = (
            candidate["draw"] * (max_mass - min_mass) < pivot["mass"] - min_mass
        )

        def split_mass(pivot_mass: Column) -> Column:
            new_pivot = with_mass(pivot, pivot_mass)
            new_candidate = with_mass(candidate, total_mass - pivot_mass)
            is_pivot_decided = (pivot_mass == 0) | (pivot_mass == pivot["room"])
            when_pivot_decided = F.when(
                is_pivot_decided, build_state(state["raised"], new_pivot, new_candidate)
            )
            return when_pivot_decided.otherwise(
                build_state(state["raised"], new_candidate, new_pivot)
            )

        return _bind(F.when(pivot_gains_mass, max_mass).otherwise(min_mass), split_mass)

    empty_keys = F.array().cast("array<struct<key: long, copy: long>>")
    initial_pivot = with_mass(entries[0], entries[0]["mass"])
    initial_state = F.struct(
        empty_keys.alias("raised"), initial_pivot.alias("residual")
    )
    return F.aggregate(
        F.slice(entries, 2, F.size(entries)), initial_state, apply_pivotal_step
    )


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
