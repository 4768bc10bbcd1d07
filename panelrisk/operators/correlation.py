"""Spearman correlation between sparse variables, using pairwise-complete observations."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from panelrisk import clinical
from panelrisk.functions.sql import literal_array, rank_by
from panelrisk.operators.frames import (
    aggregate,
    checkpoint,
    collect_small,
    create_local_dataframe,
)
from panelrisk.operators.ordering import with_running_sums
from panelrisk.operators.pairwise_ranks import centred_rank, rank_sums
from panelrisk.operators.quantiles import aggregate_values
from panelrisk.schema import VARIABLES

Pair = tuple[str, str]

ORDERED_VARIABLES = tuple(
    name for name in VARIABLES if name not in clinical.CATEGORICAL
)

# A pair is considered redundant at or above this absolute correlation.
REDUNDANT_RHO = 0.7


def all_pairs(variables: Sequence[str]) -> list[Pair]:
    """Return all unordered pairs of distinct columns, in column order."""
    return list(combinations(variables, 2))


def spearman(panel: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute exact Spearman correlations as ``variable_a, variable_b, n_pairs, rho``.

    Pairs with an unknown column are skipped. ``rho`` is null if fewer than two rows have both
    values, or if either variable is constant on those rows.
    """
    return _correlate(panel, pairs).drop("error_bound")


def approximate_spearman(
    panel: DataFrame,
    pairs: Sequence[Pair],
    tolerance: float = 0.02,
    min_rows: int = 1000,
    bins: int = 512,
) -> DataFrame:
    """Approximate :func:`spearman` on quantile bins, keeping the rank table small for any input.

    Each pair has a guaranteed bound on its binning error. Pairs with at least ``min_rows`` rows
    whose bound exceeds ``tolerance`` are recomputed exactly.
    """
    levels = literal_array(step / bins for step in range(bins + 1))
    edges_expr = f"array_distinct(percentile_approx(value, {levels}, {2 * bins}))"
    bin_edges = dict(
        collect_small(
            aggregate_values(panel, _pair_columns(panel, pairs), [], edges_expr)
        )
    )
    estimates = checkpoint(_correlate(panel, pairs, bin_edges))
    needs_exact = f"n_pairs >= {min_rows} AND error_bound > {tolerance}"
    fallback_pairs = [
        (row.variable_a, row.variable_b)
        for row in collect_small(estimates.filter(needs_exact))
    ]
    result = estimates.filter(f"NOT ({needs_exact})").drop("error_bound")
    if fallback_pairs:
        result = result.unionByName(spearman(panel, fallback_pairs))
    return result.withColumnRenamed("rho", "approx_rho")


def redundant_pairs(
    correlations: DataFrame, min_rho: float = REDUNDANT_RHO
) -> DataFrame:
    """Filter and rank strongly correlated pairs, excluding pairs that contain the label."""
    redundant = correlations.filter(
        f"round(abs(rho), 9) >= {min_rho} AND 'sepsis_label' NOT IN (variable_a, variable_b)"
    )
    rank = rank_by("abs(rho)", 9, "variable_a, variable_b")
    return redundant.selectExpr("*", f"{rank} AS pair_rank")


def label_correlations(counts: DataFrame) -> DataFrame:
    """Correlate each variable with the label, returning ``variable_name, n_pairs, rho``.

    Ranking a binary label only rescales it, so value counts by ``sepsis_label`` are sufficient.
    """
    label_counts = aggregate(
        counts,
        ["variable_name", "value"],
        "sum(n) AS n",
        "sum(IF(sepsis_label = 1, n, 0)) AS positives",
    )
    ranked = with_running_sums(label_counts, ["variable_name"], ["value"], ["n"])
    rank = centred_rank("n")
    label_sum_squares = "double(sum(positives)) * sum(n - positives) / sum(n)"
    denominator = f"sqrt(sum(n * pow({rank}, 2)) * {label_sum_squares})"
    rho = f"try_divide(sum(positives * {rank}), {denominator}) AS rho"
    return aggregate(ranked, ["variable_name"], "sum(n) AS n_pairs", rho)


def top_correlations(correlations: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` variables from :func:`label_correlations` by absolute correlation."""
    rank = f"{rank_by('abs(rho)', 9, 'variable_name')} AS strength_rank"
    ranked = correlations.filter("rho IS NOT NULL").selectExpr("*", rank)
    return ranked.filter(f"strength_rank <= {top_n}")


def _pair_columns(panel: DataFrame, pairs: Sequence[Pair]) -> list[str]:
    requested = {name for pair in pairs for name in pair}
    return [name for name in panel.columns if name in requested]


def _correlate(
    panel: DataFrame,
    pairs: Sequence[Pair],
    bin_edges: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Correlate each pair on raw values, or on binned values if ``bin_edges`` is given.

    Binning rotates each variable's rank vector by an angle that can be bounded from the counts.
    Correlation is the cosine between the two vectors, so it changes by at most the sum of both
    angles, which is returned as ``error_bound``.
    """
    columns = _pair_columns(panel, pairs)
    known_pairs = [pair for pair in pairs if set(pair) <= set(columns)]
    if not known_pairs or any(a == b for a, b in known_pairs):
        raise ValueError(
            "Give at least one pair, each of two different columns of the panel"
        )
    indexed_pairs = [(*pair, *sorted(map(columns.index, pair))) for pair in known_pairs]
    pair_indices = sorted({(low, high) for _, _, low, high in indexed_pairs})
    sums = rank_sums(
        panel,
        columns,
        pair_indices,
        [bin_edges.get(c, []) for c in columns] if bin_edges else None,
    )

    schema = "variable_a string, variable_b string, low int, high int"
    pairs_df = create_local_dataframe(panel.sparkSession, indexed_pairs, schema)
    rho = "try_divide(product, sqrt(low_squares * high_squares))"
    angles = (
        f"atan2(sqrt({side}_hidden), sqrt({side}_squares))" for side in ("low", "high")
    )
    return pairs_df.join(sums, ["low", "high"], "left").selectExpr(
        "variable_a",
        "variable_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        f"IF(abs({rho}) > 1, signum(product), {rho}) AS rho",
        f"coalesce({' + '.join(angles)}, 0D) AS error_bound",
    )
