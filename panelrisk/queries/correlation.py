"""Spearman rank correlations among the raw panel's variables and label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk import clinical
from panelrisk.operators import correlation
from panelrisk.operators.correlation import ORDERED_VARIABLES, Pair, all_pairs
from panelrisk.operators.quantiles import value_counts
from panelrisk.schema import LABEL
from panelrisk.sources.tables import read_panel


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman matrix of ordered variables and the label on pairwise-complete rows."""
    return correlation.spearman(
        read_panel(spark, data_dir), all_pairs([*ORDERED_VARIABLES, LABEL])
    )


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman matrix to within 0.02 without sorting every distinct value."""
    pairs = all_pairs([*ORDERED_VARIABLES, LABEL])
    return correlation.approximate_spearman(read_panel(spark, data_dir), pairs)


def redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated variable pairs, ranked by descending absolute correlation."""
    matrix_df = correlation.spearman(
        read_panel(spark, data_dir), all_pairs(ORDERED_VARIABLES)
    )
    return correlation.redundant_pairs(matrix_df)


def selected_pairs(
    spark: SparkSession, data_dir: str, pairs: Sequence[Pair] = clinical.RELATED_PAIRS
) -> DataFrame:
    """Compute Spearman correlations for the given pairs, reading only the required columns."""
    return correlation.spearman(read_panel(spark, data_dir), pairs)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 variables most strongly correlated with the sepsis label."""
    counts_df = value_counts(read_panel(spark, data_dir), ORDERED_VARIABLES, [LABEL])
    return correlation.top_correlations(correlation.label_correlations(counts_df))
