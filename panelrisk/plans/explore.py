"""Batch job that profiles a new panel in a single run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelrisk import clinical
from panelrisk.functions.sql import is_in, look_up
from panelrisk.operators import (
    cohort,
    comparisons,
    correlation,
    distributions,
    missingness,
    outliers,
)
from panelrisk.operators.frames import aggregate, checkpoint, keep, union_all
from panelrisk.operators.quantiles import distribution, value_counts
from panelrisk.schema import KEYS, LABEL, require_columns
from panelrisk.session import run_in_parallel
from panelrisk.sources.tables import write_reports

_SUMMARY_COLUMNS = (
    "n_values",
    "missing_pct",
    "hospital_gap",
    "mean",
    "median",
    "outlier_pct",
    "label_rho",
)


def explore_panel(
    panel: DataFrame, families: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write the cohort, missingness, distribution, outlier and correlation reports as CSV.

    ``families`` maps each variable to its family. Returns a summary with one row per variable. Most
    reports are derived from three small tables: value counts, missing counts and stays.
    """
    spark = panel.sparkSession
    variables = list(families)
    require_columns(panel, (*KEYS, *variables, LABEL), "The panel")
    numeric_variables = [name for name in variables if name not in clinical.CATEGORICAL]

    def checkpoint_in_parallel(*builders) -> list[DataFrame]:
        return run_in_parallel(spark, lambda build: checkpoint(build()), builders)

    hourly_df = comparisons.with_outcome(panel)
    spearman_df, counts_df, missing_counts_df, stays_df, violations_df = (
        checkpoint_in_parallel(
            lambda: correlation.spearman(
                panel, correlation.all_pairs([*numeric_variables, LABEL])
            ),
            lambda: value_counts(hourly_df, variables, comparisons.GROUPINGS),
            lambda: missingness.missing_counts(
                hourly_df, variables, ["hospital", "septic"]
            ),
            lambda: cohort.summarize_stays(panel),
            lambda: outliers.range_violations(panel),
        )
    )
    distribution_df = checkpoint(distribution(counts_df))
    missing_profile_df, missing_by_hospital_df, stats_df, outliers_df, label_corr_df = (
        checkpoint_in_parallel(
            lambda: missingness.missing_profile(missing_counts_df),
            lambda: missingness.missing_by_hospital(missing_counts_df, variables),
            lambda: distributions.describe(distribution_df, variables),
            lambda: outliers.iqr_outliers(distribution_df, variables),
            lambda: correlation.label_correlations(counts_df),
        )
    )
    range_checked_outliers_df = outliers_df.filter(
        is_in("variable_name", clinical.PLAUSIBLE_RANGES)
    )
    key_distribution_df = distribution_df.filter(
        is_in("variable_name", clinical.KEY_VARIABLES)
    )
    reports = {
        "box_stats": lambda: comparisons.box_stats(counts_df, stays_df),
        "median_gaps": lambda: comparisons.median_gaps(counts_df),
        "panel_summary": lambda: cohort.panel_summary(panel),
        "hospital_summary": lambda: cohort.hospital_summary(panel),
        "stay_length_stats": lambda: cohort.stay_length_stats(panel, stays_df),
        "stay_length_tails": lambda: cohort.stay_length_tails(stays_df),
        "stay_by_outcome": lambda: cohort.stay_by_outcome(stays_df),
        "stay_histograms": lambda: cohort.stay_histograms(stays_df),
        "class_balance": lambda: cohort.class_balance(stays_df),
        "label_trajectories": lambda: cohort.label_trajectories(stays_df),
        "onset_summary": lambda: cohort.onset_summary(stays_df),
        "missing_profile": lambda: missing_profile_df,
        "missing_by_family": lambda: missingness.missing_by_family(
            missing_counts_df, families
        ),
        "missing_by_hospital": lambda: missing_by_hospital_df,
        "missing_by_outcome": lambda: missingness.missing_by_outcome(
            missing_counts_df, variables
        ),
        "missing_over_time": lambda: missingness.missing_over_time(panel, variables),
        "describe_variables": lambda: stats_df,
        "variability": lambda: distributions.variability(distribution_df, variables),
        "variable_skewness": lambda: distributions.skewness(
            panel, clinical.KEY_VARIABLES
        ),
        "variable_histograms": lambda: distributions.variable_histograms(
            key_distribution_df
        ),
        "iqr_outliers": lambda: outliers_df,
        "range_violations": lambda: violations_df,
        "outlier_advice": lambda: outliers.outlier_advice(
            range_checked_outliers_df, violations_df
        ),
        "spearman_matrix": lambda: spearman_df,
        "redundant_pairs": lambda: correlation.redundant_pairs(spearman_df),
        "label_correlation": lambda: correlation.top_correlations(label_corr_df),
    }
    write_reports(spark, reports, output_dir)

    metrics_df = union_all(
        [
            stats_df.selectExpr("variable_name", "n_values", "mean", "p50 AS median"),
            keep(missing_profile_df, "variable_name", "missing_pct"),
            missing_by_hospital_df.selectExpr("variable_name", "gap AS hospital_gap"),
            keep(outliers_df, "variable_name", "outlier_pct"),
            label_corr_df.selectExpr("variable_name", "rho AS label_rho"),
        ]
    )
    family_expr = f"{look_up('variable_name', families)} AS family_name"
    return aggregate(
        metrics_df,
        ["variable_name"],
        family_expr,
        *(f"max({c}) AS {c}" for c in _SUMMARY_COLUMNS),
    )
