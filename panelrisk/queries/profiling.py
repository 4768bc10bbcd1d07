"""Queries that profile missing values, distributions and outliers in the raw panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk import clinical
from panelrisk.functions.sql import look_up
from panelrisk.operators import (
    cohort,
    comparisons,
    distributions,
    missingness,
    outliers,
)
from panelrisk.operators.frames import checkpoint
from panelrisk.operators.quantiles import distribution, value_counts
from panelrisk.plans.explore import explore_panel
from panelrisk.schema import LABEL, VARIABLES
from panelrisk.session import scratch_folder
from panelrisk.sources.catalogue import read_catalogue
from panelrisk.sources.tables import read_panel


def _value_distribution(panel: DataFrame, variables: Sequence[str]) -> DataFrame:
    return distribution(value_counts(panel, variables))


def _iqr_outliers(panel: DataFrame) -> DataFrame:
    variables = list(clinical.PLAUSIBLE_RANGES)
    return outliers.iqr_outliers(_value_distribution(panel, variables), variables)


def exploratory_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all profiling reports for a panel and return a per-variable summary."""
    families = read_catalogue(spark, data_dir).families
    output_dir = output or scratch_folder(spark, "exploration")
    return explore_panel(read_panel(spark, data_dir), families, output_dir)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank variables by descending missing rate and recommend how to handle each."""
    counts = missingness.missing_counts(read_panel(spark, data_dir), VARIABLES)
    return missingness.missing_profile(counts)


def missing_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean missing percentage for vital signs, lab values and demographics."""
    families = read_catalogue(spark, data_dir).families
    counts = missingness.missing_counts(read_panel(spark, data_dir), list(families))
    return missingness.missing_by_family(counts, families)


def missing_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variable's missing rate between the two hospitals."""
    counts = missingness.missing_counts(
        read_panel(spark, data_dir), VARIABLES, ["hospital"]
    )
    return missingness.missing_by_hospital(counts, VARIABLES)


def missing_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variable's missing rate between septic and non-septic patients."""
    counts = missingness.missing_counts_by_outcome(
        read_panel(spark, data_dir), VARIABLES
    )
    return missingness.missing_by_outcome(counts, VARIABLES)


def missing_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-row missing rates for each time interval of an ICU stay."""
    return missingness.missing_over_time(read_panel(spark, data_dir), VARIABLES)


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's family, count, moments and exact percentiles."""
    families = read_catalogue(spark, data_dir).families
    stats_df = distributions.describe(
        _value_distribution(read_panel(spark, data_dir), VARIABLES), VARIABLES
    )
    family_expr = f"{look_up('variable_name', families)} AS family_name"
    return stats_df.selectExpr("variable_name", family_expr, "* EXCEPT (variable_name)")


def approx_variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's percentiles and distinct count in one pass using sketches."""
    return distributions.approximate_profile(read_panel(spark, data_dir), VARIABLES)


def variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variability statistics and flag near-constant variables."""
    return distributions.variability(
        _value_distribution(read_panel(spark, data_dir), VARIABLES), VARIABLES
    )


def variable_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the key variables by descending absolute skewness."""
    return distributions.skewness(read_panel(spark, data_dir), clinical.KEY_VARIABLES)


def variable_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each key variable."""
    counts = value_counts(read_panel(spark, data_dir), clinical.KEY_VARIABLES)
    return distributions.variable_histograms(checkpoint(counts))


def median_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank key variables by the difference in medians between hospitals, outcomes and labels."""
    panel = comparisons.with_outcome(read_panel(spark, data_dir))
    counts = value_counts(panel, clinical.KEY_VARIABLES, comparisons.GROUPINGS)
    return comparisons.median_gaps(counts)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts by label, hospital and outcome."""
    panel = read_panel(spark, data_dir)
    counts = value_counts(panel, clinical.COHORT_VARIABLES, ["hospital", LABEL])
    return comparisons.box_stats(counts, cohort.summarize_stays(panel))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside the 1.5 * IQR fences for each main variable."""
    return _iqr_outliers(read_panel(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside the physiologically plausible range for each main variable."""
    return outliers.range_violations(read_panel(spark, data_dir))


def outlier_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to review, scale or keep each main variable's outliers."""
    panel = read_panel(spark, data_dir)
    return outliers.outlier_advice(
        _iqr_outliers(panel), outliers.range_violations(panel)
    )
