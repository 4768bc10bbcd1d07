"""Cohort queries: patient counts, length of stay and sepsis onset."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import cohort
from panelrisk.sources.tables import read_panel


def _read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.summarize_stays(read_panel(spark, data_dir))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, patients and positive rows per hospital and overall."""
    return cohort.panel_summary(read_panel(spark, data_dir))


def patient_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per patient: hospital, record length, labels and onset."""
    return cohort.patient_rollup(read_panel(spark, data_dir))


def patient_timeline(
    spark: SparkSession, data_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return one patient's full record, defaulting to the first septic patient."""
    return cohort.patient_timeline(read_panel(spark, data_dir), patient_id)


def stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and central tendency of record length and ICU hours."""
    panel = read_panel(spark, data_dir)
    return cohort.stay_length_stats(panel, cohort.summarize_stays(panel))


def stay_length_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients whose record length is below the 1st or above the 99th percentile."""
    return cohort.stay_length_tails(_read_stays(spark, data_dir))


def stay_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay between septic and non-septic patients."""
    return cohort.stay_by_outcome(_read_stays(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance at the row and patient level."""
    return cohort.class_balance(_read_stays(spark, data_dir))


def hospital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospitals by size, prevalence and length of stay."""
    return cohort.hospital_summary(read_panel(spark, data_dir))


def label_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients whose label is never, always or only sometimes positive."""
    return cohort.label_trajectories(_read_stays(spark, data_dir))


def onset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time to sepsis onset within a stay."""
    return cohort.onset_summary(_read_stays(spark, data_dir))


def stay_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of record length, ICU length of stay and onset time."""
    return cohort.stay_histograms(_read_stays(spark, data_dir))
