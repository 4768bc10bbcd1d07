"""Validation and ingestion of raw patient files."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk import schema
from panelrisk.plans.ingest import build_panel
from panelrisk.session import scratch_folder
from panelrisk.sources import patient_files
from panelrisk.sources.catalogue import read_catalogue
from panelrisk.sources.tables import read_table


def _read_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    files_df = read_table(spark, data_dir, "patient_files", schema.PATIENT_FILES)
    return files_df, read_catalogue(spark, data_dir).headers


def build_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all hospitals' patient files into one hourly panel, quarantining invalid lines."""
    files_df, headers = _read_delivery(spark, data_dir)
    return build_panel(files_df, output or scratch_folder(spark, "panel"), headers)


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected load status and validation issues for each input file."""
    return patient_files.audit_files(*_read_delivery(spark, data_dir))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid lines with their rejection reasons so the hospital can correct them."""
    return patient_files.bad_lines(
        patient_files.parse_lines(*_read_delivery(spark, data_dir))
    )
