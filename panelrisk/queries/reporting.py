"""Helper for writing a query result as a report and returning it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelrisk.operators.frames import checkpoint
from panelrisk.session import scratch_folder
from panelrisk.sources.tables import write_report


def write_and_return_report(
    df: DataFrame, name: str, output: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` once, write it as the CSV report ``name`` and return it."""
    df = checkpoint(df)
    write_report(
        df, output or scratch_folder(df.sparkSession, name), name, partition_by
    )
    return df
