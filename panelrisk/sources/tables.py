"""I/O for Parquet tables, CSV reports and JSON Lines."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.sql import quoted
from panelrisk.operators.frames import keep, with_columns
from panelrisk.schema import KEYS, LABEL, require_columns
from panelrisk.session import run_in_parallel
from panelrisk.sources.storage import register_output

# Session config key template for the source name of a key or label column.
_COLUMN_NAME_CONF = "spark.panelrisk.column.{}"
_RENAMEABLE_COLUMNS = (*KEYS, LABEL)


def set_column_mapping(spark: SparkSession, mapping: Mapping[str, str]) -> None:
    """Set the input tables' key and label column names, as ``{standard name: source name}``."""
    if unknown := sorted(set(mapping) - set(_RENAMEABLE_COLUMNS)):
        raise ValueError(
            f"Cannot rename {', '.join(unknown)}; choose from {_RENAMEABLE_COLUMNS}"
        )
    for name in _RENAMEABLE_COLUMNS:
        spark.conf.set(_COLUMN_NAME_CONF.format(name), mapping.get(name, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table with an explicit ``schema``, or infer one and apply the column mapping."""
    if schema:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    df = spark.read.parquet(table_path(data_dir, name))
    missing_cols = (
        column for column in _RENAMEABLE_COLUMNS if column not in df.columns
    )
    return df.withColumnsRenamed(
        {
            spark.conf.get(_COLUMN_NAME_CONF.format(column), column): column
            for column in missing_cols
        }
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hourly panel, failing if a key or label column is missing."""
    return require_columns(
        read_table(spark, data_dir, "icu_hours"), (*KEYS, LABEL), "The panel"
    )


def read_features(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the feature table, optionally filtered to the ``train`` or ``test`` split."""
    features_df = read_table(spark, data_dir, "feature_rows")
    require_columns(features_df, (*KEYS, "split", LABEL), "The feature table")
    return features_df.filter(features_df["split"] == split) if split else features_df


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` and return a DataFrame that reads it back."""
    path = register_output(df.sparkSession, table_path(folder, name))
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return keep(stored_df, *df.columns)


def write_report(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
) -> None:
    """Overwrite the CSV report ``name``, serialising array columns as JSON.

    With ``dynamic_overwrite``, only the partitions present in ``df`` are replaced.
    """
    array_cols = [
        column for column, data_type in df.dtypes if data_type.startswith("array")
    ]
    serialised_df = with_columns(
        df, {column: f"to_json({quoted(column)})" for column in array_cols}
    )
    writer = (
        serialised_df.write.partitionBy(*partition_by)
        if partition_by
        else serialised_df.write
    )
    path = register_output(df.sparkSession, f"{folder}/{name}.csv")
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    writer.csv(path, mode="overwrite", header=True, escape='"')


def write_json_lines(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the JSON Lines output ``name``, preserving null fields."""
    path = register_output(df.sparkSession, f"{folder}/{name}.json")
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str
) -> None:
    """Compute and write independent reports concurrently."""
    run_in_parallel(
        spark, lambda name: write_report(reports[name](), folder, name), reports
    )


def read_report(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read a CSV report, failing on any header or value that does not match ``schema``."""
    return spark.read.csv(
        f"{folder}/{name}.csv",
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
