"""Common DataFrame helpers shared by the other operators."""

from collections import namedtuple
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrisk.functions.sql import Scalar, column_list, literal_array, quoted
from panelrisk.session import scratch_folder, shared_folder

# A generous row limit for tables with one row per variable, model, fold or candidate.
MAX_SUMMARY_ROWS = 100_000


def aggregate(frame: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` with the aggregates given as SQL expressions."""
    if not keys:
        return frame.selectExpr(*expressions)
    return frame.groupBy(*keys).agg(*map(F.expr, expressions))


def with_columns(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, preserving the existing column order."""
    columns = {name: quoted(name) for name in frame.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return frame.selectExpr(*columns.values())


def keep(frame: DataFrame, *columns: str) -> DataFrame:
    """Select columns by their exact names."""
    return frame.selectExpr(*map(quoted, columns))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so the result survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize like :func:`checkpoint`, but as Parquet for column pruning and size stats."""
    spark = frame.sparkSession
    path = scratch_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def exceeds(frame: DataFrame, max_rows: int) -> bool:
    """Return whether ``frame`` has more than ``max_rows`` rows, reading only as much as needed."""
    return bool(frame.select().offset(max_rows).take(1))


def collect_small(frame: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it has more than ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows with columns {frame.columns}")
    return rows


def collect_columnar(frame: DataFrame, limit: int) -> list[tuple]:
    """Collect up to millions of flat rows as named tuples via Arrow, raising above ``limit``."""
    table = frame.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"Expected at most {limit} rows with columns {frame.columns}")
    return list(map(namedtuple("Record", frame.columns), *table.to_pydict().values()))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Uses Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_grid(
    report: DataFrame,
    keys: Sequence[str],
    grid: Mapping[str, Sequence[Scalar]],
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Densify ``report`` so each ``keys`` group has a row for every combination of ``grid`` values.

    ``report`` must have at most one row per group and combination, so the grid size bounds each
    group's ``collect_list``. Added rows have 0 in the ``zeros`` columns and null in the others.
    """
    value_columns = [name for name in report.columns if name not in (*keys, *grid)]
    cell_key = f"struct({column_list(grid)})"
    entries = f"collect_list(struct({cell_key}, struct({column_list(value_columns)})))"
    filled = aggregate(report, keys, f"map_from_entries({entries}) AS _cells")
    for name, values in grid.items():
        filled = filled.selectExpr("*", f"explode({literal_array(values)}) AS {name}")
    return filled.selectExpr(
        "*", f"try_element_at(_cells, {cell_key}) AS _cell"
    ).selectExpr(
        *keys,
        *grid,
        *(
            f"coalesce(_cell.{c}, 0) AS {c}" if c in zeros else f"_cell.{c} AS {c}"
            for c in value_columns
        ),
    )


def ensure_parallelism(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if there are too few partitions.

    Only inputs with few files are shuffled; large inputs are returned unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or 2 * frame.rdd.getNumPartitions() > cores:
        return frame
    return frame.repartition(cores, *keys)
