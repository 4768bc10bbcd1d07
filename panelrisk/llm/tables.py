"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.sql import quoted
from panelrisk.operators.joins import salted_join
from panelrisk.operators.ordering import with_position
from panelrisk.session import max_broadcast_bytes, scratch_folder
from panelrisk.sources.storage import total_size_bytes

# Per-row memory overhead of a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64


def column(name: str | Column) -> Column:
    """Return the column with this exact name, treating dots literally. Columns pass through."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def text_or_empty(name: str | Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def fingerprint(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256, used in place of the text in comparisons."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(2.0**53)


def constant(value: Any, schema: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def join_sized_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` table whose rows may be arbitrarily large.

    The lookup is materialized to measure its size. If it fits within the session's broadcast limit,
    it is broadcast to avoid shuffling ``df``. Otherwise the join uses :func:`salted_join`, which
    distributes the rows of a hot key across many tasks.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "lookup")
    limit = max_broadcast_bytes(spark)
    lookup.write.parquet(path)
    lookup = spark.read.schema(lookup.schema).parquet(path)
    memory_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    if (
        total_size_bytes(spark, path) <= limit
        and (lookup.agg(memory_bytes).first()[0] or 0) <= limit
    ):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, salt_columns, how, counted_in)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    with_struct = df.withColumn(temp_name, struct_column)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_columns`` without name clashes."""
    aliased = (value.alias(name) for name, value in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo :func:`pack_columns` and append ``extra_columns``, replacing same-named columns."""
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *extra_columns
    )


def number_duplicates(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``copy`` to packed rows: 1, 2, ... within each key in ``duplicate_keys``, otherwise 1.

    ``duplicate_keys`` must contain only the key columns. Rows within a key are ordered by content
    hash, and the numbering of a hot key is distributed across many tasks.
    """
    first_copy = F.lit(1).cast("long")
    if duplicate_keys.isEmpty():
        return df.withColumn("copy", first_copy)
    keys = duplicate_keys.columns
    flagged = join_sized_lookup(
        df, duplicate_keys.withColumn("repeats", F.lit(True)), keys, keys, "left"
    )
    sort_columns = {
        "content": F.xxhash64(F.to_json("row")),
        "arrival": F.monotonically_increasing_id(),
    }
    numbered = with_position(
        flagged.filter("repeats").withColumns(sort_columns), keys, list(sort_columns)
    )
    unmatched = flagged.filter("repeats IS NULL").select(
        *df.columns, first_copy.alias("copy")
    )
    return unmatched.union(numbered.select(*df.columns, "position"))
