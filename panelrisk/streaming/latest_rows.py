"""Hash-bucketed, merge-on-read tables for streaming upserts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.sql import is_in
from panelrisk.operators.frames import checkpoint, collect_small, create_local_dataframe
from panelrisk.operators.joins import join_lookup, build_key_range_filter
from panelrisk.session import target_bucket_rows
from panelrisk.sources import storage
from panelrisk.streaming import sinks

# Each bucket is a directory, so cap the count to limit listing cost. Past it, buckets grow instead.
_MAX_BUCKETS = 1 << 14


class _Generation(NamedTuple):
    """A full table snapshot written by ``first_batch``, plus the deltas from later batches."""

    first_batch: int
    buckets: int


@dataclass(frozen=True)
class LatestRows:
    """A table that retains the ``depth`` rows with the highest ``version`` for each key.

    Rewriting the table on every batch would take quadratic time over its lifetime, so each batch
    appends a delta and readers select the latest rows. Once the deltas are as large as the base
    snapshot, a batch compacts both into a new *generation*. Older generations are no longer read.

    Rows are hash-partitioned by ``bucket_by``, which defaults to the first key. The bucket count
    scales with each generation's size, so the cost of a point lookup does not grow with the table.
    """

    path: str
    schema: str
    keys: Sequence[str]
    version: str
    depth: int = 1
    bucket_by: str | None = None

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest ``depth`` rows per key. Spark also applies the limit map-side."""
        window_spec = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY {self.version} DESC"
        )
        ranked_df = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _age")
        return ranked_df.filter(f"_age <= {self.depth}").drop("_age")

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows, superseding stored rows that have a lower version."""
        spark = df.sparkSession
        generation = self._generation(spark, before=batch_id)
        if generation is None or self._is_outgrown(spark, generation):
            if generation is not None:
                stored_df = self._rows(spark, generation).filter(
                    f"batch_id < {batch_id}"
                )
                df = df.unionByName(stored_df.drop("batch_id", "bucket"))
            n_buckets = min(df.count() // target_bucket_rows(spark) + 1, _MAX_BUCKETS)
            generation = _Generation(batch_id, n_buckets)
        bucketed_df = self.latest(df).selectExpr("*", self._bucket(generation))
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        sinks.write_batch(sorted_df, self._folder(generation), batch_id, ["bucket"])

    def look_up(self, df: DataFrame, before: int) -> DataFrame | None:
        """Return the latest rows for the keys in ``df`` from batches earlier than ``before``.

        Returns ``None`` if no earlier batch has been written.
        """
        if self._generation(df.sparkSession, before) is None:
            return None
        keys_df = checkpoint(df.select(*self.keys).distinct())
        candidates_df = self.near(keys_df, before)
        return self.latest(
            join_lookup(candidates_df, keys_df, self.keys, candidates_df.columns)
        )

    def near(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Scan candidate rows for :meth:`look_up`, pruning buckets and Parquet pages by key."""
        generation = self._generation(keys_df.sparkSession, before)
        buckets = collect_small(keys_df.selectExpr(self._bucket(generation)).distinct())
        partition_filter = f"batch_id < {before} AND {is_in('bucket', (row.bucket for row in buckets))}"
        stored_df = self._rows(keys_df.sparkSession, generation).filter(
            partition_filter
        )
        return stored_df.filter(build_key_range_filter(keys_df, self.keys[0])).drop(
            "batch_id", "bucket"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current table contents, or an empty DataFrame before the first write."""
        generation = self._generation(spark)
        if generation is None:
            return create_local_dataframe(spark, [], self.schema)
        stored_df = self._rows(spark, generation).drop("batch_id", "bucket")
        has_deltas = len(storage.list_child_names(spark, self._folder(generation))) > 1
        return self.latest(stored_df) if has_deltas else stored_df

    def _bucket(self, generation: _Generation) -> str:
        return f"pmod(hash({self.bucket_by or self.keys[0]}), {generation.buckets}) AS bucket"

    def _rows(self, spark: SparkSession, generation: _Generation) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, batch_id bigint, bucket int")
        return reader.parquet(self._folder(generation))

    def _folder(self, generation: _Generation) -> str:
        return f"{self.path}/generation-{generation.first_batch}-buckets-{generation.buckets}"

    def _base(self, generation: _Generation) -> str:
        return f"{self._folder(generation)}/batch_id={generation.first_batch}"

    def _generation(
        self, spark: SparkSession, before: float = float("inf")
    ) -> _Generation | None:
        """Return the latest committed generation created by a batch earlier than ``before``."""
        listing = "\n".join(storage.list_child_names(spark, self.path))
        matches = re.findall(r"^generation-(\d+)-buckets-(\d+)$", listing, re.MULTILINE)
        for generation in sorted(
            (_Generation(*map(int, groups)) for groups in matches), reverse=True
        ):
            if generation.first_batch < before and storage.exists(
                spark, f"{self._base(generation)}/_SUCCESS"
            ):
                return generation
        return None

    def _is_outgrown(self, spark: SparkSession, generation: _Generation) -> bool:
        base_bytes = storage.total_size_bytes(spark, self._base(generation))
        return (
            storage.total_size_bytes(spark, self._folder(generation)) >= 2 * base_bytes
        )
