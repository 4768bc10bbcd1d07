"""Bootstrap resampling of any number of units, without materializing all the draw counts.

Each resample draws n out of n units, uniformly and with replacement. Most of its draws come from
independent Poisson counts, which any task can compute from a hash of the unit and the resample. The
rate is slightly below one, so their total falls short of n, and conditional on that total they are
exactly multinomial. The remaining draws are sampled individually. Only those are stored, and their
number grows with the square root of n.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.sql import literal
from panelrisk.operators.frames import aggregate, checkpoint, stored
from panelrisk.operators.ordering import with_position

# How far the expected Poisson total is below the number of units, in standard deviations.
_SHORTFALL = 6

# Approximate cell limit for each (rows, resamples) matrix that a task processes.
_MAX_CELLS_PER_CHUNK = 1 << 20

DrawCounter = Callable[[pa.RecordBatch], Iterator[tuple[slice, np.ndarray]]]


@dataclass(frozen=True)
class Resamples:
    """A set of ``count`` bootstrap resamples, determined only by the seed and the set of keys.

    ``units`` contains the key, ``draw_seed`` and ``extra_draws``. Tasks call ``times_drawn`` on a
    batch with the last two columns. It yields slices of the resamples, each with a matrix of draw
    counts of shape (rows, resamples).
    """

    count: int
    units: DataFrame
    times_drawn: DrawCounter

    @classmethod
    def of(cls, df: DataFrame, key: str, n_resamples: int, seed: int) -> "Resamples":
        """Resample the distinct values of ``key``, which must not be null."""
        if n_resamples < 1:
            raise ValueError(f"There must be at least one resample, not {n_resamples}")
        salt = literal(f"resample:{seed}")
        numbered_df = with_position(df.select(key).distinct(), [], [key])
        units_df = checkpoint(
            numbered_df.selectExpr("*", f"xxhash64({salt}, {key}) AS draw_seed")
        )
        n_units = units_df.count()
        rate = max(0.0, 1 - _SHORTFALL / math.sqrt(max(n_units, 1)))
        while (
            not (totals_df := _count_poisson_draws(units_df, n_resamples, rate))
            .filter(f"drawn > {n_units}")
            .isEmpty()
        ):
            rate *= rate
        remaining_draws_df = totals_df.filter(f"drawn < {n_units}").selectExpr(
            "resample", f"explode(sequence(drawn + 1, {n_units})) AS turn"
        )
        sampled_position = F.expr(
            f"pmod(xxhash64({salt}, resample, turn), {max(n_units, 1)}) + 1 AS position"
        )
        extra_draws_df = remaining_draws_df.groupBy(sampled_position).agg(
            F.collect_list("resample").alias("extra_draws")
        )
        units_df = units_df.join(extra_draws_df, "position", "left").drop("position")
        return cls(
            n_resamples,
            stored(units_df, "resamples"),
            _make_draw_counter(n_resamples, rate),
        )


def _make_draw_counter(n_resamples: int, rate: float) -> DrawCounter:
    cdf = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(18)])
    thresholds = (np.minimum(cdf, 1) * 2.0**53).astype(np.uint64)

    def sample_poisson(seeds: np.ndarray, resample_ids: np.ndarray) -> np.ndarray:
        # SplitMix64 allows random access to any position in a seed's sequence.
        bits = seeds[:, None] + (resample_ids + 1).astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
        return np.searchsorted(thresholds, (bits ^ bits >> 31) >> 11, side="right")

    def count_draws(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        seeds = batch["draw_seed"].to_numpy().view(np.uint64)
        seeds, first_rows, row_to_unit = np.unique(
            seeds, return_index=True, return_inverse=True
        )
        extra_draws = batch["extra_draws"].take(first_rows)
        unit_indices = extra_draws.value_parent_indices().to_numpy()
        resample_ids = extra_draws.flatten().to_numpy()
        chunk_size = max(1, _MAX_CELLS_PER_CHUNK // max(len(batch), 1))
        for start in range(0, n_resamples, chunk_size):
            stop = min(start + chunk_size, n_resamples)
            draw_counts = sample_poisson(seeds, np.arange(start, stop))
            in_chunk = (start <= resample_ids) & (resample_ids < stop)
            np.add.at(
                draw_counts, (unit_indices[in_chunk], resample_ids[in_chunk] - start), 1
            )
            yield slice(start, stop), draw_counts[row_to_unit]

    return count_draws


def _count_poisson_draws(
    units_df: DataFrame, n_resamples: int, rate: float
) -> DataFrame:
    """Sum the Poisson counts per ``resample`` as ``drawn``, excluding extra draws."""
    count_draws = _make_draw_counter(n_resamples, rate)

    def sum_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_resamples, np.int64)
        for batch in batches:
            for resample_slice, draw_counts in count_draws(batch):
                totals[resample_slice] += draw_counts.sum(axis=0)
        yield pa.record_batch(
            {"resample": np.arange(n_resamples, dtype=np.int32), "drawn": totals}
        )

    seeds_df = units_df.selectExpr(
        "draw_seed", "cast(array() AS array<int>) AS extra_draws"
    )
    partial_totals_df = seeds_df.mapInArrow(sum_draws, "resample int, drawn bigint")
    return checkpoint(aggregate(partial_totals_df, ["resample"], "sum(drawn) AS drawn"))
