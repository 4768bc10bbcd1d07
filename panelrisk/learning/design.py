"""Design matrix assembly and class weights for model training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.sql import column_list
from panelrisk.operators.frames import aggregate, checkpoint, collect_small, keep
from panelrisk.operators.scaling import Scaler
from panelrisk.schema import LABEL, ROW_KEY, require_columns

# Input columns passed through to predictions.
CONTEXT_COLUMNS = (
    "patient_id",
    "time_step",
    "iculos",
    "hospital",
    "split",
    "fold",
    LABEL,
)

# Training makes hundreds of passes, so below the lower bound task overhead outweighs parallelism.
# Every task in every pass reports to the driver, and many fits run concurrently, so once there are
# a few partitions they grow towards the upper bound before more are added.
_PARTITION_ROW_RANGE = (30_000, 500_000)
_TARGET_PARTITIONS = 4


def content_hash(df: DataFrame) -> str:
    """Return a SQL aggregate for an order-independent hash that is additive across row subsets."""
    return f"string(sum(cast(xxhash64({column_list(df.columns)}) AS decimal(38))))"


def get_context_columns(df: DataFrame) -> list[str]:
    """Return the :data:`CONTEXT_COLUMNS` present in the DataFrame."""
    return [name for name in CONTEXT_COLUMNS if name in df.columns]


@dataclass(frozen=True)
class ModelInputs:
    """A model's ordered features and scaler. Tree models use arrays instead of MLlib vectors."""

    features: Sequence[str]
    scaler: Scaler
    for_trees: bool = False

    def assemble(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Select :data:`CONTEXT_COLUMNS`, ``extra_columns`` and one column of scaled features."""
        require_columns(df, self.features, "The model's input")
        feature_array = F.expr(
            f"array({', '.join(map(self.scaler.expression, self.features))})"
        )
        feature_vector = array_to_vector(feature_array)
        assembled_df = df.withColumn(
            "features", feature_array if self.for_trees else feature_vector
        )
        return keep(assembled_df, *get_context_columns(df), *extra_columns, "features")


@dataclass(frozen=True)
class DesignMatrix:
    """Assembled training rows with negative and positive class counts per fold."""

    rows: DataFrame
    inputs: ModelInputs
    class_counts: Mapping[int, Sequence[int]]

    def counts_without(self, fold: int | None) -> tuple[int, int]:
        """Return the negative and positive counts excluding ``fold``; raise if no rows remain."""
        train_counts = [
            counts for fold_id, counts in self.class_counts.items() if fold_id != fold
        ]
        negatives, positives = (
            sum(counts[label] for counts in train_counts) for label in (0, 1)
        )
        if negatives + positives == 0:
            raise ValueError("There are no training rows to fit on")
        return negatives, positives

    def without(self, fold: int | None) -> DataFrame:
        """Return the rows outside ``fold``, or all rows if ``fold`` is None."""
        return self.rows if fold is None else self.rows.filter(f"fold <> {fold}")

    def held_out(self, fold: int) -> DataFrame:
        """Return the rows in ``fold``."""
        return self.rows.filter(f"fold = {fold}")

    def content(self, fold: int | None) -> list:
        """Return a fingerprint of the inputs and the training and held-out rows for ``fold``."""
        held_out_hash = self._fold_hashes.get(fold, 0)
        return [
            asdict(self.inputs),
            sum(self._fold_hashes.values()) - held_out_hash,
            fold,
            held_out_hash,
        ]

    @cached_property
    def _fold_hashes(self) -> dict[int, int]:
        hashes = collect_small(
            aggregate(self.rows, ["fold"], content_hash(self.rows.drop("fold")))
        )
        return {fold: int(fold_hash) for fold, fold_hash in hashes}


def build_design_matrix(
    train_df: DataFrame, inputs: ModelInputs, class_counts: Mapping[int, Sequence[int]]
) -> DesignMatrix:
    """Assemble and checkpoint the training rows, partitioned and sorted by row key.

    MLlib samples per partition, so this makes sampling independent of input order and cluster.
    Checkpointing truncates the lineage for its many small jobs, and executor loss costs only a
    re-read. Trees sample by row key and read rows only to bin them, so they need assembly only.
    """
    if inputs.for_trees:
        return DesignMatrix(inputs.assemble(train_df), inputs, class_counts)
    n_rows = max(sum(map(sum, class_counts.values())), 1)
    max_partitions, min_partitions = (
        math.ceil(n_rows / size) for size in _PARTITION_ROW_RANGE
    )
    n_partitions = max(min_partitions, min(max_partitions, _TARGET_PARTITIONS))
    partitioned_df = inputs.assemble(train_df).repartition(n_partitions, *ROW_KEY)
    # Declaring both classes saves MLlib a pass, and keeps a fold without positives trainable.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    checkpointed_df = checkpoint(
        partitioned_df.sortWithinPartitions(*ROW_KEY).withMetadata(
            LABEL, label_metadata
        )
    )
    return DesignMatrix(checkpointed_df, inputs, class_counts)


def balanced_weights(negatives: int, positives: int) -> tuple[float, float]:
    """Return weights for labels 0 and 1 that give each class half of the total weight."""
    total = negatives + positives
    return total / (2 * max(negatives, 1)), total / (2 * max(positives, 1))


def ratio_weights(negatives: int, positives: int) -> tuple[float, float]:
    """Return a weight of 1 for label 0 and the negative-to-positive ratio for label 1."""
    return 1.0, max(negatives, 1) / max(positives, 1)


def class_weights(train_df: DataFrame) -> DataFrame:
    """Return the row count, balanced weight and ratio weight for each observed label."""
    counts_df = aggregate(train_df, [LABEL], "count(*) AS n_rows")
    return counts_df.selectExpr(
        "*",
        "sum(n_rows) OVER () / (2 * n_rows) AS balanced_weight",
        f"IF({LABEL} = 1, (sum(n_rows) OVER () - n_rows) / n_rows, 1D) AS ratio_weight",
    )
