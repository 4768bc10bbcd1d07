"""Shared parameters and split selection for tree ensembles trained on binned data."""

import sys
from abc import abstractmethod
from collections.abc import Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import SparkSession

from panelrisk.learning.binning import BinnedDataset

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node ``n`` has children ``2n`` and ``2n + 1``. A node ID stores the tree index above NODE_BITS.
ROOT = 1
NODE_BITS = 32

# Gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-20

_PARAM_VALIDATORS = {
    "numTrees": lambda value: value >= 1,
    "maxDepth": lambda value: 0 <= value <= 30,
    "maxBins": lambda value: value >= 2,
    "minInstancesPerNode": lambda value: value >= 1,
    "minWeightFractionPerNode": lambda value: 0 <= value < 0.5,
    "minInfoGain": lambda value: value >= 0,
    **dict.fromkeys(
        ("stepSize", "subsamplingRate", "featureFraction"), lambda v: 0 < v <= 1
    ),
}


def int_param(name: str, doc: str) -> Param:
    """Create an integer Spark ML parameter."""
    return Param(Params._dummy(), name, doc, TypeConverters.toInt)


def float_param(name: str, doc: str) -> Param:
    """Create a float Spark ML parameter."""
    return Param(Params._dummy(), name, doc, TypeConverters.toFloat)


class TreeParams(HasSeed):
    """Tree hyperparameters, with the same names and semantics as in MLlib."""

    numTrees = int_param("numTrees", "trees, or rounds of boosting")
    maxDepth = int_param("maxDepth", "most splits on the way to a leaf")
    maxBins = int_param("maxBins", "most bins per feature")
    minInstancesPerNode = int_param("minInstancesPerNode", "least rows in a leaf")
    minWeightFractionPerNode = float_param(
        "minWeightFractionPerNode", "a leaf's least weight share"
    )
    minInfoGain = float_param("minInfoGain", "least fall in impurity by a split")

    def __init__(self, **params: float):
        super().__init__()
        self._setDefault(minWeightFractionPerNode=0.0)
        self._set(**params)
        for name, value in params.items():
            if name in _PARAM_VALIDATORS and not _PARAM_VALIDATORS[name](value):
                raise ValueError(f"Parameter {name} cannot be {value}")

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def getMaxBins(self) -> int:
        return self.getOrDefault(self.maxBins)

    def getMinInstancesPerNode(self) -> int:
        return self.getOrDefault(self.minInstancesPerNode)

    def getMinWeightFractionPerNode(self) -> float:
        return self.getOrDefault(self.minWeightFractionPerNode)

    def getMinInfoGain(self) -> float:
        return self.getOrDefault(self.minInfoGain)


class FittedTrees(TreeParams):
    """A fitted ensemble's ``StoredModel`` fields and normalized gain-based feature importances."""

    def __init__(
        self, estimator: TreeParams, fields: dict[str, Any], gains: np.ndarray
    ):
        super().__init__()
        estimator._copyValues(self)
        self.fields = fields
        self.featureImportances = Vectors.dense(gains / (gains.sum() or 1))


class SplitRule(NamedTuple):
    """Feature sampling and split constraints. Impurity is the weighted variance of the targets."""

    class_weights: Sequence[float]
    n_features: int
    n_drawn: int
    least_rows: int
    least_weight: float
    least_gain: float
    seed: int

    def drawn_features(self, node_ids: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features deterministically from its ID and the seed."""
        salts = np.random.SeedSequence(self.seed % 2**64).generate_state(
            self.n_features, np.uint64
        )
        hashes = node_ids.astype(np.uint64)[:, None] + salts
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
        return np.sort(hashes.argsort(axis=1)[:, : self.n_drawn])

    def weigh(self, by_label: np.ndarray) -> np.ndarray:
        """Return the class-weighted sum over the first (label) axis."""
        return self.class_weights[0] * by_label[0] + self.class_weights[1] * by_label[1]

    def best_splits(
        self, counts: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split as (sampled feature index, last left bin, weighted gain).

        Row ``counts`` (label, node, sampled feature, bin) and weighted target ``sums`` (node,
        sampled feature, bin) are cumulative over the bins. The gain is 0 if no split is valid.
        """
        n_left = counts[0] + counts[1]
        left = self.weigh(counts)
        total = left[..., -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                (sums / left - (sums[..., -1:] - sums) / right) ** 2
                * left
                * right
                / total**2
            )
        valid = (n_left >= self.least_rows) & (
            n_left <= n_left[..., -1:] - self.least_rows
        )
        valid &= np.minimum(left, right) >= self.least_weight
        valid &= gains >= max(self.least_gain, _MIN_GAIN)
        gains = np.where(valid, gains, 0).reshape(len(gains), -1)
        return (
            *np.divmod(gains.argmax(axis=1), counts.shape[-1]),
            gains.max(axis=1) * total[:, 0, 0],
        )


class TreeEnsemble(TreeParams):
    """Base class for tree ensembles trained on binned data."""

    @abstractmethod
    def grow(self, spark: SparkSession, rows: BinnedDataset) -> FittedTrees:
        """Fit all trees in the ensemble."""

    def _split_rule(
        self, rows: BinnedDataset, n_sampled: int, min_gain: float
    ) -> SplitRule:
        min_weight = self.getMinWeightFractionPerNode() * rows.total_weight
        limits = self.getMinInstancesPerNode(), min_weight, min_gain
        return SplitRule(
            rows.class_weights, len(rows.features), n_sampled, *limits, self.getSeed()
        )
