"""Model families with their default hyperparameters and search grids."""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression

from panelrisk import clinical
from panelrisk.learning.boosting import BoostedTrees
from panelrisk.learning.design import balanced_weights, ratio_weights
from panelrisk.learning.ensembles import TreeEnsemble
from panelrisk.learning.forest import RandomForest
from panelrisk.model import LINEAR, SUPPLIED, TREE_MEAN, TREE_SUM
from panelrisk.schema import LABEL
from panelrisk.settings import TREE_BINS, TrainSettings

Hyperparameters = Mapping[str, Any]

_COLUMN_PARAMS = {"labelCol": LABEL, "weightCol": "weight"}


def _get_tree_params(params: Hyperparameters) -> dict[str, float]:
    """Build MLlib tree params. Trees grow level-wise, so a leaf count is converted to a depth."""
    return {
        "maxDepth": (
            params["leaves"].bit_length() if "leaves" in params else params["depth"]
        ),
        "minInstancesPerNode": params["leaf_rows"],
        "minInfoGain": params["min_gain"],
        "maxBins": params["bins"],
    }


def _configure_estimator(estimator: Estimator, seed: int) -> Estimator:
    """Copy the estimator, setting the label column, weight column and seed where supported."""
    if isinstance(estimator, Pipeline):
        return Pipeline(
            stages=[
                _configure_estimator(stage, seed) for stage in estimator.getStages()
            ]
        )
    overrides = (_COLUMN_PARAMS | {"seed": seed}).items()
    return estimator.copy(
        {estimator.getParam(k): v for k, v in overrides if estimator.hasParam(k)}
    )


@dataclass(frozen=True)
class Learner:
    """A model family that uses all features except ``excluded``, optionally ``scaled``."""

    name: str
    kind: str
    defaults: Hyperparameters
    grid: Mapping[str, Sequence]
    weights: Callable[[int, int], tuple[float, float]] = balanced_weights
    excluded: tuple[str, ...] = ()
    scaled: bool = False
    classifier: Callable[..., Estimator] | None = None

    @classmethod
    def supplied(
        cls,
        name: str,
        classifier: Callable[..., Estimator],
        grid: Mapping[str, Sequence],
        scaled: bool = False,
    ) -> "Learner":
        """Create a custom learner. ``classifier`` receives a ``grid`` point as keyword arguments.

        It can be an estimator class or a factory returning a Spark ML estimator or pipeline. The
        estimator must read the ``features`` vector, and its model must add a ``probability`` vector
        and support saving. Balanced class weights are passed if it supports a weight column.
        Hyperparameter values must be JSON-serializable.
        """
        return cls(name, SUPPLIED, {}, grid, scaled=scaled, classifier=classifier)

    def estimator(
        self, choices: Hyperparameters, total_weight: float, seed: int
    ) -> Estimator | TreeEnsemble:
        """Build the estimator, with ``choices`` overriding the default hyperparameters."""
        params = {**self.defaults, **choices}
        if self.kind == SUPPLIED:
            return _configure_estimator(self.classifier(**params), seed)
        if self.kind == LINEAR:
            # Inverse regularization strength applies to the summed loss, but MLlib uses the mean.
            return LogisticRegression(
                regParam=1 / (params["inverse_strength"] * total_weight),
                elasticNetParam={"l1": 1.0, "l2": 0.0}[params["penalty"]],
                maxIter=params["iterations"],
                tol=params["tolerance"],
                standardization=False,
                **_COLUMN_PARAMS,
            )
        tree_params = {
            "seed": seed,
            "numTrees": params["trees"],
            **_get_tree_params(params),
        }
        if self.kind == TREE_MEAN:
            return RandomForest(**tree_params)
        return BoostedTrees(
            stepSize=params["rate"],
            subsamplingRate=params["row_fraction"],
            featureFraction=params["feature_fraction"],
            **tree_params,
        )

    def draw_candidates(
        self, settings: TrainSettings, seed: int
    ) -> list[dict[str, Any]]:
        """Sample grid points without replacement, in a reproducible random order."""
        grid = dict(self.grid)
        if self.kind != SUPPLIED and "trees" in grid:
            scale = (
                settings.forest_scale
                if self.kind == TREE_MEAN
                else settings.boosting_scale
            )
            grid["trees"] = sorted(
                {math.ceil(scale * n_trees) for n_trees in grid["trees"]}
            )
            grid["bins"] = [settings.tree_bins]
        if self.kind == TREE_SUM:
            grid["leaf_rows"] = settings.boosting_leaf_rows
            grid["min_gain"] = settings.boosting_min_gains
        candidates = [
            dict(zip(grid, values, strict=True)) for values in product(*grid.values())
        ]
        return random.Random(seed).sample(
            candidates, min(settings.candidates, len(candidates))
        )


# Each model family has ``defaults`` for a single fit and a ``grid`` for hyperparameter search.
_TREE_DEFAULTS = {"min_gain": 0.0, "bins": TREE_BINS}
_BOOSTING_DEFAULTS = _TREE_DEFAULTS | {
    "trees": 100,
    "rate": 0.1,
    "row_fraction": 0.8,
    "feature_fraction": 0.8,
    "leaf_rows": 20,
}
_BOOSTING_GRID = {
    "trees": (100, 200, 300),
    "row_fraction": (0.7, 0.8, 1.0),
    "feature_fraction": (0.7, 0.8, 1.0),
}

LOGISTIC = Learner(
    "logistic",
    LINEAR,
    defaults={
        "penalty": "l2",
        "inverse_strength": 1.0,
        "iterations": 500,
        "tolerance": 1e-3,
    },
    grid={
        "penalty": ("l1", "l2"),
        "inverse_strength": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0),
    },
    scaled=True,
)
FOREST = Learner(
    "forest",
    TREE_MEAN,
    defaults=_TREE_DEFAULTS | {"trees": 50, "depth": 8, "leaf_rows": 10},
    grid={"trees": (50, 100, 200), "depth": (8, 10, 20), "leaf_rows": (1, 4, 10)},
)
BOOSTED = Learner(
    "boosted",
    TREE_SUM,
    defaults=_BOOSTING_DEFAULTS | {"depth": 3},
    grid=_BOOSTING_GRID | {"depth": (3, 4, 5), "rate": (0.03, 0.05, 0.07, 0.1)},
    weights=ratio_weights,
)
BOOSTED_DEEP = Learner(
    "boosted_deep",
    TREE_SUM,
    defaults=_BOOSTING_DEFAULTS | {"leaves": 31},
    grid=_BOOSTING_GRID | {"leaves": (31, 63, 127), "rate": (0.03, 0.05, 0.1)},
)
BOOSTED_DEEP_ABLATED = replace(
    BOOSTED_DEEP, name="boosted_deep_ablated", excluded=clinical.ADMINISTRATIVE_FEATURES
)

# Ordered by training time, fastest first.
LEARNERS = {
    learner.name: learner
    for learner in (LOGISTIC, FOREST, BOOSTED, BOOSTED_DEEP, BOOSTED_DEEP_ABLATED)
}
