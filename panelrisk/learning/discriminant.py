"""A Spark ML estimator for linear discriminant analysis (LDA) with shrinkage, which MLlib lacks.

Fitting takes two passes over the data and is not iterative, making it a fast baseline for a new
cohort. It also serves as a template for custom classifiers passed to the training job.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasProbabilityCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _LinearDiscriminantParams(
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class LinearDiscriminantModel(_LinearDiscriminantParams, Model):
    """Fitted LDA model that appends class probabilities. Log-odds are linear in the features."""

    coefficients = Param(
        Params._dummy(), "coefficients", "slopes", TypeConverters.toListFloat
    )
    intercept = Param(
        Params._dummy(), "intercept", "log-odds at 0", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.lit(np.array(self.getOrDefault(self.coefficients)))
        terms = F.zip_with(
            vector_to_array(self.getFeaturesCol()), weights, lambda x, w: x * w
        )
        probabilities = F.aggregate(
            terms,
            F.lit(self.getOrDefault(self.intercept)),
            lambda acc, term: acc + term,
            lambda margin: F.array(1 / (1 + F.exp(margin)), 1 / (1 + F.exp(-margin))),
        )
        return dataset.withColumn(
            self.getProbabilityCol(), array_to_vector(probabilities)
        )


class LinearDiscriminant(_LinearDiscriminantParams, Estimator):
    """Binary LDA estimator assuming Gaussian classes with equal priors and a pooled covariance.

    Off-diagonal covariances are multiplied by ``1 - shrinkage``. Features that are constant within
    both classes are ignored. If the training data has only one class, the model always predicts it.
    """

    shrinkage = Param(
        Params._dummy(), "shrinkage", "from 0 to 1", TypeConverters.toFloat
    )

    def __init__(self, shrinkage: float = 0.1, **columns: str):
        super().__init__(shrinkage=shrinkage, **columns)

    def _fit(self, dataset: DataFrame) -> LinearDiscriminantModel:
        shrinkage = self.getOrDefault(self.shrinkage)
        if not 0 <= shrinkage <= 1:
            raise ValueError(f"The shrinkage must lie between 0 and 1, not {shrinkage}")
        label = (F.col(self.getLabelCol()) == 1).cast("int").alias("label")
        df = dataset.select(label, F.col(self.getFeaturesCol()).alias("features"))
        summary = Summarizer.metrics("count", "mean", "min", "max").summary(
            F.col("features")
        )
        class_stats = dict(df.groupBy("label").agg(summary).collect())
        if not class_stats:
            raise ValueError("There are no training rows to fit on")
        means = {label: stats["mean"].toArray() for label, stats in class_stats.items()}
        weights = np.zeros_like(means[max(means)])
        if len(class_stats) == 1:
            return self._model(weights, math.inf if 1 in class_stats else -math.inf)

        ranges = (
            stats["max"].toArray() - stats["min"].toArray()
            for stats in class_stats.values()
        )
        active = np.flatnonzero(sum(ranges) > 0)
        n_rows = sum(stats["count"] for stats in class_stats.values())
        covariance = _compute_scatter_matrix(df, means)[np.ix_(active, active)] / n_rows
        # Feature scales differ by orders of magnitude, so solve using the correlation matrix.
        std = np.sqrt(covariance.diagonal())
        shrunk_corr = (1 - shrinkage) * covariance / np.outer(std, std)
        np.fill_diagonal(shrunk_corr, 1)
        weights[active] = (
            np.linalg.lstsq(shrunk_corr, (means[1] - means[0])[active] / std)[0] / std
        )
        return self._model(weights, -weights @ (means[0] + means[1]) / 2)

    def _model(self, weights: np.ndarray, intercept: float) -> LinearDiscriminantModel:
        params = {"coefficients": weights.tolist(), "intercept": float(intercept)}
        return self._copyValues(LinearDiscriminantModel(**params))


def _compute_scatter_matrix(
    df: DataFrame, means: Mapping[int, np.ndarray]
) -> np.ndarray:
    """Compute the within-class scatter matrix by summing outer products of class-centered rows."""
    centroids = np.stack([means[0], means[1]])
    dim = centroids.shape[1]

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, dim)
            centered = values - centroids[batch["label"].to_numpy()]
            scatter += centered.T @ centered
        yield pa.record_batch(
            {"cell": np.arange(scatter.size), "part": scatter.ravel()}
        )

    arrays_df = df.select("label", vector_to_array("features").alias("values"))
    scatter_df = (
        arrays_df.mapInArrow(compute_partition_scatter, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
    )
    return scatter_df.toArrow().sort_by("cell")[1].to_numpy().reshape(dim, dim)
