"""Test training with supplied Spark ML classifiers, checking LDA against its closed form."""

import numpy as np
import pandas as pd
import pytest

from panelrisk.learning import fitting
from panelrisk.operators import scoring
from panelrisk.operators.frames import with_columns
from panelrisk.queries import training
from panelrisk.schema import ROW_KEY
from panelrisk.sources.tables import read_features
from tests.support import auroc, data_dir


def reference_posterior(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, shrinkage: float
) -> np.ndarray:
    features = train_pdf.columns[4 : train_pdf.columns.get_loc("sepsis_label")]
    by_class = train_pdf.groupby("sepsis_label")[features]
    varying = features[by_class.nunique().max() > 1]
    centered = (train_pdf[features] - by_class.transform("mean"))[varying].to_numpy()
    pooled_cov = centered.T @ centered / len(centered)
    precision = np.linalg.inv(
        np.where(np.eye(len(varying)), pooled_cov, (1 - shrinkage) * pooled_cov)
    )
    deltas = [
        test_pdf[varying].to_numpy() - mean
        for mean in by_class.mean()[varying].to_numpy()
    ]
    neg_score, pos_score = (
        -((delta @ precision) * delta).sum(axis=1) / 2 for delta in deltas
    )
    return np.exp(pos_score - np.logaddexp(neg_score, pos_score))


def test_discriminant_ignores_feature_with_zero_within_class_variance(
    spark, cohort, cohort_dir
):
    leaky_df = with_columns(
        read_features(spark, cohort_dir), {"gender": "sepsis_label"}
    )
    model = fitting.fit_all_rows(training.DISCRIMINANT, leaky_df, shrinkage=0.5)
    pdf = cohort.drop(columns="gender").merge(model.predict(leaky_df).toPandas())
    np.testing.assert_allclose(
        pdf.y_prob, reference_posterior(pdf, pdf, 0.5), atol=1e-9
    )


@pytest.mark.parametrize("label", [0, 1])
def test_discriminant_trained_on_single_class_predicts_that_class(
    spark, cohort_dir, label
):
    df = read_features(spark, cohort_dir)
    model = fitting.fit_all_rows(
        training.DISCRIMINANT, df.where(f"sepsis_label = {label}")
    )
    scored = scoring.with_probability(df, model.to_stored(spark), "p")
    assert scored.select("p").distinct().collect() == [(label,)]
