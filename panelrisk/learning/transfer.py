"""Cross-hospital validation: train one model per hospital and evaluate it on every hospital.

A random patient split mixes hospitals, which rewards learning site-specific measurement practices.
External validation estimates performance at a hospital that contributed no training data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.draws import DEFAULT_SEED
from panelrisk.learning.fitting import fit_all_rows
from panelrisk.learning.learners import Learner
from panelrisk.operators import metrics
from panelrisk.operators.frames import (
    aggregate,
    collect_small,
    keep,
    create_local_dataframe,
    stored,
    union_all,
)
from panelrisk.schema import LABEL
from panelrisk.session import run_in_parallel

_HOSPITAL_PAIR_COLUMNS = ("train_hospital", "test_hospital")
_PREDICTIONS_SCHEMA = """
    train_hospital string, test_hospital string, patient_id string, y_true int, y_prob double"""


def trainable_hospitals(train: DataFrame) -> list[str]:
    """Return the hospitals that have both classes, sorted by descending row count."""
    non_null_df = train.filter("hospital IS NOT NULL")
    has_both_classes = f"min({LABEL}) < max({LABEL}) AS has_both"
    counts_df = aggregate(
        non_null_df, ["hospital"], "count(*) AS n_rows", has_both_classes
    ).filter("has_both")
    return [
        row.hospital
        for row in sorted(collect_small(counts_df), key=lambda row: -row.n_rows)
    ]


def transfer_predictions(
    learner: Learner,
    train: DataFrame,
    test: DataFrame,
    seed: int = DEFAULT_SEED,
    **choices: float | str,
) -> DataFrame:
    """Score every ``test`` row once for each hospital in :func:`trainable_hospitals`.

    Each model, including its class weights and scaler, is fit on one hospital's ``train`` rows.
    """

    def fit_and_score(hospital: str) -> DataFrame:
        model = fit_all_rows(
            learner, train.filter(F.col("hospital") == hospital), seed, **choices
        )
        pair_cols = F.lit(hospital).alias("train_hospital"), F.col("hospital").alias(
            "test_hospital"
        )
        scored_df = model.predict(test).select(
            *pair_cols, "patient_id", "y_true", "y_prob"
        )
        # Materialize the scores so models are released instead of accumulating across hospitals.
        return stored(scored_df, "transfer-scores")

    spark = train.sparkSession
    scored_dfs = run_in_parallel(spark, fit_and_score, trainable_hospitals(train))
    return (
        union_all(scored_dfs)
        if scored_dfs
        else create_local_dataframe(spark, [], _PREDICTIONS_SCHEMA)
    )


def transfer_report(predictions: DataFrame) -> DataFrame:
    """Compute counts and exact ranking metrics per hospital pair, at row and patient level.

    AUROC and AUPRC are null unless the test hospital has cases of both classes.
    """
    keys = [*_HOSPITAL_PAIR_COLUMNS, "case_level"]
    metrics_df = metrics.case_metrics(
        metrics.cases_by_level(predictions, _HOSPITAL_PAIR_COLUMNS), keys
    )
    return keep(metrics_df, *keys, "n_cases", "n_positives", "auroc", "auprc")
