"""Test that jobs that sample, rank, fit or write return the same rows after stage retries."""

from functools import partial

from panelrisk.queries import evaluation, ingestion, preparation, scoring, training
from tests.support import assert_recovers_from_shuffle_loss, data_dir

JOBS = (
    preparation.preprocess_dataset,
    partial(training.boosted_model, trees=3),
    ingestion.build_dataset,
    preparation.group_folds,
    preparation.row_sample,
    evaluation.row_metrics,
    scoring.serve_requests,
)


def test_results_are_unchanged_after_shuffle_loss(spark):
    assert_recovers_from_shuffle_loss(spark, JOBS, data_dir("sf0.001"))
