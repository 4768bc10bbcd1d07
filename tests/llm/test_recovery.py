"""Test that corpus jobs with shuffles return the same rows when stages are recomputed."""

from panelrisk.llm import queries
from tests.support import assert_recovers_from_shuffle_loss, data_dir

JOBS = (
    queries.jaccard_components,
    lambda spark, folder: queries.document_proofs(spark, folder).drop("proof"),
    queries.near_duplicate_classes,
    queries.source_mix,
    queries.toxicity_scores,
    queries.contamination_report,
    queries.page_texts,
    queries.shard_assignment,
    queries.embedding_neighbours,
    queries.archived_pages,
    queries.document_languages,
    queries.spelling_groups,
)


def test_results_are_unchanged_after_shuffle_loss(spark):
    assert_recovers_from_shuffle_loss(spark, JOBS, data_dir("sf0.001"))
