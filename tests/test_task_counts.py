"""Test that steps repeated during hyperparameter search launch no more tasks than needed."""

import numpy as np
import pytest

from panelrisk.learning import binning
from panelrisk.learning.design import ModelInputs, build_design_matrix
from panelrisk.operators import ordering
from panelrisk.operators.scaling import Scaler
from panelrisk.session import GROUP_ROWS
from tests.support import configured


def test_slice_count_depends_on_row_count_not_shuffle_partitions(spark):
    with configured(spark, {GROUP_ROWS: 1000, "spark.sql.shuffle.partitions": 50}):
        sliced = ordering._slice_if_large(spark.range(3000), [], ["id"])
    sizes = [size for _, size in sliced.groupBy("_slice").count().collect()]
    assert len(sizes) == 6 and sum(sizes) == 3000 and max(sizes) <= 1000


def test_design_matrix_grows_partition_size_before_partition_count(spark):
    columns = "string(id div 40) AS patient_id", "id % 40 AS time_step", "id % 90 AS hr"
    df = spark.range(300_000).selectExpr(*columns, "int(id % 2) AS sepsis_label")
    design = build_design_matrix(
        df, ModelInputs(["hr"], Scaler()), {0: (150_000, 150_000)}
    )
    assert design.rows.rdd.getNumPartitions() == 4 and design.rows.count() == 300_000


@pytest.mark.parametrize(("partitions", "stages"), [(1, 1), (3, 2)])
def test_count_aggregation_skips_shuffle_for_single_partition(
    spark, partitions, stages
):
    sc = spark.sparkContext
    job_group = f"adding up {partitions}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rdd = sc.parallelize(range(9), partitions)
        assert binning.add_up(
            rdd, lambda partition: np.array([sum(partition)])
        ).tolist() == [36]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc.statusTracker().getJobIdsForGroup(job_group)
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == stages
