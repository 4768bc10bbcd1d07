"""Test physical plan properties that only affect performance at scale."""

import re

import pytest

from panelrisk import schema
from panelrisk.functions.sql import without_whole_stage_codegen
from panelrisk.learning.fitting import fit_all_rows
from panelrisk.learning.learners import BOOSTED
from panelrisk.operators import scoring, serving
from panelrisk.operators.frames import checkpoint, create_local_dataframe
from panelrisk.operators.joins import build_key_range_filter
from panelrisk.queries import cohort, errors, preparation
from panelrisk.session import BUCKET_ROWS
from panelrisk.sources.models import load_model
from panelrisk.sources.tables import read_features, read_table, write_table
from panelrisk.streaming.latest_rows import LatestRows
from tests.support import configured, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_preprocessing_uses_one_shuffle_and_one_sort(spark, odd_dir, plan_of):
    plan = plan_of(preparation.apply_stored_preprocessing(spark, odd_dir))
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), steps(plan, "Sort")) == (
        1,
        1,
        1,
    )
    assert "etco2" not in plan


def test_scoring_runs_in_jvm_without_shuffle(spark, odd_dir, plan_of):
    model = load_model(spark, odd_dir)
    requests_df = read_table(spark, odd_dir, "score_requests", schema.SCORE_REQUESTS)
    serving_plan = plan_of(
        serving.score_requests_with_duplicates(requests_df, model).filter(
            "status = 'ok'"
        )
    )
    for plan in (
        serving_plan,
        plan_of(scoring.score(read_features(spark, odd_dir), model)),
    ):
        assert steps(plan, "Exchange") == 0 and "Python" not in plan
    assert serving_plan.count(".parseJson(") == 1 and "from_json" not in serving_plan


def test_filters_and_projections_are_pushed_down(spark, odd_dir, plan_of):
    assert "EqualTo(split,test)" in plan_of(errors.error_groups(spark, odd_dir))
    assert "EqualTo(patient_id,A_gaps)" in plan_of(
        cohort.patient_timeline(spark, odd_dir)
    )
    read_schema = "ReadSchema: struct<patient_id:string,sepsis_label:int>"
    assert read_schema in plan_of(cohort.class_balance(spark, odd_dir))


def test_key_range_filter_skips_history_of_inactive_patients(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr(
        "id", "printf('H%d_p%06d', id % 2, id) AS patient_id"
    )
    history = LatestRows(
        str(tmp_path), "id bigint, patient_id string", ["patient_id"], "id"
    )
    with configured(spark, {"parquet.page.row.count.limit": 500}):
        history.merge(ids_df, batch_id=0)
    pruned_df = history.read(spark).filter(
        build_key_range_filter(ids_df.filter("id >= 197000"), "patient_id")
    )
    assert len(pruned_df.collect()) == 3000
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_random_key_lookup_prunes_most_history_files(spark, tmp_path):
    ids_df = spark.range(20_000).selectExpr(
        "id", "md5(string(id % 10000)) AS patient_id"
    )
    history = LatestRows(
        str(tmp_path), "id bigint, patient_id string", ["patient_id"], "id"
    )
    with configured(spark, {BUCKET_ROWS: 100}):
        history.merge(ids_df.filter("id < 10000"), batch_id=0)
        history.merge(ids_df.filter("id >= 19950"), batch_id=1)
    keys_df = ids_df.filter("id IN (3, 500, 9000, 9999)").select("patient_id")
    matched_df = history.look_up(keys_df, before=2)
    assert sorted(row.id for row in matched_df.collect()) == [3, 500, 9000, 19999]
    pruned_df = history.near(keys_df, before=2)
    pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() <= 8
    assert len(list(tmp_path.rglob("part-*"))) > 130


@pytest.mark.parametrize(
    "keys",
    [[], ["", None, "é", "😀", "￮", "it's"], [f"{'x' * 30}{n}" for n in range(500)]],
    ids=len,
)
def test_key_range_filter_retains_all_non_null_keys(spark, keys):
    df = create_local_dataframe(spark, zip(keys), "key string")
    assert {
        key for (key,) in df.filter(build_key_range_filter(df, "key")).collect()
    } == set(keys) - {None}


def test_projection_can_opt_out_of_whole_stage_codegen(spark, plan_of):
    codegen_pattern = r"Project \[codegen id"
    assert re.search(codegen_pattern, plan_of(spark.range(3).selectExpr("id + 1")))
    unfused_df = spark.range(3).selectExpr(without_whole_stage_codegen("id + 1"))
    assert not re.search(codegen_pattern, plan_of(unfused_df))
    assert [value for (value,) in unfused_df.collect()] == [1, 2, 3]


def test_wide_row_scoring_stays_within_jit_method_size_limit(spark, tmp_path, capsys):
    feature_exprs = (f"double(hash(id, {i})) AS x{i}" for i in range(57))
    base_exprs = (
        "string(id) AS patient_id",
        "1L AS time_step",
        "int(id % 2) AS sepsis_label",
    )
    wide_df = write_table(
        spark.range(200).selectExpr(*base_exprs, *feature_exprs), str(tmp_path), "wide"
    )
    fitted = fit_all_rows(BOOSTED, wide_df, trees=1)
    direct_df = fitted.predict(wide_df)
    assembled_df = fitted.predict_assembled(fitted.inputs.assemble(wide_df))
    assert collect_sorted_rows(direct_df) == collect_sorted_rows(assembled_df)
    for scored_df in (direct_df, assembled_df):
        scored_df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        # Methods over 8000 bytes are interpreted rather than JIT-compiled by the JVM.
        assert max(map(int, method_sizes)) <= 8000
