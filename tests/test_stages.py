"""Test the CLI pipeline, which runs from raw files to a published model and reruns only stale stages."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelrisk import cli
from panelrisk.queries import ingestion_sql, scoring, training
from panelrisk.settings import (
    Settings,
    TrainSettings,
    load_settings,
)
from panelrisk.sources.tables import read_panel, set_column_mapping
from panelrisk.streaming.sinks import read_appended
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    auroc,
    data_dir,
    run_sql,
    write_hospital_folders,
)


def write_params(base_dir: Path, files: list[dict]) -> str:
    hospital_dirs = write_hospital_folders(base_dir / "raw", files)
    (base_dir / "params.toml").write_text(f"""
        output = "{base_dir}/out"
        [input]
        folders = {{ A = "{hospital_dirs["A"]}", B = "{hospital_dirs["B"]}" }}
        [train]
        models = ["baseline", "boosted"]
        candidates = 1
        folds = 2
        boosting_scale = 0.02
    """)
    return str(base_dir / "params.toml")


def test_pipeline_from_tables_scores_every_loaded_row_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    input_dir = data_dir("sf0.001")
    baseline_only = TrainSettings(models=("baseline",))
    first_run = training.run_all_stages(
        spark, input_dir, str(tmp_path), baseline_only
    ).toArrow()
    columns = ["patient_id", "time_step", "sepsis_label"]
    panel = run_sql(input_dir, ingestion_sql.BUILD_DATASET)
    assert_same_rows(first_run.select(columns), panel.select(columns))
    assert set(first_run["sepsis_probability"].to_pylist()) == {0, 1}
    assert_same_rows(
        training.run_all_stages(spark, input_dir, str(tmp_path), baseline_only),
        first_run,
    )
    responses_df = scoring.serve_requests(
        spark, odd_dir, model_location=f"{tmp_path}/serving"
    )
    assert {row.status for row in responses_df.collect()} == {
        "ok",
        "empty",
        "malformed",
    }


@pytest.fixture
def failing() -> set[str]:
    """Return the names of the stages that should fail."""
    return set()


def test_bundled_params_file_matches_defaults():
    settings = load_settings(str(Path(__file__).parents[1] / "params.toml"))
    assert settings == Settings(settings.output, settings.input)


def test_load_settings_rejects_unknown_parameter(tmp_path):
    (tmp_path / "params.toml").write_text('output = "out"\n[train]\nfold = 3\n')
    with pytest.raises(ValueError, match="fold"):
        load_settings(str(tmp_path / "params.toml"))


def test_watch_ingests_only_new_files(spark, tmp_path):
    params_path = write_params(tmp_path, odd_tables.patient_files())
    cli.main(["watch", params_path])
    (tmp_path / "raw" / "B" / "new.psv").write_text("SepsisLabel\n0\n1\n")
    cli.main(["watch", params_path])
    assert (
        read_appended(spark, f"{tmp_path}/out/live_panel", "icu_hours").count() == 8 + 2
    )


def test_cli_runs_query_with_options(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "selected_pairs",
            odd_dir,
            "--pairs",
            "hr,sbp",
            "resp,age",
            "--save",
            output_path,
        ]
    )
    assert {row.variable_a for row in spark.read.parquet(output_path).collect()} == {
        "hr",
        "resp",
    }


def test_query_reads_settings_from_params_file(spark, odd_dir, tmp_path):
    params_path = tmp_path / "params.toml"
    params_path.write_text(
        f'output = "{tmp_path}"\nseed = 7\n[preprocess]\nwindow = 3\n'
    )
    cli.main(
        ["preprocess_dataset", odd_dir, "--params", str(params_path), "--show", "1"]
    )
    metadata = json.loads(
        (tmp_path / "preprocess_dataset" / "metadata.json").read_text()
    )
    assert (metadata["settings"]["seed"], metadata["recipe"]["window"]) == (7, 3)


def test_column_mapping_supports_custom_key_and_label_names(spark, odd_dir, tmp_path):
    column_mapping = {"patient_id": "stay_no", "sepsis_label": "Outcome"}
    panel_df = read_panel(spark, odd_dir)
    panel_df.withColumnsRenamed(column_mapping).write.parquet(
        f"{tmp_path}/icu_hours.parquet"
    )
    params_path = tmp_path / "params.toml"
    params_path.write_text(
        f'output = "{tmp_path}"\n[columns]\npatient_id = "stay_no"\nsepsis_label = "Outcome"\n'
    )
    try:
        cli.main(
            [
                "preprocess_dataset",
                str(tmp_path),
                "--params",
                str(params_path),
                "--show",
                "1",
            ]
        )
        assert_same_rows(read_panel(spark, str(tmp_path)), panel_df)
    finally:
        set_column_mapping(spark, {})
    with pytest.raises(ValueError, match="Cannot rename hr"):
        set_column_mapping(spark, {"hr": "pulse"})
