"""Shared fixtures: a local Spark session and synthetic tables."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelrisk.session import build_session
from panelrisk.sources.tables import write_table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory containing the edge-case tables from ``odd_tables``."""
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write_all(folder)
    return str(folder)


@pytest.fixture(scope="session")
def cohort() -> pd.DataFrame:
    """Generate patients whose heart rate and lactate rise with the label. ``ph`` is constant."""
    rng = np.random.default_rng(13)
    patient, step = np.divmod(np.arange(1800), 12)
    label = ((patient % 4 == 0) & (step >= 8)).astype(np.int32)
    return pd.DataFrame(
        {
            "patient_id": [f"p{number}" for number in patient],
            "hospital": "A",
            "time_step": step + 1,
            "split": np.where(patient % 5 == 0, "test", "train"),
            "hr": np.round(rng.normal(80 + 22 * label, 10)),
            "lactate": np.round(rng.lognormal(0.3 + 0.7 * label, 0.5), 1),
            "hosp_adm_time": -np.round(rng.exponential(50, 150))[patient],
            "gender": (patient % 3 == 0).astype(np.int32),
            "ph": 7.4,
            "iculos": rng.integers(1, 50, 1800, dtype=np.int32),
            "sepsis_label": label,
        }
    )


@pytest.fixture(scope="session")
def cohort_dir(spark, cohort, tmp_path_factory) -> str:
    """Return a directory containing the cohort as the ``feature_rows`` table."""
    folder = str(tmp_path_factory.mktemp("cohort"))
    write_table(
        spark.createDataFrame(pa.Table.from_pandas(cohort)), folder, "feature_rows"
    )
    return folder
