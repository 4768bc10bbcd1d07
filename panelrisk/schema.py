"""Column definitions for the hourly panel and schemas for its source tables.

A *panel* has one row per patient and hour and is unique on ``(patient_id, time_step)``. A missing
measurement is null. A row is *positive* if its label is 1, and a patient is *septic* if any of
their rows is positive.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from panelrisk.functions.sql import quoted

KEYS = ("patient_id", "hospital", "time_step")
ROW_KEY = ("patient_id", "time_step")
LABEL = "sepsis_label"

VITALS = ("hr", "o2sat", "temperature", "sbp", "mbp", "dbp", "resp", "etco2")
LAB_VARIABLES = tuple("""
    base_excess hco3 fio2 ph paco2 sao2 ast bun alkalinephos calcium chloride creatinine
    bilirubin_direct glucose lactate magnesium phosphate potassium bilirubin_total troponin_i
    hct hgb ptt wbc fibrinogen platelets
    """.split())
DEMOGRAPHICS = ("age", "gender", "unit1", "unit2", "hosp_adm_time", "iculos")
VARIABLES = VITALS + LAB_VARIABLES + DEMOGRAPHICS

INTEGER_COLUMNS = ("gender", "unit1", "unit2", "iculos", LABEL)


def sql_type(column: str) -> str:
    """Return the Spark SQL type of a variable or label column."""
    return "int" if column in INTEGER_COLUMNS else "double"


def columns_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema fragment for the given variable or label columns."""
    return ", ".join(f"{quoted(name)} {sql_type(name)}" for name in columns)


PANEL_KEY_FIELDS = "patient_id string, hospital string, time_step bigint"
PREDICTION_FIELDS = (
    "sepsis_probability double, threshold double, alert boolean, risk_level string"
)
PATIENT_FILES = (
    "file_name string, hospital string, landed_at timestamp_ntz, file_text string"
)
SCORE_REQUESTS = "request_id bigint, received_at timestamp_ntz, body string"
ARRIVAL_FIELDS = "message_id bigint, received_at timestamp_ntz"
MONITOR_FEED = f"{ARRIVAL_FIELDS}, {PANEL_KEY_FIELDS}, {columns_ddl(VARIABLES)}"
PREDICTIONS = (
    "patient_id string, time_step bigint, iculos int, hospital string, y_true int, "
    "y_prob double, y_pred int, fold int, model_name string, split string"
)


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the keys, split and label, in schema order."""
    return [name for name in df.columns if name not in (*KEYS, "split", LABEL)]


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all missing required columns."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
