"""DuckDB SQL implementations of the cleaning, feature engineering and scaling queries.

Temporal features use a single window partition per patient.
"""

from panelrisk.clinical import EXCLUDED, NEVER_IMPUTED, TREND_VITALS
from panelrisk.schema import LAB_VARIABLES, VARIABLES

RETAINED_VARIABLES = [name for name in VARIABLES if name not in EXCLUDED]
IMPUTED_VARIABLES = [name for name in RETAINED_VARIABLES if name not in NEVER_IMPUTED]
MISSING_FLAG_VARIABLES = [name for name in RETAINED_VARIABLES if name in LAB_VARIABLES]
DERIVED_FEATURES = [
    *(f"{name}_missing" for name in MISSING_FLAG_VARIABLES),
    *(
        f"{name}_{trend}"
        for name in TREND_VITALS
        for trend in ("rolling_mean_6h", "diff_1h")
    ),
]
SERVING_FEATURES = [
    name for name in (*RETAINED_VARIABLES, *DERIVED_FEATURES) if name != "hosp_adm_time"
]

_PATIENT_WINDOW = "PARTITION BY patient_id ORDER BY time_step"
_FORWARD_FILL_EXPRS = ", ".join(
    f"last_value({v} IGNORE NULLS) OVER ({_PATIENT_WINDOW}) AS {v}"
    for v in IMPUTED_VARIABLES
)
_TREND_EXPRS = ", ".join(
    f"avg({name}) OVER ({_PATIENT_WINDOW} ROWS 5 PRECEDING) AS {name}_rolling_mean_6h, "
    f"coalesce({name} - lag({name}) OVER ({_PATIENT_WINDOW}), 0) AS {name}_diff_1h"
    for name in TREND_VITALS
)


def unpivot_sql(
    table: str, value_cols: list[str] | tuple[str, ...], passthrough_cols: str = ""
) -> str:
    """Build a subquery that unpivots ``value_cols`` of ``table`` to long format, keeping nulls."""
    value_exprs = ", ".join(f"{name}::double" for name in value_cols)
    return f"""(SELECT unnest({list(value_cols)}) AS variable_name, unnest([{value_exprs}]) AS value
                {passthrough_cols and ", " + passthrough_cols} FROM {table})"""


def cleaning_sql(table: str) -> str:
    """Build a query that applies the cleaning rules to ``table``."""
    return f"""
    SELECT * EXCLUDE ({", ".join(EXCLUDED)}) REPLACE (
        CASE WHEN fio2 BETWEEN 0.21 AND 1 THEN fio2
             WHEN fio2 / 100 BETWEEN 0.21 AND 1 THEN fio2 / 100 END AS fio2,
        CASE WHEN base_excess < -32 THEN -32 WHEN base_excess > 45 THEN 45 ELSE base_excess END
            AS base_excess,
        if(calcium > 20, 20, calcium) AS calcium,
        if(creatinine > 20, 20, creatinine) AS creatinine,
        if(glucose > 800, 800, glucose) AS glucose,
        if(phosphate > 18, 18, phosphate) AS phosphate)
    FROM {table}"""


def serving_features_sql(
    table: str, passthrough_cols: str = "patient_id, time_step"
) -> str:
    """Build a query that computes the serving model's features from the raw rows of ``table``."""
    flag_exprs = ", ".join(
        f"({name} IS NULL)::int AS {name}_missing" for name in MISSING_FLAG_VARIABLES
    )
    fill_value_sql = (
        "SELECT max(fill_value) FROM model_inputs WHERE model_name = 'boosted'"
    )
    impute_exprs = ", ".join(
        f"coalesce({name}, ({fill_value_sql} AND feature_name = '{name}')) AS {name}"
        for name in IMPUTED_VARIABLES
    )
    return f"""
    WITH flagged AS (SELECT *, {flag_exprs} FROM ({cleaning_sql(table)})),
         carried AS (SELECT * REPLACE ({_FORWARD_FILL_EXPRS}) FROM flagged),
         imputed AS (SELECT * REPLACE ({impute_exprs}) FROM carried)
    SELECT {passthrough_cols}, {", ".join(SERVING_FEATURES)} FROM (SELECT *, {_TREND_EXPRS} FROM imputed)"""


CLEAN_MEASUREMENTS = cleaning_sql("icu_hours")
FORWARD_FILL = f"SELECT patient_id, time_step, {_FORWARD_FILL_EXPRS} FROM icu_hours"
TEMPORAL_FEATURES = f"SELECT patient_id, time_step, {_TREND_EXPRS} FROM icu_hours"
APPLY_STORED_PREPROCESSING = serving_features_sql("icu_hours")

PREPROCESSING_DECISIONS = f"""
WITH clean AS ({CLEAN_MEASUREMENTS}),
filled AS (SELECT * REPLACE ({_FORWARD_FILL_EXPRS}) FROM clean),
raw_step AS (
    SELECT variable_name, 100.0 * count_if(value ISNULL) / count(*) AS raw_missing_pct
    FROM {unpivot_sql("icu_hours", RETAINED_VARIABLES)} GROUP BY ALL),
clean_step AS (
    SELECT variable_name, 100.0 * count_if(value ISNULL) / count(*) AS clean_missing_pct,
           min(value) AS clean_min, max(value) AS clean_max
    FROM {unpivot_sql("clean", RETAINED_VARIABLES)} GROUP BY ALL),
filled_step AS (
    SELECT variable_name, 100.0 * count_if(value ISNULL) / count(*) AS filled_missing_pct,
           median(value) AS fill_median
    FROM {unpivot_sql("filled", RETAINED_VARIABLES)} GROUP BY ALL)
SELECT variable_name, raw_missing_pct, clean_missing_pct, filled_missing_pct,
       raw_missing_pct > 95 AS drop_candidate, clean_missing_pct > 70 AS needs_indicator,
       clean_min, clean_max, fill_median
FROM raw_step JOIN clean_step USING (variable_name) JOIN filled_step USING (variable_name)
"""

SPLIT_BALANCE = """
WITH patients AS (
    SELECT split, patient_id, count(*) AS n, sum(sepsis_label) AS positives,
           arg_min(hospital, time_step) AS hospital,
           count(*) OVER (PARTITION BY patient_id) AS splits
    FROM feature_rows GROUP BY split, patient_id)
SELECT split, sum(n)::bigint AS n_rows, count(*) AS n_patients,
       100.0 * sum(positives) / sum(n) AS positive_row_pct,
       100 * avg((positives > 0)::int) AS septic_patient_pct,
       100 * avg((hospital = 'A')::int) AS hospital_a_pct,
       100 * avg((hospital = 'B')::int) AS hospital_b_pct,
       count(*) FILTER (splits > 1) AS n_shared_patients
FROM patients GROUP BY split
"""

_FEATURE_CELLS = unpivot_sql(
    "feature_rows", [*RETAINED_VARIABLES, *DERIVED_FEATURES], "split"
)

_PERCENTILES = ", ".join(
    f"quantile_cont(value, {pct / 100}) AS p{pct:02d}"
    for pct in (1, 5, 25, 50, 75, 95, 99)
)
SUMMARY_AGGREGATES = f"""
count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
{_PERCENTILES}, max(value) AS max_value
"""

SPLIT_DISTRIBUTIONS = f"""
SELECT split, variable_name, {SUMMARY_AGGREGATES} FROM {_FEATURE_CELLS} GROUP BY split, variable_name
"""

SCALING_STATISTICS = f"""
WITH described AS (
    SELECT variable_name AS feature_name, bool_and(value IN (0, 1)) AS is_binary,
           median(value) AS middle, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM {_FEATURE_CELLS} WHERE split = 'train' GROUP BY variable_name)
SELECT feature_name, is_binary, if(is_binary, 0, middle) AS center,
       if(is_binary OR iqr = 0, 1, iqr) AS spread
FROM described
"""

_SCALING_EXPRS = ", ".join(
    f"({name} - centers['{name}']) / spreads['{name}'] AS {name}"
    for name in (*RETAINED_VARIABLES, *DERIVED_FEATURES)
)

SCALE_DATASET = f"""
WITH terms AS (
    SELECT map(list(feature_name), list(center)) AS centers,
           map(list(feature_name), list(spread)) AS spreads
    FROM ({SCALING_STATISTICS}))
SELECT patient_id, hospital, time_step, split, {_SCALING_EXPRS}, sepsis_label FROM feature_rows, terms
"""

QUALITY_GATE = f"""
SELECT split, count(*) // count(DISTINCT variable_name) AS n_rows,
       count(DISTINCT variable_name) AS n_features, count(*) - count(value) AS n_null_cells,
       count(*) = count(value) AS passed
FROM {_FEATURE_CELLS} GROUP BY split
"""
