"""DuckDB SQL implementations of the cohort queries."""

from panelrisk.queries.preparation_sql import unpivot_sql


def histogram_sql(subquery: str, keys: str, bins: int) -> str:
    """Build SQL for an equal-width histogram of the ``value`` column, grouped by ``keys``."""
    return f"""
    WITH present AS (SELECT * FROM {subquery} WHERE value NOTNULL),
    ranges AS (
        SELECT {keys}, count(*) AS total,
               min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
               max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM present GROUP BY {keys}),
    occupied AS (
        SELECT {keys}, least(floor({bins} * (value - lo) / (hi - lo)), {bins - 1})::int AS bin_no,
               count(*) AS found
        FROM present JOIN ranges USING ({keys}) GROUP BY ALL)
    SELECT {keys}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high, coalesce(found, 0) AS n,
           coalesce(found, 0) / (total * (hi - lo) / {bins}) AS density
    FROM (SELECT *, unnest(range({bins}))::int AS bin_no FROM ranges)
    LEFT JOIN occupied USING ({keys}, bin_no)"""


PATIENT_ROLLUP = """
SELECT patient_id, arg_min(hospital, time_step) AS hospital, count(*) AS n_rows,
       count(*) FILTER (sepsis_label = 1) AS n_positive_rows,
       min(sepsis_label) AS min_label, max(sepsis_label) AS max_label,
       min(time_step) AS first_step, max(time_step) AS last_step,
       min(iculos) AS min_iculos, max(iculos) AS max_iculos,
       min(time_step) FILTER (sepsis_label = 1) AS onset_step,
       min(iculos) FILTER (sepsis_label = 1) AS onset_iculos
FROM icu_hours GROUP BY patient_id
"""

PATIENTS = f"(SELECT *, max_iculos AS peak_iculos, max_label AS septic FROM ({PATIENT_ROLLUP}))"

_STATISTICS = """
count(value) AS n_patients, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
max(value) AS max_value
"""

PANEL_SUMMARY = """
SELECT coalesce(hospital, 'ALL') AS hospital, count(*) AS n_rows,
       count(DISTINCT patient_id) AS n_patients,
       count(*) FILTER (sepsis_label = 1) AS n_positive_rows,
       100 * avg(sepsis_label) AS positive_row_pct
FROM icu_hours GROUP BY ROLLUP (icu_hours.hospital)
"""

PATIENT_TIMELINE = f"""
SELECT icu_hours.*, n_rows, first_step, last_step, onset_step
FROM icu_hours JOIN {PATIENTS} USING (patient_id)
WHERE patient_id = (SELECT min(patient_id) FROM icu_hours WHERE sepsis_label = 1)
"""

STAY_LENGTH_STATS = f"""
SELECT variable_name AS measure, count(*) AS n_values, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean, median(value) AS median
FROM ({unpivot_sql(PATIENTS, ["n_rows"])} UNION ALL {unpivot_sql("icu_hours", ["iculos"])})
GROUP BY variable_name
"""

STAY_LENGTH_TAILS = f"""
WITH checked AS (
    SELECT patient_id, n_rows, count(*) OVER () AS patients,
           round(quantile_cont(n_rows, 0.01) OVER (), 9) AS low,
           round(quantile_cont(n_rows, 0.99) OVER (), 9) AS high
    FROM {PATIENTS})
SELECT patient_id, n_rows, if(n_rows < low, 'short', 'long') AS tail,
       if(n_rows < low, low, high) AS cutoff, 100.0 * count(*) OVER () / patients AS tails_pct
FROM checked WHERE n_rows < low OR n_rows > high
"""

STAY_BY_OUTCOME = f"""
SELECT septic, variable_name AS measure, {_STATISTICS}
FROM {unpivot_sql(PATIENTS, ["n_rows", "peak_iculos"], "septic")} GROUP BY septic, variable_name
"""

ONSET_SUMMARY = f"""
SELECT variable_name AS measure, {_STATISTICS}
FROM {unpivot_sql(PATIENTS, ["onset_step", "onset_iculos"])} GROUP BY variable_name
"""

CLASS_BALANCE = f"""
WITH cases AS (
    SELECT 'row' AS case_level, sepsis_label AS actual FROM icu_hours
    UNION ALL SELECT 'patient', septic FROM {PATIENTS})
SELECT case_level, label, count(*) FILTER (actual = label) AS n_cases,
       100 * avg((actual = label)::int) AS pct
FROM (SELECT *, unnest([0, 1]) AS label FROM cases) GROUP BY case_level, label
"""

HOSPITAL_SUMMARY = """
WITH patients AS (
    SELECT hospital, patient_id, count(*) AS n, max(iculos) AS peak, max(sepsis_label) AS septic
    FROM icu_hours GROUP BY ALL)
SELECT hospital, sum(n)::bigint AS n_rows, count(*) AS n_patients,
       count(*) FILTER (septic = 1) AS n_septic, count(*) FILTER (septic = 0) AS n_other,
       100 * avg(septic) AS septic_pct, 100 * avg(1 - septic) AS other_pct,
       avg(peak) AS mean_peak_iculos, median(peak) AS median_peak_iculos,
       avg(n) AS mean_length, median(n) AS median_length
FROM patients GROUP BY hospital
"""

LABEL_TRAJECTORIES = f"""
SELECT CASE WHEN max_label = 0 THEN 'always_negative' WHEN min_label = 1 THEN 'always_positive'
            ELSE 'mixed' END AS trajectory,
       count(*) AS n_patients, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {PATIENTS} GROUP BY trajectory
"""

_STAY_MEASURES = unpivot_sql(PATIENTS, ["n_rows", "peak_iculos", "onset_iculos"])

STAY_HISTOGRAMS = f"""
SELECT variable_name AS measure, bin_no, bin_low, bin_high, n AS n_patients
FROM ({histogram_sql(_STAY_MEASURES, "variable_name", 50)})
"""
