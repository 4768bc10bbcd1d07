"""The missingness, distribution and outlier queries in DuckDB SQL."""

from panelrisk.clinical import (
    COHORT_VARIABLES,
    KEY_VARIABLES,
    LABEL_BOX_VARIABLES,
    PLAUSIBLE_RANGES,
)
from panelrisk.queries.cohort_sql import PATIENTS, histogram_sql
from panelrisk.queries.correlation_sql import spearman_sql
from panelrisk.queries.preparation_sql import SUMMARY_AGGREGATES, unpivot_sql
from panelrisk.schema import LABEL, VARIABLES

_HOURS = "(SELECT *, max(sepsis_label) OVER (PARTITION BY patient_id) AS septic FROM icu_hours)"
_CELLS = unpivot_sql(_HOURS, VARIABLES, "hospital, septic, sepsis_label")
_MISSING_PCT = "100 * avg((value ISNULL)::int)"
_IS_OUTLIER = (
    "value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9"
)


def _ranked_gaps_sql(
    source_sql: str, left_col: str, right_col: str, partition_clause: str = ""
) -> str:
    return f"""
    SELECT *, abs({left_col} - {right_col}) AS gap,
           row_number() OVER ({partition_clause} ORDER BY round(gap, 6) DESC NULLS LAST, variable_name)::int
               AS gap_rank
    FROM ({source_sql})"""


def _with_quartiles(relation: str, group_keys: str) -> str:
    return f"""(
    SELECT * FROM {relation} JOIN (
        SELECT {group_keys}, quantile_cont(value, 0.25) AS q1, median(value) AS median,
               quantile_cont(value, 0.75) AS q3
        FROM {relation} GROUP BY {group_keys}) USING ({group_keys}))"""


MISSING_PROFILE = f"""
SELECT variable_name, count(*) - count(value) AS n_missing,
       100.0 * n_missing / count(*) AS missing_pct,
       missing_pct <= 5 AS nearly_complete, missing_pct > 95 AS drop_candidate,
       CASE WHEN missing_pct >= 90 THEN 'discard' WHEN missing_pct >= 60 THEN 'study'
            WHEN missing_pct >= 30 THEN 'impute_with_indicator' WHEN missing_pct > 0 THEN 'impute'
            ELSE 'complete' END AS advice,
       row_number() OVER (ORDER BY n_missing DESC, variable_name)::int AS missing_rank
FROM {_CELLS} GROUP BY variable_name
"""

MISSING_BY_FAMILY = f"""
SELECT family_name, count(*) AS n_variables, avg(missing_pct) AS mean_missing_pct
FROM ({MISSING_PROFILE}) JOIN panel_variables USING (variable_name) GROUP BY family_name
"""

MISSING_BY_HOSPITAL = _ranked_gaps_sql(
    f"""SELECT variable_name, {_MISSING_PCT} FILTER (hospital = 'A') AS missing_pct_a,
               {_MISSING_PCT} FILTER (hospital = 'B') AS missing_pct_b
        FROM {_CELLS} GROUP BY variable_name""",
    "missing_pct_a",
    "missing_pct_b",
)

MISSING_BY_OUTCOME = _ranked_gaps_sql(
    f"""SELECT variable_name, {_MISSING_PCT} FILTER (septic = 1) AS missing_pct_septic,
               {_MISSING_PCT} FILTER (septic = 0) AS missing_pct_other
        FROM {_CELLS} GROUP BY variable_name""",
    "missing_pct_septic",
    "missing_pct_other",
)

MISSING_OVER_TIME = f"""
WITH phases(interval_no, step_interval, low, high) AS (VALUES
    (1, '1-12', 1, 12), (2, '13-24', 13, 24), (3, '25-48', 25, 48), (4, '49-72', 49, 72),
    (5, '73-120', 73, 120), (6, '>120', 121, 9223372036854775807)),
hours AS (
    SELECT time_step, 2.5::double * ({" + ".join(f"({v} ISNULL)::int" for v in VARIABLES)}) AS pct
    FROM icu_hours)
SELECT interval_no, step_interval, count(pct) AS n_rows, avg(pct) AS mean_missing_pct,
       median(pct) AS median_missing_pct
FROM phases LEFT JOIN hours ON time_step BETWEEN low AND high GROUP BY interval_no, step_interval
"""

DESCRIBE_VARIABLES = f"""
SELECT variable_name, family_name, {SUMMARY_AGGREGATES}
FROM {_CELLS} JOIN panel_variables USING (variable_name) GROUP BY variable_name, family_name
"""

VARIABILITY = f"""
SELECT variable_name, count(DISTINCT value) AS n_distinct, stddev_samp(value) AS std,
       100.0 * max(repeats) / nullif(count(value), 0) AS top_share_pct,
       n_distinct <= 2 OR top_share_pct >= 95 AS near_constant
FROM (SELECT *, count(value) OVER (PARTITION BY variable_name, value) AS repeats FROM {_CELLS})
GROUP BY variable_name
"""

VARIABLE_SKEWNESS = f"""
SELECT *, row_number() OVER (ORDER BY round(abs(skewness), 6) DESC NULLS LAST, variable_name)::int
              AS skew_rank
FROM (
    SELECT variable_name, count(value) AS n_values,
           CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0
                ELSE skewness(value) END AS skewness
    FROM {unpivot_sql("icu_hours", KEY_VARIABLES)} GROUP BY variable_name)
"""

VARIABLE_HISTOGRAMS = f"""
SELECT variable_name, bin_no, bin_low, bin_high, n AS n_values
FROM ({histogram_sql(unpivot_sql("icu_hours", KEY_VARIABLES), "variable_name", 50)})
"""

MEDIAN_GAPS = _ranked_gaps_sql(
    " UNION ALL ".join(
        f"""SELECT '{comparison}' AS comparison, variable_name,
                   median(value) FILTER ({first_filter}) AS median_first,
                   median(value) FILTER ({second_filter}) AS median_second
            FROM {_CELLS} WHERE variable_name IN {variables} GROUP BY variable_name"""
        for comparison, first_filter, second_filter, variables in (
            ("hospital", "hospital = 'A'", "hospital = 'B'", COHORT_VARIABLES),
            ("outcome", "septic = 0", "septic = 1", COHORT_VARIABLES),
            ("label", "sepsis_label = 0", "sepsis_label = 1", KEY_VARIABLES),
        )
    ),
    "median_first",
    "median_second",
    "PARTITION BY comparison",
)

BOX_STATS = f"""
WITH plotted AS (
    SELECT 'label' AS comparison, variable_name, sepsis_label::text AS group_name, value
    FROM {_CELLS} WHERE variable_name IN {LABEL_BOX_VARIABLES}
    UNION ALL
    SELECT 'hospital', variable_name, hospital, value FROM {_CELLS} WHERE variable_name IN (
        SELECT variable_name FROM ({MEDIAN_GAPS}) WHERE comparison = 'hospital' AND gap_rank <= 4)
    UNION ALL
    SELECT 'outcome', 'peak_iculos', septic::text, peak_iculos FROM {PATIENTS})
SELECT comparison, variable_name, group_name, count(*) AS n_values,
       least(q1, min(value) FILTER (NOT ({_IS_OUTLIER}))) AS whisker_low, q1, median, q3,
       greatest(q3, max(value) FILTER (NOT ({_IS_OUTLIER}))) AS whisker_high,
       count(*) FILTER ({_IS_OUTLIER}) AS n_outliers
FROM {_with_quartiles("plotted", "comparison, variable_name, group_name")}
WHERE value NOTNULL GROUP BY comparison, variable_name, group_name, q1, median, q3
"""

_ALL_OUTLIERS = f"""
SELECT variable_name, count(value) AS n_values, q1, q3, q1 - 1.5 * (q3 - q1) AS fence_low,
       q3 + 1.5 * (q3 - q1) AS fence_high, count(*) FILTER ({_IS_OUTLIER}) AS n_outliers,
       100.0 * n_outliers / nullif(n_values, 0) AS outlier_pct
FROM {_with_quartiles(unpivot_sql("icu_hours", VARIABLES), "variable_name")}
GROUP BY variable_name, q1, q3
"""

IQR_OUTLIERS = (
    f"SELECT * FROM ({_ALL_OUTLIERS}) WHERE variable_name IN {tuple(PLAUSIBLE_RANGES)}"
)

RANGE_VIOLATIONS = f"""
WITH ranges(variable_name, low, high) AS (
    VALUES {", ".join(str((name, *bounds)) for name, bounds in PLAUSIBLE_RANGES.items())})
SELECT variable_name, low::double AS range_low, high::double AS range_high,
       count(value) AS n_values,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above,
       100.0 * (n_below + n_above) / nullif(n_values, 0) AS violation_pct
FROM ranges JOIN {_CELLS} USING (variable_name) GROUP BY variable_name, low, high
"""

OUTLIER_ADVICE = f"""
SELECT variable_name, outlier_pct, violation_pct,
       CASE WHEN violation_pct > 0 THEN 'review' WHEN outlier_pct >= 10 THEN 'scale_or_clip'
            WHEN outlier_pct > 0 THEN 'keep' ELSE 'clean' END AS advice
FROM ({IQR_OUTLIERS}) JOIN ({RANGE_VIOLATIONS}) USING (variable_name)
"""

EXPLORATORY_REPORT = f"""
SELECT variable_name, family_name, described.n_values, missing_pct, gap AS hospital_gap, mean,
       p50 AS median, outlier_pct, rho AS label_rho
FROM ({DESCRIBE_VARIABLES}) described
JOIN ({MISSING_PROFILE}) USING (variable_name)
JOIN ({MISSING_BY_HOSPITAL}) USING (variable_name)
JOIN ({_ALL_OUTLIERS}) USING (variable_name)
JOIN ({spearman_sql([(name, LABEL) for name in VARIABLES])}) ON variable_a = variable_name
"""
