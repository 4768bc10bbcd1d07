"""Brute-force DuckDB SQL implementations of the correlation queries, ranking rows per pair."""

from panelrisk.clinical import CATEGORICAL, RELATED_PAIRS
from panelrisk.queries.preparation_sql import unpivot_sql
from panelrisk.schema import LABEL, VARIABLES

_ORDERED_VARIABLES = [name for name in VARIABLES if name not in CATEGORICAL]


def spearman_sql(pairs: list[tuple[str, str]]) -> str:
    """Build a Spearman query that returns ``variable_a, variable_b, n_pairs, rho`` per pair."""
    columns = sorted({name for pair in pairs for name in pair})
    return f"""
    WITH pairs(variable_a, variable_b) AS (VALUES {", ".join(map(str, pairs))}),
    cells AS MATERIALIZED (
        SELECT * FROM {unpivot_sql("icu_hours", columns, "patient_id, time_step")}
        WHERE value NOTNULL),
    together AS MATERIALIZED (
        SELECT a.variable_name AS variable_a, b.variable_name AS variable_b,
               a.value AS x, b.value AS y
        FROM cells a JOIN cells b USING (patient_id, time_step)),
    ranked AS (
        SELECT variable_a, variable_b,
               rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS x,
               rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS y
        FROM together SEMI JOIN pairs USING (variable_a, variable_b)
        WINDOW pair AS (PARTITION BY variable_a, variable_b))
    SELECT variable_a, variable_b, count(x) AS n_pairs,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rho
    FROM pairs LEFT JOIN ranked USING (variable_a, variable_b) GROUP BY variable_a, variable_b"""


def _all_pairs(columns: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]


SPEARMAN_MATRIX = spearman_sql(_all_pairs([*_ORDERED_VARIABLES, LABEL]))
SELECTED_PAIRS = spearman_sql(list(RELATED_PAIRS))

REDUNDANT_PAIRS = f"""
SELECT *, row_number() OVER (ORDER BY round(abs(rho), 9) DESC, variable_a, variable_b)::int
              AS pair_rank
FROM ({spearman_sql(_all_pairs(_ORDERED_VARIABLES))}) WHERE round(abs(rho), 9) >= 0.7
"""

LABEL_CORRELATION = f"""
SELECT variable_a AS variable_name, n_pairs, rho,
       row_number() OVER (ORDER BY round(abs(rho), 9) DESC, variable_a)::int AS strength_rank
FROM ({spearman_sql([(name, LABEL) for name in _ORDERED_VARIABLES])})
WHERE rho NOTNULL QUALIFY strength_rank <= 15
"""
