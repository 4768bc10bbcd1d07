"""DuckDB SQL implementations of the ingestion queries.

Fields are unpivoted to rows for validation, then valid lines are pivoted back to columns.
"""

from panelrisk.schema import INTEGER_COLUMNS, LABEL, VARIABLES, sql_type

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_LINES_CTE = rf"""
files AS (
    SELECT hospital, file_name, ends_with(file_name, '.psv') AS is_patient,
           [line FOR line IN regexp_split_to_array(
               regexp_replace(file_text, '^' || chr(65279), ''), '\r?\n') IF line <> ''] AS lines
    FROM patient_files),
data_lines AS (
    SELECT hospital, file_name, string_split(lines[1], '|') AS header,
           unnest(range(1, len(lines))) AS time_step, unnest(lines[2:]) AS line
    FROM files WHERE is_patient),
fields AS (
    SELECT hospital, file_name, time_step, unnest(header) AS header_name,
           nullif(nullif(unnest(string_split(line, '|')), ''), 'NaN') AS field
    FROM data_lines),
cells AS (
    SELECT *, CASE WHEN field IS NULL THEN true
                   WHEN variable_name IN {INTEGER_COLUMNS}
                   THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS int) NOTNULL
                   ELSE regexp_full_match(field, '{DECIMAL_PATTERN}') END AS readable
    FROM fields JOIN panel_variables USING (header_name)),
findings AS (
    SELECT hospital, file_name, time_step,
           arg_min(header_name, ordinal) FILTER (NOT readable) AS unreadable,
           max(try_cast(field AS int)) FILTER (variable_name = '{LABEL}') AS label
    FROM cells GROUP BY ALL),
checked AS (
    SELECT hospital, file_name, time_step, line,
           CASE WHEN len(string_split(line, '|')) <> len(header)
                THEN len(string_split(line, '|')) || ' fields under a header of ' || len(header)
                WHEN unreadable NOTNULL THEN 'not a number in ' || unreadable
                WHEN label ISNULL OR label NOT IN (0, 1) THEN 'label is not 0 or 1' END AS reason
    FROM data_lines LEFT JOIN findings USING (hospital, file_name, time_step))
"""

_PIVOT_EXPRS = ", ".join(
    f"CAST(max(field) FILTER (variable_name = '{name}') AS {sql_type(name)}) AS {name}"
    for name in (*VARIABLES, LABEL)
)

BUILD_DATASET = f"""
WITH {_LINES_CTE}
SELECT hospital || '_' || file_name[:-5] AS patient_id, hospital, time_step, {_PIVOT_EXPRS}
FROM cells JOIN checked USING (hospital, file_name, time_step)
WHERE reason IS NULL GROUP BY hospital, file_name, time_step
"""

QUARANTINED_LINES = f"""
WITH {_LINES_CTE}
SELECT hospital, file_name, time_step AS position, reason, line FROM checked WHERE reason NOTNULL
"""

FILE_AUDIT = f"""
WITH {_LINES_CTE},
counted AS (
    SELECT hospital, file_name, count(*) AS n_lines, count(reason) AS n_bad_lines
    FROM checked GROUP BY ALL),
layouts AS (
    SELECT hospital, file_name,
           ((SELECT count(*) FROM panel_variables) - count(variable_name))::int AS n_absent_columns,
           (count(*) - count(variable_name))::int AS n_unknown_columns
    FROM fields LEFT JOIN panel_variables USING (header_name)
    WHERE time_step = 1 AND header_name NOTNULL GROUP BY hospital, file_name)
SELECT hospital, file_name,
       CASE WHEN NOT is_patient THEN 'ignored' WHEN n_lines ISNULL THEN 'no_data' ELSE 'read' END
           AS status,
       n_lines, n_bad_lines, n_absent_columns, n_unknown_columns
FROM files LEFT JOIN counted USING (hospital, file_name)
LEFT JOIN layouts USING (hospital, file_name)
"""
