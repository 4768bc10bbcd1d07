"""The class weights query in DuckDB SQL, the only training query expressible in SQL."""

CLASS_WEIGHTS = """
WITH train AS (SELECT sepsis_label FROM feature_rows WHERE split = 'train')
SELECT sepsis_label, count(*) AS n_rows,
       (SELECT count(*) FROM train) / (2 * count(*)) AS balanced_weight,
       (SELECT count(*) FROM train WHERE sepsis_label = 0) / count(*) AS ratio_weight
FROM train GROUP BY sepsis_label
"""
