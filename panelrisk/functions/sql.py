"""Escaping and arithmetic helpers for Spark SQL expression strings.

Operators build their expressions as SQL strings. A panel has dozens of columns, and a string needs
one JVM call per column, whereas ``Column`` objects need several calls per operation.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

Scalar = str | int | float | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literal_array(values: Iterable[Scalar]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expr: str, values: Iterable[Scalar]) -> str:
    """Return a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{expr} IN ({literals})" if literals else "false"


def look_up(expr: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None) -> str:
    """Return a ``CASE`` expression that looks up ``expr`` in a small Python mapping."""
    if not mapping:
        return literal(default)
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expr} {branches} ELSE {literal(default)} END"


def measurement(name: str) -> str:
    """Cast a column to double and replace NaN with null, as Spark sorts NaN above all numbers."""
    return f"nanvl(double({quoted(name)}), NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, evaluating to 0 on division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for ``100 * numerator / denominator``, evaluating to null on division by zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Build a sum as a balanced expression tree, so planning stays fast with hundreds of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def without_whole_stage_codegen(expr: str) -> str:
    """Disable whole-stage codegen for a numeric expression's projection, preserving its value.

    Whole-stage codegen emits a projection as one method, and the JVM does not JIT-compile very
    large methods. Adding a lambda makes Spark split the projection into many small methods instead.
    """
    return f"({expr} + aggregate(array(0), 0, (total, term) -> total + term))"


def bucket_index(expr: str, edges: Sequence[float], offset: int = 0) -> str:
    """Return SQL that counts the ascending ``edges`` at or below ``expr`` using binary search."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    upper_expr = bucket_index(expr, edges[middle + 1 :], offset + middle + 1)
    lower_expr = bucket_index(expr, edges[:middle], offset)
    return f"IF({expr} >= {literal(edges[middle])}, {upper_expr}, {lower_expr})"


def rank_by(
    metric: str, digits: int, tiebreaker: str, partition_by: str | None = None
) -> str:
    """Return a ``row_number()`` expression ordered by ``metric`` descending, nulls last.

    The metric is rounded to ``digits`` decimals so that floating-point noise cannot break ties.
    Intended for reports with one row per variable or model; otherwise see ``operators.ordering``.
    """
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"row_number() OVER ({partition_clause}ORDER BY round({metric}, {digits}) DESC, {tiebreaker})"
