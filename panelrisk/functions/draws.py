"""Deterministic pseudorandom values derived from a seed and a row's key columns.

``rand()`` varies with partitioning and task retries. Hashing the keys instead makes the values
reproducible on any cluster and after executor loss.
"""

from collections.abc import Sequence

from panelrisk.functions.sql import column_list, literal

DEFAULT_SEED = 42


def uniform_draw(key_columns: Sequence[str], salt: str, seed: int) -> str:
    """Return SQL for a uniform value in [0, 1). Different salts give independent values."""
    hash_expr = f"xxhash64({literal(f'{salt}:{seed}')}, {column_list(key_columns)})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {literal(2.0**53)})"
