"""Alert thresholds and risk levels. A score equal to the threshold triggers an alert."""

from collections.abc import Mapping

from panelrisk.functions.sql import look_up

DEFAULT_THRESHOLD = 0.5

# The medium risk band starts at this fraction of the threshold and ends at the threshold.
MEDIUM_RISK_SHARE = 0.75


def model_threshold_expr(thresholds: Mapping[str, float]) -> str:
    """Return SQL that looks up the threshold by ``model_name``, falling back to the default."""
    return look_up("model_name", thresholds, DEFAULT_THRESHOLD)


def risk_level(probability: str, threshold: str) -> str:
    """Return SQL that maps a probability to ``high``, ``medium`` or ``low``, preserving nulls."""
    return (
        f"CASE WHEN {probability} >= {threshold} THEN 'high' "
        f"WHEN {probability} >= {MEDIUM_RISK_SHARE}D * {threshold} THEN 'medium' "
        f"WHEN {probability} IS NOT NULL THEN 'low' END"
    )
