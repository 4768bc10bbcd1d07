"""Robust scaling for the linear model: ``(value - median) / interquartile range``.

MLlib's ``RobustScaler`` uses approximate quartiles and zeroes out any column whose IQR is zero.
Heavily imputed laboratory values have a zero IQR, but their few observed readings carry the signal.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from panelrisk.functions.sql import literal, quoted
from panelrisk.operators.frames import aggregate, collect_small, fill_grid, with_columns
from panelrisk.operators.quantiles import QUARTILES, distribution, value_counts


def scaling_statistics(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``is_binary`` and the scaling parameters ``center`` and ``spread`` per feature.

    A feature with no values other than 0 and 1 is binary and is not scaled. An IQR of zero is
    replaced with 1.
    """
    stats_df = aggregate(
        distribution(value_counts(train_df, features)),
        ["variable_name"],
        "count_if(value NOT IN (0, 1)) AS n_other",
        *QUARTILES,
    )
    return fill_grid(
        stats_df, [], {"variable_name": features}, zeros=["n_other"]
    ).selectExpr(
        "variable_name AS feature_name",
        "n_other = 0 AS is_binary",
        "IF(n_other = 0, 0D, median) AS center",
        "IF(n_other = 0 OR q3 = q1, 1D, q3 - q1) AS spread",
    )


@dataclass(frozen=True)
class Scaler:
    """Robust scaler with ``(center, spread)`` per scaled feature. Others are cast to double."""

    terms: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler on the training data."""
        if train_df.isEmpty():
            raise ValueError("There are no training rows to learn the scaling from")
        rows = sorted(
            collect_small(
                scaling_statistics(train_df, features).filter("NOT is_binary")
            )
        )
        return cls({row.feature_name: (row.center, row.spread) for row in rows})

    def expression(self, feature: str) -> str:
        """Return the SQL expression for the scaled feature."""
        if feature not in self.terms:
            return f"double({quoted(feature)})"
        center, spread = self.terms[feature]
        return f"({quoted(feature)} - {literal(center)}) / {literal(spread)}"

    def apply(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace the ``features`` columns with their scaled values."""
        return with_columns(df, {name: self.expression(name) for name in features})
