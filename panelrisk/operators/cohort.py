"""Cohort statistics: patient counts, length of stay, outcomes and class balance.

Most reports take ``patient_stays``, the output of :func:`summarize_stays`. All of its aggregates
are partially aggregated before the shuffle, so very long stays do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import clinical
from panelrisk.functions.sql import literal, percent
from panelrisk.operators.distributions import histogram
from panelrisk.operators.frames import aggregate, checkpoint, fill_grid, keep, union_all
from panelrisk.operators.quantiles import (
    MEAN,
    MEDIAN,
    QUARTILES,
    STD,
    distribution,
    quantile,
    value_counts,
)

# Per-stay output column -> (aggregate function, input expression).
_STAY_AGGREGATES = {
    "n_rows": ("sum", "1"),
    "n_positive_rows": ("sum", "IF(sepsis_label = 1, 1, 0)"),
    "min_label": ("min", "sepsis_label"),
    "max_label": ("max", "sepsis_label"),
    "first_step": ("min", "time_step"),
    "last_step": ("max", "time_step"),
    "min_iculos": ("min", "iculos"),
    "peak_iculos": ("max", "iculos"),
    "onset_step": ("min", "IF(sepsis_label = 1, time_step, NULL)"),
    "onset_iculos": ("min", "IF(sepsis_label = 1, iculos, NULL)"),
}

_PATIENT_STATISTICS = (
    "sum(n) AS n_patients",
    f"{MEAN} AS mean",
    f"{STD} AS std",
    "min(value) AS min_value",
    *QUARTILES,
    "max(value) AS max_value",
)


def summarize_stays(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate stay length, label range and sepsis onset per patient and ``by`` group."""
    agg_exprs = (
        f"{agg_func}({expr}) AS {name}"
        for name, (agg_func, expr) in _STAY_AGGREGATES.items()
    )
    return aggregate(panel, ["patient_id", *by], *agg_exprs)


def patient_rollup(panel: DataFrame) -> DataFrame:
    """Summarize each patient's stay, taking the hospital from their first row.

    Aggregating a string forces a sort-based aggregation, so the hospital is selected only after
    the rows have been pre-aggregated.
    """
    agg_exprs = (
        f"{agg_func}({name}) AS {name}"
        for name, (agg_func, _) in _STAY_AGGREGATES.items()
    )
    first_hospital = "min_by(hospital, first_step) AS hospital"
    merged = aggregate(
        summarize_stays(panel, ["hospital"]), ["patient_id"], first_hospital, *agg_exprs
    )
    return merged.withColumnRenamed("peak_iculos", "max_iculos")


def panel_summary(panel: DataFrame) -> DataFrame:
    """Count rows, patients and positive rows per hospital, plus an ``ALL`` total row."""
    hospital_stays = summarize_stays(panel, ["hospital"])

    def build_total_exprs(count_arg: str) -> list[str]:
        return [
            "coalesce(sum(n_rows), 0) AS n_rows",
            f"count({count_arg}) AS n_patients",
            "coalesce(sum(n_positive_rows), 0) AS n_positive_rows",
            f"{percent('sum(n_positive_rows)', 'sum(n_rows)')} AS positive_row_pct",
        ]

    overall = hospital_stays.selectExpr(
        "'ALL' AS hospital", *build_total_exprs("DISTINCT patient_id")
    )
    return aggregate(hospital_stays, ["hospital"], *build_total_exprs("*")).unionByName(
        overall
    )


def patient_timeline(panel: DataFrame, patient_id: str | None = None) -> DataFrame:
    """Return one patient's rows with their stay summary, defaulting to the first septic patient."""
    if patient_id is None:
        first_septic = (
            panel.filter("sepsis_label = 1")
            .select("patient_id")
            .orderBy("patient_id")
            .first()
        )
        patient_id = first_septic.patient_id if first_septic else None
    patient_rows = panel.filter(f"patient_id = {literal(patient_id)}")
    stay_summary = keep(
        summarize_stays(patient_rows),
        "patient_id",
        "n_rows",
        "first_step",
        "last_step",
        "onset_step",
    )
    # The summary is a single row, so it is safe to broadcast.
    return patient_rows.join(F.broadcast(stay_summary), "patient_id")


def stay_length_stats(panel: DataFrame, patient_stays: DataFrame) -> DataFrame:
    """Compute summary statistics for rows per patient, and for ICU hours across all rows."""
    counts = union_all(
        [value_counts(patient_stays, ["n_rows"]), value_counts(panel, ["iculos"])]
    )
    return aggregate(
        distribution(counts),
        ["variable_name"],
        "sum(n) AS n_values",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"{MEAN} AS mean",
        f"{MEDIAN} AS median",
    ).withColumnRenamed("variable_name", "measure")


def stay_length_tails(
    patient_stays: DataFrame, low: float = 0.01, high: float = 0.99
) -> DataFrame:
    """Return patients whose row count is strictly outside the ``low`` and ``high`` quantiles."""
    lengths = checkpoint(keep(patient_stays, "patient_id", "n_rows"))
    length_dist = distribution(value_counts(lengths, ["n_rows"]))
    cutoffs = length_dist.selectExpr(quantile(low), quantile(high)).first()
    lower_bound, upper_bound = (f"double({literal(cutoff)})" for cutoff in cutoffs)
    tail_count_expr = f"sum(IF(value < {lower_bound} OR value > {upper_bound}, n, 0))"
    (tails_pct,) = length_dist.selectExpr(percent(tail_count_expr, "sum(n)")).first()
    return lengths.filter(
        f"n_rows < {lower_bound} OR n_rows > {upper_bound}"
    ).selectExpr(
        "*",
        f"IF(n_rows < {lower_bound}, 'short', 'long') AS tail",
        f"IF(n_rows < {lower_bound}, {lower_bound}, {upper_bound}) AS cutoff",
        f"double({literal(tails_pct)}) AS tails_pct",
    )


def stay_by_outcome(patient_stays: DataFrame) -> DataFrame:
    """Summarize row count and ICU length of stay for septic and non-septic patients."""
    keys = ["max_label", "variable_name"]
    counts = value_counts(patient_stays, ["n_rows", "peak_iculos"], by=["max_label"])
    stats = aggregate(distribution(counts, keys), keys, *_PATIENT_STATISTICS)
    return stats.withColumnsRenamed({"max_label": "septic", "variable_name": "measure"})


def onset_summary(patient_stays: DataFrame) -> DataFrame:
    """Summarize onset time (the first positive label) across septic patients."""
    measures = ["onset_step", "onset_iculos"]
    onset_dist = distribution(value_counts(patient_stays, measures))
    stats = aggregate(onset_dist, ["variable_name"], *_PATIENT_STATISTICS)
    filled = fill_grid(stats, [], {"variable_name": measures}, zeros=["n_patients"])
    return filled.withColumnRenamed("variable_name", "measure")


def stay_histograms(patient_stays: DataFrame, bins: int = 50) -> DataFrame:
    """Compute patient histograms for row count, ICU length of stay and onset time."""
    counts = checkpoint(
        value_counts(patient_stays, ["n_rows", "peak_iculos", "onset_iculos"])
    )
    return histogram(counts, ["variable_name"], bins).selectExpr(
        "variable_name AS measure", "bin_no", "bin_low", "bin_high", "n AS n_patients"
    )


def class_balance(patient_stays: DataFrame) -> DataFrame:
    """Count negative and positive cases at the row level and the patient level."""
    totals = patient_stays.selectExpr(
        "coalesce(sum(n_rows), 0) AS row_cases",
        "coalesce(sum(n_positive_rows), 0) AS row_positives",
        "count(*) AS patient_cases",
        "count_if(max_label = 1) AS patient_positives",
    )
    stack_args = ", ".join(
        f"'{level}', {label}, {count_expr}, {level}_cases"
        for level in ("row", "patient")
        for label, count_expr in enumerate(
            [f"{level}_cases - {level}_positives", f"{level}_positives"]
        )
    )
    stacked = totals.selectExpr(
        f"stack(4, {stack_args}) AS (case_level, label, n_cases, total)"
    )
    return stacked.selectExpr(
        "* EXCEPT (total)", f"{percent('n_cases', 'total')} AS pct"
    )


def label_trajectories(patient_stays: DataFrame) -> DataFrame:
    """Count patients whose label is always negative, always positive or mixed."""
    totals = patient_stays.selectExpr(
        "count(*) AS total",
        "count_if(max_label = 0) AS never",
        "count_if(min_label = 1) AS always",
    )
    stack_args = "'always_negative', never, 'always_positive', always, 'mixed', total - never - always"
    stacked = totals.selectExpr(
        f"stack(3, {stack_args}) AS (trajectory, n_patients)", "total"
    )
    return stacked.filter("n_patients > 0").selectExpr(
        "trajectory", "n_patients", f"{percent('n_patients', 'total')} AS pct"
    )


def hospital_summary(panel: DataFrame) -> DataFrame:
    """Compare hospitals by size, sepsis prevalence and stay length, counting each patient once."""
    keys = ["hospital", "variable_name"]
    measures = ["n_rows", "peak_iculos", "max_label"]
    stats = aggregate(
        distribution(
            value_counts(summarize_stays(panel, ["hospital"]), measures, ["hospital"]),
            keys,
        ),
        keys,
        "sum(n) AS patients",
        "sum(bigint(value) * n) AS total",
        f"{MEAN} AS mean",
        f"{MEDIAN} AS median",
    )

    def pivot_expr(measure: str, statistic: str) -> str:
        return f"max(IF(variable_name = '{measure}', {statistic}, NULL))"

    n_patients = "max(patients)"
    n_septic = pivot_expr("max_label", "total")
    return aggregate(
        stats,
        ["hospital"],
        f"{pivot_expr('n_rows', 'total')} AS n_rows",
        f"{n_patients} AS n_patients",
        f"{n_septic} AS n_septic",
        f"{n_patients} - {n_septic} AS n_other",
        f"{percent(n_septic, n_patients)} AS septic_pct",
        f"{percent(f'{n_patients} - {n_septic}', n_patients)} AS other_pct",
        f"{pivot_expr('peak_iculos', 'mean')} AS mean_peak_iculos",
        f"{pivot_expr('peak_iculos', 'median')} AS median_peak_iculos",
        f"{pivot_expr('n_rows', 'mean')} AS mean_length",
        f"{pivot_expr('n_rows', 'median')} AS median_length",
    )


def split_balance(
    features: DataFrame, hospitals: Sequence[str] = clinical.HOSPITALS
) -> DataFrame:
    """Report each split's size, prevalence, hospital mix and patient leakage into other splits."""
    split_stays = summarize_stays(features, ["split", "hospital"]).repartition(
        "patient_id"
    )
    patients = aggregate(
        split_stays,
        ["patient_id", "split"],
        "sum(n_rows) AS length",
        "sum(n_positive_rows) AS positives",
        "min_by(hospital, first_step) AS hospital",
    ).selectExpr("*", "count(*) OVER (PARTITION BY patient_id) AS n_splits")

    def pct_expr(condition: str) -> str:
        return percent(f"count_if({condition})", "count(*)")

    return aggregate(
        patients,
        ["split"],
        "sum(length) AS n_rows",
        "count(*) AS n_patients",
        f"{percent('sum(positives)', 'sum(length)')} AS positive_row_pct",
        f"{pct_expr('positives > 0')} AS septic_patient_pct",
        *(
            f"{pct_expr(f'hospital = {literal(h)}')} AS `hospital_{h.lower()}_pct`"
            for h in hospitals
        ),
        "count_if(n_splits > 1) AS n_shared_patients",
    )
