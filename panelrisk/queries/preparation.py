"""Splitting, sampling, cleaning and feature engineering."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from panelrisk import clinical
from panelrisk.functions.draws import DEFAULT_SEED
from panelrisk.functions.sql import literal
from panelrisk.operators import (
    cohort,
    distributions,
    missingness,
    sampling,
    scaling,
    temporal,
)
from panelrisk.operators.checks import require_complete
from panelrisk.operators.cleaning import CLINICAL_RULES, clean
from panelrisk.operators.frames import aggregate, keep, union_all
from panelrisk.operators.joins import join_patients
from panelrisk.operators.preprocessing import (
    FeatureRecipe,
    decide_preprocessing,
    indicator_name,
)
from panelrisk.operators.quantiles import distribution, value_counts
from panelrisk.plans import prepare
from panelrisk.queries.reporting import write_and_return_report
from panelrisk.schema import KEYS, LABEL, ROW_KEY, feature_columns
from panelrisk.session import run_in_parallel, scratch_folder
from panelrisk.settings import PreprocessSettings
from panelrisk.sources import storage
from panelrisk.sources.models import load_inputs
from panelrisk.sources.tables import read_features, read_panel

logger = logging.getLogger(__name__)

# Sample sizes sufficient for distribution plots and model explanations, respectively.
SAMPLE_SIZES = (200_000, 2_000)


def patient_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split patients 80/20 into train and test sets, stratified by sepsis outcome."""
    patients_df = sampling.patient_outcomes(read_panel(spark, data_dir))
    return sampling.split_patients(patients_df.drop("n_positive_rows"), seed=seed)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the composition of the train and test splits and check for patient overlap."""
    return cohort.split_balance(read_features(spark, data_dir))


def split_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature by split to detect distribution shift between train and test."""
    features_df = read_features(spark, data_dir)
    feature_cols = feature_columns(features_df)
    distribution_df = distribution(
        value_counts(features_df, feature_cols, ["split"]), ["split", "variable_name"]
    )
    return distributions.describe(distribution_df, feature_cols, by=["split"])


def negative_downsample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample the training set for hyperparameter tuning.

    Keeps the rows of all septic patients and of two non-septic patients per septic patient.
    """
    train_df = read_features(spark, data_dir, "train")
    sampled_df = sampling.downsample_negatives(
        sampling.patient_outcomes(train_df), seed=seed
    )
    return join_patients(
        keep(train_df, *ROW_KEY, LABEL), keep(sampled_df, "patient_id", "septic")
    )


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training patient to one of five folds with roughly equal row counts."""
    patients_df = sampling.patient_outcomes(read_features(spark, data_dir, "train"))
    return sampling.deal_folds(keep(patients_df, "patient_id", "n_rows"))


def row_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw one large and one small reproducible sample of the panel's key variables."""
    panel_df = keep(read_panel(spark, data_dir), *KEYS, *clinical.KEY_VARIABLES, LABEL)

    def draw_sample(size: int) -> DataFrame:
        return sampling.sample_rows(panel_df, size, seed).selectExpr(
            f"{size} AS sample_size", "*"
        )

    return union_all(run_in_parallel(spark, draw_sample, SAMPLE_SIZES))


def clean_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop unused variables, normalize FiO2 to a fraction and clip out-of-range lab values.

    The dropped columns and applied bounds are logged and written to ``cleaning.json``.
    """
    panel_df = read_panel(spark, data_dir)
    rules = CLINICAL_RULES.for_columns(panel_df.columns)
    logger.info(
        "Dropping %s; fractions %s; caps %s", rules.dropped, rules.fractions, rules.caps
    )
    output_dir = output or scratch_folder(spark, "cleaning")
    storage.write_json(spark, f"{output_dir}/cleaning.json", asdict(rules))
    return clean(panel_df, rules)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing measurements with each patient's last observed value."""
    panel_df = read_panel(spark, data_dir)
    fill_cols = feature_columns(
        panel_df.drop(*clinical.EXCLUDED, *clinical.NEVER_IMPUTED)
    )
    return temporal.forward_fill(keep(panel_df, *ROW_KEY, *fill_cols), fill_cols)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-row rolling means and hourly differences of the main vitals from raw values."""
    vitals_df = keep(read_panel(spark, data_dir), *ROW_KEY, *clinical.TREND_VITALS)
    return temporal.with_trends(vitals_df, clinical.TREND_VITALS).drop(
        *clinical.TREND_VITALS
    )


def preprocessing_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the effect of cleaning and forward-filling on each variable.

    Includes whether the variable needs a missing indicator and its imputation median.
    """
    decisions_df = decide_preprocessing(read_panel(spark, data_dir))
    return write_and_return_report(decisions_df, "preprocessing_decisions", output)


def preprocess_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: PreprocessSettings = PreprocessSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build train and test features from the raw panel, fitting on the training split only.

    The set of missing indicators depends on the data. To keep a fixed schema, the result lists each
    row's flagged variables in ``missing_flags``; the written table has a 0/1 column per indicator.
    """
    output_dir = output or scratch_folder(spark, "features")
    features_df, recipe = prepare.preprocess_panel(
        read_panel(spark, data_dir), output_dir, settings, seed
    )
    indicators = {indicator_name(name): name for name in sorted(recipe.flagged)}
    flag_exprs = [
        f"IF({flag} = 1, {literal(name)}, NULL)" for flag, name in indicators.items()
    ]
    missing_flags_expr = (
        f"concat_ws({', '.join([literal(','), *flag_exprs])}) AS missing_flags"
    )
    trend_cols = [
        name for name in recipe.features if name not in (*recipe.variables, *indicators)
    ]
    return features_df.selectExpr(
        *KEYS, "split", *recipe.variables, missing_flags_expr, *trend_cols, LABEL
    )


def apply_stored_preprocessing(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Build the serving model's features from a raw panel using its stored imputation values."""
    model_inputs = load_inputs(spark, model_location or data_dir)
    feature_cols = [model_input.name for model_input in model_inputs]
    features_df = FeatureRecipe.of_inputs(model_inputs).apply(
        read_panel(spark, data_dir)
    )
    return require_complete(keep(features_df, *ROW_KEY, *feature_cols), feature_cols)


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify binary features and compute the training median and IQR of non-binary features."""
    train_df = read_features(spark, data_dir, "train")
    return scaling.scaling_statistics(train_df, feature_columns(train_df))


def scale_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale train and test features for the linear model using training statistics."""
    output_dir = output or scratch_folder(spark, "scaled")
    return prepare.scale_features(read_features(spark, data_dir), output_dir)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null feature values per split; any null makes the table unfit for training."""
    features_df = read_features(spark, data_dir)
    return aggregate(
        missingness.missing_counts(
            features_df, feature_columns(features_df), ["split"]
        ),
        ["split"],
        "max(n_rows) AS n_rows",
        "count(*) AS n_features",
        "sum(n_missing) AS n_null_cells",
        "sum(n_missing) = 0 AS passed",
    )
