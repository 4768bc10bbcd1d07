"""Fit a single model, score data with it, and convert it to a ``StoredModel``."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.draws import DEFAULT_SEED
from panelrisk.functions.sql import without_whole_stage_codegen, literal, quoted
from panelrisk.learning.binning import bin_rows
from panelrisk.learning.design import (
    DesignMatrix,
    ModelInputs,
    get_context_columns,
    build_design_matrix,
)
from panelrisk.learning.ensembles import FittedTrees, TreeEnsemble
from panelrisk.learning.learners import Hyperparameters, Learner
from panelrisk.model import (
    CHANCE,
    LINEAR,
    SUPPLIED,
    TREE_MEAN,
    TREE_SUM,
    ModelInput,
    StoredModel,
)
from panelrisk.operators.scaling import Scaler
from panelrisk.operators.scoring import (
    random_baseline_score,
    positive_class_probability,
    with_probability,
)
from panelrisk.schema import LABEL, feature_columns, require_columns
from panelrisk.session import max_model_nodes, scratch_folder
from panelrisk.sources.trees import create_nodes_df, build_tree_fields


@dataclass(frozen=True)
class FittedModel:
    """A fitted model with the inputs and hyperparameters used to train it."""

    learner: Learner
    choices: Hyperparameters
    inputs: ModelInputs
    model: Model | FittedTrees

    def predict(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Score unscaled rows; return context and ``carry`` columns, ``y_true`` and ``y_prob``."""
        if not isinstance(self.model, FittedTrees):
            return self.predict_assembled(self.inputs.assemble(df, carry))
        require_columns(df, self.inputs.features, "The model's input")
        feature_exprs = map(self.inputs.scaler.expression, self.inputs.features)
        return self._predict_by_trees(
            df, [*get_context_columns(df), *carry], feature_exprs
        )

    def predict_assembled(self, df: DataFrame) -> DataFrame:
        """Score design matrix rows whose features are already assembled."""
        passthrough_cols = [name for name in df.columns if name != "features"]
        if isinstance(self.model, FittedTrees):
            first, *rest = (
                f"features[{index}]" for index in range(len(self.inputs.features))
            )
            return self._predict_by_trees(
                df, passthrough_cols, [without_whole_stage_codegen(first), *rest]
            )
        scored_df = self.model.transform(df).select(
            *passthrough_cols, positive_class_probability().alias("y_prob")
        )
        return scored_df.withColumnRenamed(LABEL, "y_true")

    def coefficients(self) -> dict[str, float]:
        """Return a linear model's coefficient for each scaled feature."""
        return self._by_feature(self.model.coefficients)

    def importances(self) -> dict[str, float]:
        """Return a tree model's feature importances as fractions of the total gain."""
        return self._by_feature(self.model.featureImportances)

    def to_stored(self, spark: SparkSession, as_table: bool = False) -> StoredModel:
        """Convert to a ``StoredModel``, which can be saved and scores unscaled rows.

        Trees are kept in a node table if they exceed the node limit or ``as_table`` is set.
        """
        kind = self.learner.kind
        features = self.inputs.features
        scaling = self.inputs.scaler.terms
        weights = self.coefficients() if kind == LINEAR else {}
        inputs = [
            ModelInput(
                name, None, *scaling.get(name, (0.0, 1.0)), weights.get(name, 0.0)
            )
            for name in features
        ]
        metadata = {"settings": {**self.learner.defaults, **self.choices}}
        if kind == LINEAR:
            fields = {"base_margin": self.model.intercept}
        elif kind == SUPPLIED:
            fields = {"classifier": scratch_folder(spark, "classifier")}
            PipelineModel([self.model]).save(fields["classifier"])
        else:
            fields, metadata["importances"] = self.model.fields, self.importances()
            if "nodes" in fields and (
                as_table or len(fields["nodes"]) > max_model_nodes(spark)
            ):
                fields = build_tree_fields(
                    create_nodes_df(spark, features, **fields), features, as_table
                )
        return StoredModel(self.learner.name, kind, inputs, metadata=metadata, **fields)

    def _predict_by_trees(
        self, df: DataFrame, kept: Sequence[str], values: Iterable[str]
    ) -> DataFrame:
        model = self.to_stored(df.sparkSession)
        feature_cols = (
            F.expr(expr).alias(name) for expr, name in zip(values, model.features)
        )
        input_df = df.select(F.struct(*map(quoted, kept)).alias("_row"), *feature_cols)
        scored_df = with_probability(input_df, model, "y_prob").select(
            "_row.*", "y_prob"
        )
        return scored_df.withColumnRenamed(LABEL, "y_true")

    def _by_feature(self, vector) -> dict[str, float]:
        return dict(zip(self.inputs.features, vector.toArray().tolist(), strict=True))


def get_model_inputs(
    learner: Learner, features: Sequence[str], scaler: Scaler
) -> ModelInputs:
    """Return the feature selection and scaling for ``learner``."""
    selected = tuple(name for name in features if name not in learner.excluded)
    is_tree_model = learner.kind in (TREE_MEAN, TREE_SUM)
    return ModelInputs(selected, scaler if learner.scaled else Scaler(), is_tree_model)


def fit_scaler_if_needed(learners: Sequence[Learner], train: DataFrame) -> Scaler:
    """Fit a scaler on ``train`` if any learner needs one; otherwise return a no-op scaler."""
    needs_scaling = any(learner.scaled for learner in learners)
    return Scaler.fit(train, feature_columns(train)) if needs_scaling else Scaler()


def prepare_estimator(
    learner: Learner,
    choices: Hyperparameters,
    design: DesignMatrix,
    seed: int,
    held_out: int | None = None,
) -> tuple[Estimator | TreeEnsemble, tuple[float, float]]:
    """Return the estimator used by :func:`fit` and the class weights for labels 0 and 1."""
    n_neg, n_pos = design.counts_without(held_out)
    neg_weight, pos_weight = weights = learner.weights(n_neg, n_pos)
    return (
        learner.estimator(choices, neg_weight * n_neg + pos_weight * n_pos, seed),
        weights,
    )


def fit(
    learner: Learner,
    choices: Hyperparameters,
    design: DesignMatrix,
    seed: int,
    held_out: int | None = None,
) -> FittedModel:
    """Fit on all folds except ``held_out``, computing class weights from the training folds."""
    estimator, (neg_weight, pos_weight) = prepare_estimator(
        learner, choices, design, seed, held_out
    )
    train_df = design.without(held_out)
    if isinstance(estimator, TreeEnsemble):
        class_stats = design.counts_without(held_out), (neg_weight, pos_weight)
        binned = bin_rows(
            train_df, design.inputs.features, *class_stats, estimator.getMaxBins(), seed
        )
        model = estimator.grow(train_df.sparkSession, binned)
    else:
        weight_expr = (
            f"IF({LABEL} = 1, {literal(pos_weight)}, {literal(neg_weight)}) AS weight"
        )
        model = estimator.fit(train_df.selectExpr(LABEL, "features", weight_expr))
    return FittedModel(learner, choices, design.inputs, model)


def fit_all_rows(
    learner: Learner, train: DataFrame, seed: int = DEFAULT_SEED, **choices: float | str
) -> FittedModel:
    """Fit on all rows and features of ``train``. ``choices`` override the learner's defaults."""
    inputs = get_model_inputs(
        learner, feature_columns(train), fit_scaler_if_needed([learner], train)
    )
    class_counts = train.selectExpr(
        f"count_if({LABEL} <> 1)", f"count_if({LABEL} = 1)"
    ).first()
    return fit(
        learner, choices, build_design_matrix(train, inputs, {0: class_counts}), seed
    )


def positive_rate(train: DataFrame) -> float:
    """Return the fraction of rows with a positive label."""
    (rate,) = train.selectExpr(f"avg(int({LABEL} = 1))").first()
    if rate is None:
        raise ValueError("There are no training rows")
    return rate


def predict_random_baseline(
    df: DataFrame, rate: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate random baseline scores that are 1 with probability ``rate``, a SQL expression."""
    scored_df = df.selectExpr(
        *get_context_columns(df), f"{random_baseline_score(rate, seed)} AS y_prob"
    )
    return scored_df.withColumnRenamed(LABEL, "y_true")


def build_random_baseline_model(
    name: str, rate: float, seed: int = DEFAULT_SEED
) -> StoredModel:
    """Build a ``StoredModel`` equivalent to :func:`predict_random_baseline`."""
    margin = (
        math.log(rate / (1 - rate))
        if 0 < rate < 1
        else math.copysign(math.inf, rate - 0.5)
    )
    return StoredModel(name, CHANCE, base_margin=margin, metadata={"seed": seed})
