"""Scoring with a stored model. Rows are scored independently, so no shuffle is needed."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.alerts import risk_level
from panelrisk.functions.draws import DEFAULT_SEED, uniform_draw
from panelrisk.functions.sql import (
    without_whole_stage_codegen,
    literal,
    measurement,
    quoted,
    balanced_sum,
)
from panelrisk.model import CHANCE, LINEAR, SUPPLIED, TREE_MEAN, ModelInput, StoredModel
from panelrisk.operators.frames import with_columns
from panelrisk.operators.traversal import leaf_sum
from panelrisk.schema import ROW_KEY, require_columns

RESULT_COLUMNS = ("sepsis_probability", "threshold", "alert", "risk_level")

# Ensembles with up to this many nodes are compiled into the query. For larger ones, compilation
# costs more than passing the rows through an Arrow UDF.
MAX_COMPILED_NODES = 4000


def score(df: DataFrame, model: StoredModel) -> DataFrame:
    """Score each row, adding :data:`RESULT_COLUMNS` and ``model_name``."""
    constants = {
        "threshold": literal(float(model.threshold)),
        "model_name": literal(model.name),
    }
    return _with_alerts(with_columns(with_probability(df, model), constants))


def score_with_models(
    df: DataFrame,
    models: Sequence[StoredModel],
    passthrough_columns: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Score with every model in a single scan, returning one row per input row and model."""
    stack_args = []
    for index, model in enumerate(models):
        df = with_probability(df, model, f"_p{index}")
        stack_args.append(
            f"{literal(model.name)}, _p{index}, {literal(float(model.threshold))}"
        )
    stack_expr = f"stack({len(models)}, {', '.join(stack_args)})"
    stacked_df = df.selectExpr(
        *passthrough_columns,
        f"{stack_expr} AS (model_name, sepsis_probability, threshold)",
    )
    return _with_alerts(stacked_df).selectExpr(
        "model_name", *passthrough_columns, *RESULT_COLUMNS
    )


def alert_totals(scored_df: DataFrame) -> DataFrame:
    """Count the scored records and the alerts raised."""
    return scored_df.selectExpr(
        "count(alert) AS total_records", "count_if(alert) AS total_alerts"
    )


def with_probability(
    df: DataFrame, model: StoredModel, output_column: str = "sepsis_probability"
) -> DataFrame:
    """Add the predicted probability. Feature columns are matched by name and must all exist."""
    require_columns(df, model.features, f"The input of model {model.name}")
    if model.kind == CHANCE:
        keys = ROW_KEY if set(ROW_KEY) <= set(df.columns) else df.columns
        rate = _sigmoid(literal(float(model.base_margin)))
        seed = model.metadata.get("seed", DEFAULT_SEED)
        return with_columns(
            df, {output_column: random_baseline_score(rate, seed, keys)}
        )

    passthrough_columns = [quoted(name) for name in df.columns if name != output_column]
    if model.kind == SUPPLIED:
        predictions_df = PipelineModel.load(model.classifier).transform(
            _assemble_vectors(df, model)
        )
        return predictions_df.select(
            *(f"_row.{name}" for name in passthrough_columns),
            positive_class_probability().alias(output_column),
        )

    feature_exprs = (
        f"{measurement(name)} AS _x{index}" for index, name in enumerate(model.features)
    )
    if model.kind == LINEAR:
        raw_score = F.expr(_linear_sum(model))
    elif 0 < len(model.nodes) <= MAX_COMPILED_NODES:
        raw_score = F.expr(_compiled_leaf_sum(model))
    else:
        raw_score = leaf_sum(
            df.sparkSession, model, [f"_x{index}" for index in range(len(model.inputs))]
        )
    if model.kind == TREE_MEAN:
        probability = f"_total / {model.n_trees}"
    else:
        probability = _sigmoid(f"{literal(float(model.base_margin))} + _total")
    raw_scores_df = df.selectExpr(*passthrough_columns, *feature_exprs).withColumn(
        "_total", raw_score
    )
    return raw_scores_df.selectExpr(
        *passthrough_columns, f"{probability} AS {output_column}"
    )


def random_baseline_score(rate: str, seed: int, keys: Sequence[str] = ROW_KEY) -> str:
    """Return SQL for a Bernoulli(``rate``) score, independent of the row's features and label."""
    return f"IF({uniform_draw(keys, 'chance', seed)} < {rate}, 1D, 0D)"


def positive_class_probability() -> Column:
    """Extract the probability of label 1 from a Spark ML classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def _assemble_vectors(df: DataFrame, model: StoredModel) -> DataFrame:
    """Build ``features``, nesting the input in ``_row`` to avoid classifier column collisions."""

    def impute_and_scale(model_input: ModelInput) -> str:
        fill_value = literal(
            float(
                model_input.center
                if model_input.fill_value is None
                else model_input.fill_value
            )
        )
        imputed = f"coalesce({measurement(model_input.name)}, {fill_value})"
        return f"({imputed} - {literal(model_input.center)}) / {literal(model_input.spread)}"

    feature_array = F.expr(f"array({', '.join(map(impute_and_scale, model.inputs))})")
    return df.select(
        F.struct("*").alias("_row"), array_to_vector(feature_array).alias("features")
    )


def _sigmoid(margin: str) -> str:
    return f"1 / (1 + exp(-({margin})))"


def _with_alerts(scored_df: DataFrame) -> DataFrame:
    risk_expr = risk_level("sepsis_probability", "threshold")
    return with_columns(
        scored_df, {"alert": "sepsis_probability >= threshold", "risk_level": risk_expr}
    )


def _linear_sum(model: StoredModel) -> str:
    def build_term(index: int) -> str:
        model_input = model.inputs[index]
        offset = f"coalesce(_x{index} - {literal(model_input.center)}, 0D)"
        return (
            f"{literal(model_input.weight)} * {offset} / {literal(model_input.spread)}"
        )

    return without_whole_stage_codegen(
        balanced_sum([build_term(index) for index in range(len(model.inputs))])
    )


def _compiled_leaf_sum(model: StoredModel) -> str:
    def compile_node(index: int) -> str:
        node = model.nodes[index]
        if node.is_leaf:
            return literal(float(node.leaf_value))
        feature_column = f"_x{node.feature}"
        split_value = literal(float(node.split_value))
        # A comparison with null takes the else branch.
        if node.missing_left:
            return f"IF({feature_column} > {split_value}, {compile_node(node.right)}, {compile_node(node.left)})"
        return f"IF({feature_column} <= {split_value}, {compile_node(node.left)}, {compile_node(node.right)})"

    return without_whole_stage_codegen(
        balanced_sum([compile_node(root) for root in model.roots])
    )
