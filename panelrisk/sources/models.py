"""Save, load and publish models.

A model is stored in either a *bundle*, a directory with one ``model.json``, or a *registry*, a
directory with the tables ``model_cards``, ``model_inputs`` and ``tree_nodes`` for several models.
Each save writes a bundle's node table or classifier to a new subdirectory. The ``model.json`` that
references it is written last, so overwriting a bundle never pairs new trees with a stale threshold.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.alerts import DEFAULT_THRESHOLD
from panelrisk.functions.sql import literal
from panelrisk.model import (
    KINDS,
    TREE_MEAN,
    TREE_SUM,
    ModelInput,
    Node,
    NodeTable,
    StoredModel,
)
from panelrisk.operators.frames import collect_small
from panelrisk.session import run_in_parallel
from panelrisk.sources import storage, trees
from panelrisk.sources.tables import read_table, table_path

# Default registry model for serving requests.
SERVING_MODEL = "boosted"

_BUNDLE_FILE = "model.json"
_REGISTRY_SCHEMAS = {
    "model_cards": "model_name string, model_kind string, threshold double, base_margin double",
    "model_inputs": "model_name string, feature_name string, ordinal bigint, fill_value double, "
    "center double, spread double, weight double",
    "tree_nodes": f"model_name string, {trees.NODE_SCHEMA}",
}


def save_bundle(spark: SparkSession, model: StoredModel, folder: str) -> None:
    """Save a self-contained model bundle, including inputs, scaling, threshold and metadata."""
    manifest = vars(model) | {"inputs": [item._asdict() for item in model.inputs]}
    if model.node_table:
        subdir = f"nodes-{uuid.uuid4().hex}"
        nodes_df = trees.read_node_table(spark, model.node_table)
        saved_table = trees.write_node_table(nodes_df, f"{folder}/{subdir}")
        manifest["node_table"] = saved_table._asdict() | {"path": subdir}
    if model.classifier:
        manifest["classifier"] = subdir = f"classifier-{uuid.uuid4().hex}"
        PipelineModel.load(model.classifier).save(f"{folder}/{subdir}")
    storage.write_json(spark, f"{folder}/{_BUNDLE_FILE}", manifest, indent=None)


def load_bundle(spark: SparkSession, folder: str) -> StoredModel:
    """Load a bundle, failing on a missing model, a missing feature list or a wrong node count."""
    fields = storage.read_json(spark, f"{folder}/{_BUNDLE_FILE}")
    fields["inputs"] = [ModelInput(**item) for item in fields.get("inputs", ())]
    fields["nodes"] = [Node(*node) for node in fields.get("nodes", ())]
    if table := fields.get("node_table"):
        fields["node_table"] = table = NodeTable(
            **table | {"path": f"{folder}/{table['path']}"}
        )
        if trees.read_node_table(spark, table).count() != table.n_nodes:
            raise ValueError(
                f"{table.path} does not hold the model's {table.n_nodes} nodes"
            )
    if fields.get("classifier"):
        fields["classifier"] = f"{folder}/{fields['classifier']}"
    return StoredModel(**fields)


def publish_model(
    spark: SparkSession, model: StoredModel, folder: str, rule: Mapping[str, Any]
) -> None:
    """Publish ``model`` to the serving ``folder``, recording the selection ``rule`` as metadata."""
    save_bundle(
        spark, replace(model, metadata={**model.metadata, "selected_by": rule}), folder
    )


def load_model(
    spark: SparkSession, location: str, name: str = SERVING_MODEL
) -> StoredModel:
    """Load the bundle at ``location``, or the model ``name`` if ``location`` is a registry."""
    if storage.exists(spark, f"{location}/{_BUNDLE_FILE}"):
        return load_bundle(spark, location)
    if not storage.exists(spark, table_path(location, "model_cards")):
        raise FileNotFoundError(f"There is no model at {location}")
    models = load_registry(spark, location, name)
    if not models:
        raise ValueError(f"Model {name} has no card in {location}")
    return models[0]


def load_registry(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    kinds: Sequence[str] = KINDS,
) -> list[StoredModel]:
    """Load a registry's models of the given ``kinds``, optionally filtered by ``name``."""

    def read_rows(table: str, model_name: str | None = name) -> DataFrame:
        df = read_table(spark, folder, table, _REGISTRY_SCHEMAS[table])
        return (
            df
            if model_name is None
            else df.filter(f"model_name = {literal(model_name)}")
        )

    def build_model(card: tuple) -> StoredModel:
        inputs = _build_model_inputs(card.model_name, input_rows)
        fields = {}
        if card.model_kind in (TREE_SUM, TREE_MEAN):
            nodes_df = read_rows("tree_nodes", card.model_name).drop("model_name")
            fields = trees.build_tree_fields(nodes_df, [item.name for item in inputs])
        fields["threshold"] = (
            DEFAULT_THRESHOLD if card.threshold is None else card.threshold
        )
        return StoredModel(
            card.model_name, card.model_kind, inputs, card.base_margin, **fields
        )

    cards, input_rows = run_in_parallel(
        spark, collect_small, map(read_rows, ("model_cards", "model_inputs"))
    )
    selected_cards = (card for card in cards if card.model_kind in kinds)
    return run_in_parallel(
        spark, build_model, sorted(selected_cards, key=lambda card: card.model_name)
    )


def read_thresholds(spark: SparkSession, folder: str) -> dict[str, float]:
    """Read the non-null alert thresholds from a registry's model cards, keyed by model name."""
    cards = collect_small(
        read_table(spark, folder, "model_cards", _REGISTRY_SCHEMAS["model_cards"])
    )
    return {
        card.model_name: card.threshold for card in cards if card.threshold is not None
    }


def load_inputs(
    spark: SparkSession, location: str, name: str = SERVING_MODEL
) -> list[ModelInput]:
    """Return the ordered inputs of the model that :func:`load_model` would load."""
    if storage.exists(spark, f"{location}/{_BUNDLE_FILE}"):
        return list(load_bundle(spark, location).inputs)
    inputs_df = read_table(
        spark, location, "model_inputs", _REGISTRY_SCHEMAS["model_inputs"]
    )
    inputs = _build_model_inputs(name, collect_small(inputs_df))
    if not inputs:
        raise ValueError(f"Model {name} has no feature list in {location}")
    return inputs


def _build_model_inputs(name: str, rows: Sequence[tuple]) -> list[ModelInput]:
    return [
        ModelInput(row.feature_name, row.fill_value, row.center, row.spread, row.weight)
        for row in sorted(rows, key=lambda row: (row.ordinal, row.feature_name))
        if row.model_name == name
    ]
