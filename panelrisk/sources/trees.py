"""Store tree ensembles as node tables so that they need not fit in a single machine's memory.

Each file in a node table holds a *group* of complete trees, about ``spark.panelrisk.modelNodes``
nodes in total. Executors cache the files on local disk, and each task loads one group at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from panelrisk.model import Node, NodeTable, StoredModel
from panelrisk.operators.frames import (
    collect_columnar,
    collect_small,
    exceeds,
    create_local_dataframe,
)
from panelrisk.session import max_model_nodes, scratch_folder
from panelrisk.sources import storage

NODE_SCHEMA = (
    "node_id bigint, root_id bigint, is_leaf boolean, feature_name string, split_value double, "
    "missing_left boolean, left_id bigint, right_id bigint, leaf_value double, cover bigint"
)

# One array per ``Node`` field, plus ``node_id``, ``parent`` (-1 for roots) and ``roots``.
TreeGroup = dict[str, np.ndarray]


def build_tree_fields(
    nodes: DataFrame, features: Sequence[str], as_table: bool = False
) -> dict[str, Any]:
    """Build the tree fields of a ``StoredModel`` from :data:`NODE_SCHEMA` rows.

    Writes a node table if ``as_table`` is set or the nodes exceed the in-memory limit.
    """
    spark = nodes.sparkSession
    if not as_table and not exceeds(nodes, max_model_nodes(spark)):
        return flatten_trees(collect_columnar(nodes, max_model_nodes(spark)), features)
    split_features = collect_small(
        nodes.filter("NOT is_leaf").select("feature_name").distinct()
    )
    _validate_split_features((name for (name,) in split_features), features)
    return {"node_table": write_node_table(nodes, scratch_folder(spark, "nodes"))}


def flatten_trees(rows: Iterable[tuple], features: Sequence[str]) -> dict[str, Any]:
    """Convert collected :data:`NODE_SCHEMA` rows to a ``StoredModel``'s ``nodes`` and ``roots``."""
    rows = sorted(rows, key=lambda row: row.node_id)
    _validate_split_features(
        (row.feature_name for row in rows if not row.is_leaf), features
    )
    feature_index = {name: index for index, name in enumerate(features)}
    node_index = {row.node_id: index for index, row in enumerate(rows)}

    def build_node(row: tuple) -> Node:
        split = (
            0 if row.is_leaf else feature_index[row.feature_name],
            row.split_value,
            row.missing_left,
        )
        return Node(
            *split,
            node_index[row.left_id],
            node_index[row.right_id],
            row.leaf_value,
            row.cover,
        )

    roots = sorted({node_index[row.root_id] for row in rows})
    return {"nodes": [build_node(row) for row in rows], "roots": roots}


def create_nodes_df(
    spark: SparkSession,
    features: Sequence[str],
    nodes: Sequence[Node],
    roots: Sequence[int],
) -> DataFrame:
    """Create a :data:`NODE_SCHEMA` DataFrame from contiguous trees, each listed root first."""
    rows = (
        (
            node_id,
            root,
            node.is_leaf,
            "" if node.is_leaf else features[node.feature],
            *node[1:],
        )
        for root, end in zip(roots, [*roots[1:], len(nodes)])
        for node_id, node in enumerate(nodes[root:end], start=root)
    )
    return create_local_dataframe(spark, rows, NODE_SCHEMA)


def write_node_table(nodes: DataFrame, path: str) -> NodeTable:
    """Write :data:`NODE_SCHEMA` rows to a new directory, one group of complete trees per file."""
    n_trees, n_nodes = nodes.selectExpr(
        "count_if(node_id = root_id)", "count(*)"
    ).first()
    n_groups = max(1, math.ceil(n_nodes / max_model_nodes(nodes.sparkSession)))
    partitioned_df = nodes.repartitionByRange(n_groups, "root_id").sortWithinPartitions(
        "node_id"
    )
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(path)
    return NodeTable(path, n_trees, n_nodes)


def read_node_table(spark: SparkSession, table: NodeTable) -> DataFrame:
    """Read a node table using :data:`NODE_SCHEMA`."""
    return spark.read.schema(NODE_SCHEMA).parquet(table.path)


def make_tree_group_loader(
    spark: SparkSession, model: StoredModel
) -> Callable[[], Iterator[TreeGroup]]:
    """Return a function that tasks call to iterate over the model's trees, one group at a time."""

    def add_parents_and_roots(nodes: TreeGroup) -> TreeGroup:
        internal_nodes = np.flatnonzero(nodes["left"] != nodes["right"])
        parent = np.full(nodes["left"].size, -1)
        parent[nodes["left"][internal_nodes]] = parent[
            nodes["right"][internal_nodes]
        ] = internal_nodes
        return nodes | {"parent": parent, "roots": np.flatnonzero(parent < 0)}

    if model.node_table is None:
        fields = {
            name: np.array(values)
            for name, values in zip(Node._fields, zip(*model.nodes))
        }
        broadcast_trees = spark.sparkContext.broadcast(
            add_parents_and_roots(fields | {"node_id": np.arange(model.n_nodes)})
        )
        return lambda: iter([broadcast_trees.value])

    features = pa.array(model.features)
    file_names = _distribute_table_files(spark, model.node_table)

    def read_tree_group(file_name: str) -> TreeGroup:
        table = pq.read_table(SparkFiles.get(file_name), use_threads=False)
        passthrough_cols = (
            "node_id",
            "split_value",
            "missing_left",
            "leaf_value",
            "cover",
        )
        nodes = {name: table[name].to_numpy() for name in passthrough_cols}
        nodes["feature"] = (
            pc.index_in(table["feature_name"], features).fill_null(0).to_numpy()
        )
        for side in ("left", "right"):
            nodes[side] = np.searchsorted(nodes["node_id"], table[f"{side}_id"])
        return add_parents_and_roots(nodes)

    return lambda: map(read_tree_group, file_names)


def _distribute_table_files(spark: SparkSession, table: NodeTable) -> list[str]:
    """Distribute the table's files to current and future executors; return their unique names."""
    paths = storage.glob_files(spark, f"{storage.escape_glob(table.path)}/part-*")
    paths_by_name = {path.rpartition("/")[2]: path for path in paths}
    for name in paths_by_name.keys() - {
        uri.rpartition("/")[2] for uri in spark.sparkContext.listFiles
    }:
        spark.sparkContext.addFile(storage.full_uri(spark, paths_by_name[name]))
    return sorted(paths_by_name)


def _validate_split_features(
    split_features: Iterable[str], features: Sequence[str]
) -> None:
    if missing_features := sorted(set(split_features) - set(features)):
        raise ValueError(
            f"The model's feature list lacks {', '.join(missing_features)}"
        )
