"""A fitted model as plain data, independent of the library that trained it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from panelrisk.functions.alerts import DEFAULT_THRESHOLD

LINEAR = "linear"
TREE_SUM = "tree_sum"
TREE_MEAN = "tree_mean"
CHANCE = "chance"
SUPPLIED = "supplied"
KINDS = (LINEAR, TREE_SUM, TREE_MEAN, CHANCE, SUPPLIED)


class ModelInput(NamedTuple):
    """An input feature with its scaling parameters and linear coefficient.

    ``fill_value`` is imputed until the feature is first measured.
    """

    name: str
    fill_value: float | None = None
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0


class Node(NamedTuple):
    """A tree node. ``feature`` indexes the model's inputs; ``left`` and ``right`` index its nodes.

    A value at or below ``split_value`` goes left. Both child indices of a leaf point to the leaf
    itself. ``cover`` is the number of training rows that reached the node.
    """

    feature: int
    split_value: float
    missing_left: bool
    left: int
    right: int
    leaf_value: float
    cover: float

    @property
    def is_leaf(self) -> bool:
        """Whether this is a leaf node."""
        return self.left == self.right


class NodeTable(NamedTuple):
    """A reference to a Parquet table of tree nodes written by ``sources.trees``."""

    path: str
    n_trees: int
    n_nodes: int


@dataclass(frozen=True)
class StoredModel:
    """A model with its ordered inputs and alert threshold.

    A margin ``m`` maps to the probability ``1 / (1 + exp(-m))``. Scoring depends on ``kind``:

    - ``linear``: the margin is ``base_margin`` plus each ``weight * (value - center) / spread``.
      Missing values are imputed with ``center``.
    - ``tree_sum``: the margin is ``base_margin`` plus the leaf value reached in each tree.
    - ``tree_mean``: the probability is the mean of the leaf values reached.
    - ``chance``: the score is 1 with the probability implied by ``base_margin``, and otherwise 0.
    - ``supplied``: the Spark ML pipeline saved at ``classifier`` predicts the probability from each
      ``(value - center) / spread``. Missing values are imputed with ``fill_value`` or ``center``.

    Trees are stored either inline in ``nodes`` and ``roots``, or in a ``node_table`` of any size.
    """

    name: str
    kind: str
    inputs: Sequence[ModelInput] = ()
    base_margin: float = 0.0
    nodes: Sequence[Node] = ()
    roots: Sequence[int] = ()
    threshold: float = DEFAULT_THRESHOLD
    metadata: Mapping[str, Any] = field(default_factory=dict)
    node_table: NodeTable | None = None
    classifier: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"Model {self.name} is of unknown kind {self.kind!r}")
        if self.kind != CHANCE and not self.inputs:
            raise ValueError(f"Model {self.name} has no feature list")
        if self.has_trees and not self.n_trees:
            raise ValueError(f"Model {self.name} has no trees")
        if self.kind == SUPPLIED and not self.classifier:
            raise ValueError(f"Model {self.name} has no classifier")

    @property
    def features(self) -> list[str]:
        """The input feature names, in order."""
        return [model_input.name for model_input in self.inputs]

    @property
    def has_trees(self) -> bool:
        """Whether this is a tree ensemble."""
        return self.kind in (TREE_SUM, TREE_MEAN)

    @property
    def n_trees(self) -> int:
        """The number of trees, whether stored inline or in a node table."""
        return self.node_table.n_trees if self.node_table else len(self.roots)

    @property
    def n_nodes(self) -> int:
        """The number of nodes, whether stored inline or in a node table."""
        return self.node_table.n_nodes if self.node_table else len(self.nodes)
