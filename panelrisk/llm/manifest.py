"""A Merkle manifest of a dataset: one root hash over all records, and an inclusion proof for each.

Each source has a tree over its records, ordered by id. The roots of these trees, the *subroots*,
are the leaves of the top tree, ordered by source.

Trees are stored as aligned blocks (``merkle_blocks``). The roots of one *tier* of blocks are the
leaves of the next, so no task holds more than one block, however large a source is. Proofs are
built top-down: each block propagates its path to its child blocks. A proof is larger than most
records, so leaf proofs are built in the final task and are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.arrays import arrow_schema
from panelrisk.llm.merkle_blocks import Block
from panelrisk.llm.tables import join_sized_lookup, column
from panelrisk.operators.frames import stored, union_all
from panelrisk.operators.ordering import with_running_sums
from panelrisk.sources import storage
from panelrisk.sources.tables import table_path, write_table

_HEADER_FILE = "manifest.json"
_PROOF_TYPE = "array<struct<left: string, right: string>>"
_BLOCKS_SCHEMA = """tree string, block long, n_blocks long, root string, height int, n_leaves int,
    nodes binary"""

# A reader decodes up to a row group of blocks at once, so row groups are kept small.
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ManifestLayout:
    """The fields hashed into each leaf, the leaf sort keys, and the tree shape.

    ``block_height`` only affects how trees are stored; no digest depends on it.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    source_column: str = "source"
    fanout: int = 16
    block_height: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_height < 1:
            raise ValueError(
                "A node needs two children or more, and a block one level or more"
            )

    @property
    def block_leaves(self) -> int:
        """The number of leaves in a full block."""
        return self.fanout**self.block_height

    def leaves_of(self, records: DataFrame) -> DataFrame:
        """Return each record's ``id``, ``source`` and ``leaf`` digest.

        Each field is encoded as ``<UTF-8 byte length>:<value>``, or as ``-`` if it is null, so
        different records never serialize to the same hash input.
        """
        values = (column(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        leaf = F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )
        source = column(self.source_column).cast("string").alias("source")
        return records.select(
            column(self.id_column).alias("id"), source, leaf.alias("leaf")
        )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Its ``root`` is None if the dataset had no records."""

    spark: SparkSession
    folder: str
    layout: ManifestLayout
    root: str | None
    source_tiers: int
    top_tiers: int

    @property
    def leaves(self) -> DataFrame:
        """One row per record: ``id``, ``source``, ``leaf``, and its ``tree`` and ``position``."""
        return self.spark.read.parquet(table_path(self.folder, "leaves")).drop(
            "n_leaves"
        )

    @property
    def subroots(self) -> DataFrame:
        """One row per source: the ``subroot`` and its ``position`` in the top tree."""
        return self.spark.read.parquet(table_path(self.folder, "subroots"))

    def blocks(self, tree_kind: str, tier: int) -> DataFrame:
        """Read one tier of blocks from the ``source`` trees or the ``top`` tree."""
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(
            _tier_path(self.folder, tree_kind, tier)
        )


def write_manifest(
    records: DataFrame, folder: str, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Write the manifest of ``records`` to a new ``folder``, scanning the input once.

    Null ids and the null source sort first, and sources sort by their UTF-8 bytes. Records with the
    same id sort by leaf digest, and each duplicate row gets its own leaf. Texts are hashed in full
    regardless of length, and null hashes differently from empty. Columns outside ``layout.fields``
    are not hashed. Empty input gives a manifest with no leaves or root.

    ``manifest.json`` is written last, so an interrupted build cannot be loaded.
    """
    spark = records.sparkSession
    if storage.exists(spark, folder) and storage.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty, so no manifest is written there")
    # The tree key is never null and preserves the sort order of the sources.
    tree_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    digests = stored(layout.leaves_of(records).withColumn("tree", tree_key), "leaves")
    leaves = write_table(
        _with_leaf_positions(digests, ["id", "leaf"]), folder, "leaves"
    )
    subroots, source_tiers = _write_trees(leaves, folder, "source", layout)

    top_leaves = subroots.selectExpr(
        "'' AS tree", "tree AS source_tree", "tier", "root AS subroot"
    )
    top_leaves = write_table(
        _with_leaf_positions(top_leaves, ["source_tree"]), folder, "subroots"
    )
    root_df, top_tiers = _write_trees(
        top_leaves.selectExpr("*", "subroot AS leaf"), folder, "top", layout
    )

    root = root_df.agg(F.max("root")).first()[0]
    header = {"root": root, "source_tiers": source_tiers, "top_tiers": top_tiers}
    storage.write_json(
        spark, f"{folder}/{_HEADER_FILE}", header | {"layout": asdict(layout)}
    )
    return load_manifest(spark, folder)


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load the manifest in ``folder``, failing if it is missing or incomplete."""
    header = storage.read_json(spark, f"{folder}/{_HEADER_FILE}")
    return Manifest(
        spark, folder, **header | {"layout": ManifestLayout(**header["layout"])}
    )


def with_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to any subset of ``manifest.leaves``.

    A proof has one step per level, from the leaf through its subroot to the root. Each step holds
    the hex digests of the ``left`` and ``right`` siblings.
    """
    empty_proof = f"cast(array() AS {_PROOF_TYPE}) AS above"
    top_root_proof = manifest.blocks("top", manifest.top_tiers - 1).selectExpr(
        "tree",
        f"{manifest.top_tiers - 1} AS tier",
        "string(NULL) AS subroot",
        empty_proof,
    )
    subroots = manifest.subroots.withColumnRenamed("subroot", "own")
    subroot_proofs = _build_proofs(
        manifest, "top", manifest.top_tiers, top_root_proof, subroots
    ).selectExpr("source_tree AS tree", "tier", "own AS subroot", "proof AS above")
    leaf_proofs = _build_proofs(
        manifest,
        "source",
        manifest.source_tiers,
        stored(subroot_proofs, "crowns"),
        leaves,
    )
    return leaf_proofs.withColumn("root", F.lit(manifest.root).cast("string"))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, without reading the manifest."""
    return F.aggregate(
        proof,
        column(leaf),
        lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256),
    )


def audit(manifest: Manifest, records: DataFrame) -> DataFrame:
    """Verify a copy of the dataset against the manifest, returning one row per leaf.

    The result has the columns of :func:`with_proofs`, plus ``found`` (the digest of the record
    matched to the leaf), ``folded_root`` (the root recomputed from that digest) and ``verified``.

    A leaf is matched to an unchanged record if one exists, and otherwise to the unlisted record
    with the same id and the smallest digest. With no match, ``found`` and ``folded_root`` are null.
    One copy of a duplicated row verifies all its leaves; :func:`diff_records` compares duplicate
    counts and lists added records.
    """
    diff_df = stored(
        _compare(manifest, records).filter("n_listed = 0 OR n_found = 0"), "changes"
    )
    diff_df = diff_df.withColumn("id", F.struct("id"))
    unlisted_df = (
        diff_df.filter("n_listed = 0")
        .groupBy("id")
        .agg(F.min("leaf").alias("stand_in"))
    )
    missing_df = join_sized_lookup(
        diff_df.filter("n_found = 0"), unlisted_df, ["id"], ["leaf"], "left"
    )
    changes_df = missing_df.selectExpr("leaf", "stand_in", "true AS is_lost")
    reconciled_df = join_sized_lookup(
        manifest.leaves, changes_df, ["leaf"], ["position"], "left"
    ).selectExpr("* EXCEPT (stand_in, is_lost)", "IF(is_lost, stand_in, leaf) AS found")
    audit_df = with_proofs(manifest, reconciled_df).withColumn(
        "folded_root", compute_root_from_proof("found", "proof")
    )
    return audit_df.selectExpr("*", "folded_root <=> root AS verified")


def diff_records(manifest: Manifest, records: DataFrame) -> DataFrame:
    """Return each ``id`` and ``leaf`` whose count ``n_found`` differs from the manifest's ``n_listed``."""
    return _compare(manifest, records).filter("n_listed != n_found")


def _compare(manifest: Manifest, records: DataFrame) -> DataFrame:
    sides = {"true": manifest.leaves, "false": manifest.layout.leaves_of(records)}
    combined_df = union_all(
        df.selectExpr("id", "leaf", f"{is_listed} AS listed")
        for is_listed, df in sides.items()
    )
    counts = F.expr("count_if(listed) AS n_listed"), F.expr(
        "count_if(NOT listed) AS n_found"
    )
    return combined_df.groupBy("id", "leaf").agg(*counts)


def _tier_path(folder: str, tree_kind: str, tier: int) -> str:
    return table_path(f"{folder}/blocks", f"{tree_kind}-{tier}")


def _with_leaf_positions(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each leaf's zero-based ``position`` in its tree, and the tree's ``n_leaves``."""
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker can spread them across tasks.
    keyed_df = leaves.selectExpr(
        "*", "1L AS ones", "monotonically_increasing_id() AS arrival"
    )
    ranked_df = with_running_sums(
        keyed_df, ["tree"], [*order_by, "arrival"], ["ones"], always_slice=True
    )
    position_exprs = "ones_through - 1 AS position", "ones_total AS n_leaves"
    return ranked_df.selectExpr(*leaves.columns, *position_exprs)


def _write_trees(
    leaves: DataFrame, folder: str, tree_kind: str, layout: ManifestLayout
) -> tuple[DataFrame, int]:
    """Write the tiers bottom-up. Return each tree's ``root`` and ``tier``, and the tier count."""
    spark, roots = leaves.sparkSession, []
    for tier in count():
        path = _tier_path(folder, tree_kind, tier)
        writer = _build_blocks(leaves, layout).write
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
        roots.append(
            blocks.filter("n_blocks = 1").selectExpr("tree", "root", f"{tier} AS tier")
        )
        leaves = blocks.filter("n_blocks > 1").selectExpr(
            "tree", "block AS position", "n_blocks AS n_leaves", "root AS leaf"
        )
        if leaves.isEmpty():
            return union_all(roots), tier + 1


def _build_blocks(leaves: DataFrame, layout: ManifestLayout) -> DataFrame:
    fanout = layout.fanout
    block_height = layout.block_height
    leaves_per_block = layout.block_leaves
    schema = arrow_schema(_BLOCKS_SCHEMA)

    def build_block(group: pa.Table) -> pa.Table:
        first_row = group.slice(0, 1).to_pylist()[0]
        # A tree's blocks in one tier all have the same height, even a final single-leaf block.
        height = sum(
            fanout**level < first_row["n_leaves"] for level in range(block_height)
        )
        digests = "".join(group.sort_by("position")["leaf"].to_pylist())
        block = Block.build(digests, height, fanout)
        metadata = (
            first_row["tree"],
            first_row["block"],
            -(-first_row["n_leaves"] // leaves_per_block),
        )
        values = *metadata, block.root, height, block.n_leaves, block.nodes.tobytes()
        return pa.table([[value] for value in values], schema=schema)

    block_expr = f"position div {leaves_per_block} AS block"
    block_leaves = leaves.selectExpr("tree", block_expr, "position", "n_leaves", "leaf")
    return block_leaves.groupBy("tree", "block").applyInArrow(
        build_block, _BLOCKS_SCHEMA
    )


def _build_proofs(
    manifest: Manifest,
    tree_kind: str,
    n_tiers: int,
    root_proofs: DataFrame,
    leaves: DataFrame,
) -> DataFrame:
    """Build proofs for ``leaves``, given each tree root's tier and the proof steps ``above`` it."""
    child_proofs = []
    for tier in reversed(range(n_tiers)):
        roots = root_proofs.filter(f"tier = {tier}").selectExpr(
            "tree", "0L AS block", "subroot", "above"
        )
        blocks = manifest.blocks(tree_kind, tier).join(
            union_all([roots, *child_proofs]), ["tree", "block"]
        )
        if tier == 0:
            return _with_block_proofs(leaves, blocks, manifest.layout)
        child_blocks = manifest.blocks(tree_kind, tier - 1).filter("n_blocks > 1")
        proofs = _with_block_proofs(
            child_blocks.selectExpr("tree", "block AS position"),
            blocks,
            manifest.layout,
        )
        child_proofs = [
            proofs.selectExpr("tree", "position AS block", "subroot", "proof AS above")
        ]


def _with_block_proofs(
    leaves: DataFrame, blocks: DataFrame, layout: ManifestLayout
) -> DataFrame:
    """Add each leaf's ``subroot`` and its ``proof``: the steps within its block, then those above."""
    fanout = layout.fanout
    leaves_per_block = layout.block_leaves
    proof_schema = f"subroot string, proof {_PROOF_TYPE}"
    empty_columns = arrow_schema(proof_schema).empty_table().columns

    def append_proofs(leaf_group: pa.Table, block_group: pa.Table) -> pa.Table:
        subroots, proofs = empty_columns
        if len(leaf_group):
            (row,) = block_group.to_pylist()
            block = Block.from_bytes(
                row["nodes"], row["n_leaves"], row["height"], fanout
            )
            proofs = block.proofs(
                leaf_group["position"].to_numpy() % leaves_per_block, row["above"]
            )
            subroots = pa.repeat(block_group["subroot"][0], len(leaf_group))
        return leaf_group.append_column("subroot", subroots).append_column(
            "proof", proofs
        )

    block_leaves = leaves.withColumn(
        "block", F.expr(f"position div {leaves_per_block}")
    )
    cogrouped = block_leaves.groupBy("tree", "block").cogroup(
        blocks.groupBy("tree", "block")
    )
    return cogrouped.applyInArrow(
        append_proofs, f"{block_leaves.schema.toDDL()}, {proof_schema}"
    ).drop("block")
