"""Test that manifests match a reference Merkle tree and that audits detect every change."""

from hashlib import sha256
from itertools import batched

import numpy as np
import pytest

from panelrisk.llm import manifest
from panelrisk.llm.manifest import ManifestLayout
from panelrisk.llm.merkle_blocks import Block, node_offsets
from panelrisk.operators.frames import create_local_dataframe
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import small_limits

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof (its left and right siblings at every level)."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        groups = list(batched(level, fanout))
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, fanout) for pos in positions)
        ):
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        level, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return level[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return a sorted list of (leaf, subroot, root, proof) tuples, one per row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(row)),
    )
    groups = [
        [reference_leaf_hash(row) for row in sorted_rows if row[1] == source]
        for source in sources
    ]
    trees = [reference_merkle_tree(leaves, fanout) for leaves in groups]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return sorted(
        (leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for leaf, proof in zip(leaves, proofs)
    )


def collect_proofs(df) -> list[tuple]:
    return sorted(
        (r.leaf, r.subroot, r.root, list(map(tuple, r.proof))) for r in df.collect()
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, ties, duplicates and source sizes at or near powers of 2 and 16."""
    sizes = {
        "hot": 257,
        None: 17,
        "": 16,
        "-": 1,
        "é": 2,
        "￿": 5,
        "😀": 4,
        "Z": 1,
        "a": 33,
    }
    rows = [
        (n * 37 % 1009 - 500, source, "en", n, f"Text {n}")
        for source, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (None, "odd", None, None, None),
        (7, "odd", "", 0, ""),
        (7, "odd", "", 0, None),
    ]
    return rows + [
        (8, "odd", "xx", 1, prose(8, 100_000)),
        *[(9, "odd", "xx", 1, "copy")] * 40,
    ]


@pytest.mark.parametrize(
    ("levels", "fanout"), [(1, 2), (4, 2), (5, 2), (7, 2), (3, 3), (4, 16)]
)
def test_node_offsets_follow_van_emde_boas_layout(levels, fanout):
    def layout_nodes(depth: int, index: int, levels: int) -> list[tuple[int, int]]:
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        nodes = layout_nodes(depth, index, levels // 2)
        for subtree_index in range(
            index * fanout**top_levels, (index + 1) * fanout**top_levels
        ):
            nodes += layout_nodes(
                depth + top_levels, subtree_index, levels - top_levels
            )
        return nodes

    nodes = layout_nodes(0, 0, levels)
    offsets = [
        node_offsets(depth, np.array([index]), levels, fanout)[0]
        for depth, index in nodes
    ]
    assert offsets == list(range(len(nodes)))


def test_sparse_block_is_stored_compactly():
    assert Block.build(digest("a") * 257, 3, 16).nodes.size < 1.2 * 257


@pytest.mark.parametrize(
    "layout",
    [ManifestLayout(), ManifestLayout(fanout=2)],
    ids=["one tier", "many tiers"],
)
def test_roots_and_proofs_match_reference_tree(spark, tmp_path, layout):
    rows = make_edge_case_rows()
    records = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )
    with small_limits(spark, group_rows=30):
        written = manifest.write_manifest(records, str(tmp_path), layout)
        audited = manifest.audit(manifest.load_manifest(spark, str(tmp_path)), records)
        assert collect_proofs(audited.filter("verified")) == reference_manifest(
            rows, layout.fanout
        )
    assert (written.source_tiers, written.top_tiers) == (
        (3, 2) if layout.fanout == 2 else (1, 1)
    )
    proof_df = manifest.with_proofs(
        written, written.leaves.filter("id = 8 AND source = 'odd'")
    )
    assert proof_df.select(
        manifest.compute_root_from_proof("leaf", "proof")
    ).collect() == [(written.root,)]


def test_audit_detects_modified_deleted_added_and_duplicated_records(spark, tmp_path):
    def make_records(texts: list[tuple]):
        return create_local_dataframe(
            spark, [(key, "s", None, 1, text) for key, text in texts], DOCUMENT_SCHEMA
        )

    before = make_records(
        [(1, "kept"), (2, "Changed"), (3, "lost"), (4, "a"), (4, "b"), (None, "x")]
    )
    after = make_records(
        [(1, "kept"), (1, "kept"), (2, "changed"), (4, "a"), (4, "c"), (None, "y")]
    )
    after = after.union(make_records([(5, "added")]))
    written = manifest.write_manifest(before, str(tmp_path))
    audited = manifest.audit(written, after).collect()
    outcomes = sorted(
        (r.id or 0, r.verified, r.folded_root is not None) for r in audited
    )
    modified = (False, True)
    unchanged = (True, True)
    deleted = (False, False)
    expected = [
        (0, *modified),
        (1, *unchanged),
        (2, *modified),
        (3, *deleted),
        (4, *modified),
        (4, *unchanged),
    ]
    assert outcomes == expected
    counts = (
        manifest.diff_records(written, after).filter("id IN (1, 3, 5)").drop("leaf")
    )
    assert sorted(counts.collect()) == [(1, 1, 2), (3, 1, 0), (5, 0, 1)]
    with pytest.raises(FileExistsError):
        manifest.write_manifest(after, str(tmp_path))


@pytest.mark.parametrize(
    "rows", [[], [(1, "s", "en", 1, "x")]], ids=["empty", "single"]
)
def test_handles_empty_and_single_row_tables(spark, tmp_path, rows):
    records = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    written = manifest.write_manifest(records, str(tmp_path))
    assert written.root == (reference_leaf_hash(rows[0]) if rows else None)
    assert collect_proofs(manifest.audit(written, records)) == [
        (written.root,) * 3 + ([],)
    ] * len(rows)


def test_loading_incomplete_manifest_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        manifest.load_manifest(spark, str(tmp_path))
