"""Tests for manifests, proofs and versions against reference Merkle trees that are fully rebuilt for every change."""

import hashlib
import itertools
import zlib

import pytest
from pyspark.sql import functions as F

from strandline.llm.manifest import (
    TreeShape,
    apply_edits,
    audit_manifest,
    build_manifest,
    diff_manifest,
    build_edits,
    compute_root_from_proof,
    fork_per_edit,
    nodes,
    build_proofs,
    verify,
)
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows

METADATA_COLUMNS = ", source string, lang string, n_chars long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, source, lang, n_chars) -> str:
    fields = doc_id, source, lang, n_chars, text
    return sha(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        ]
    )


def tampered_leaf(doc_id, text, *rest) -> str:
    should_tamper = (
        doc_id is not None
        and text is not None
        and zlib.crc32(str(doc_id).encode()) % 2 == 0
    )
    return leaf(doc_id, text.replace("\n", "") if should_tamper else text, *rest)


def build_merkle_levels(digests: list[str], arity: int) -> list[list[str]]:
    levels = [digests]
    while len(level := levels[-1]) > 1:
        levels.append(
            [
                sha(*level[start : start + arity])
                for start in range(0, len(level), arity)
            ]
        )
    return levels


def merkle_proof(levels: list[list[str]], index: int, arity: int) -> list[str]:
    path = [(level, index // arity**height) for height, level in enumerate(levels[:-1])]
    return [
        node
        for level, pos in path
        for i, node in enumerate(level)
        if i != pos and i // arity == pos // arity
    ]


def replace_digest(digests: list[str], index: int, digest: str) -> list[str]:
    return [*digests[:index], digest, *digests[index + 1 :]]


def group_by_source(rows: list[tuple]) -> dict:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            leaf(*row),
        ),
    )
    return {
        source: list(source_rows)
        for source, source_rows in itertools.groupby(sorted_rows, lambda row: row[2])
    }


def expected_audit_rows(rows: list[tuple], arity: int = 3) -> list[tuple]:
    source_groups = group_by_source(rows).values()
    subtrees = [
        build_merkle_levels([leaf(*row) for row in source_rows], arity)
        for source_rows in source_groups
    ]
    top_tree = build_merkle_levels([subtree[-1][0] for subtree in subtrees], arity)
    result = []
    for source_index, (source_rows, subtree) in enumerate(zip(source_groups, subtrees)):
        for index, row in enumerate(source_rows):
            proof = sha(
                *merkle_proof(subtree, index, arity),
                *merkle_proof(top_tree, source_index, arity),
            )
            subroot = build_merkle_levels(
                replace_digest(subtree[0], index, tampered_leaf(*row)), arity
            )[-1][0]
            root = build_merkle_levels(
                replace_digest(top_tree[0], source_index, subroot), arity
            )[-1][0]
            result.append(
                (
                    row[0],
                    subtree[0][index],
                    subtree[-1][0],
                    top_tree[-1][0],
                    proof,
                    root,
                    root == top_tree[-1][0],
                )
            )
    return result


def expected_merkle_nodes(leaves: dict) -> dict:
    trees = {
        (source, False): build_merkle_levels(digests, 3)
        for source, digests in leaves.items()
    }
    trees[None, True] = [
        [],
        *build_merkle_levels([tree[-1][0] for tree in trees.values()], 3)[1:],
    ]
    return {
        (*tree_key, height, index): digest
        for tree_key, levels in trees.items()
        for height, level in enumerate(levels)
        for index, digest in enumerate(level)
    }


def make_edge_case_rows() -> list[tuple]:
    sizes = {
        None: 4,
        "": 1,
        "hot": 100,
        "B": 2,
        "a": 3,
        "é": 9,
        "😀": 10,
        "ｚ": 27,
        **{f"s{n}": n for n in range(5, 9)},
    }
    sources = [source for source, n in sizes.items() for _ in range(n)]
    rows = [
        (7 * i % 1009 - 50, f"é\n{i}" if i % 3 else "line", source, "en", i)
        for i, source in enumerate(sources)
    ]
    null_metadata_rows = [
        (2000 + i, text, "hot", None, None)
        for i, text in enumerate([None, "", "-", "\n", "x\n" * 500_000] * 2)
    ]
    return [
        *rows,
        *null_metadata_rows,
        (None, "no\nid", "hot", "", 0),
        *rows[10:20],
        (rows[11][0], "same id", "hot", "en", 7),
    ]


def tamper(docs_df):
    selected_df = docs_df.filter(F.crc32(F.col("doc_id").cast("string")) % 2 == 0)
    return build_edits(selected_df, {"text": F.replace("text", F.lit("\n"))})


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)])
def test_handles_edge_case_rows_across_tree_shapes(spark, tiny_limits, shape):
    docs_df = make_documents_df(spark, make_edge_case_rows(), METADATA_COLUMNS)
    result_df = audit_manifest(build_manifest(docs_df, shape=shape), tamper(docs_df))
    assert_same_rows(result_df, expected_audit_rows(make_edge_case_rows(), shape.arity))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(4, "a\nb", None, None, None)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    docs_df = make_documents_df(spark, rows, METADATA_COLUMNS)
    assert_same_rows(
        audit_manifest(build_manifest(docs_df), tamper(docs_df)),
        expected_audit_rows(rows),
    )


def test_forked_version_copies_only_changed_nodes(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows(), METADATA_COLUMNS)
    manifest = build_manifest(docs_df, shape=TreeShape(3, 2))
    leaves = {
        source: [leaf(*row) for row in source_rows]
        for source, source_rows in group_by_source(make_edge_case_rows()).items()
    }
    original_nodes = expected_merkle_nodes(leaves)
    assert_same_rows(
        nodes(manifest),
        [(*node_key, digest) for node_key, digest in original_nodes.items()],
    )

    versions = fork_per_edit(manifest, tamper(docs_df)).collect()
    assert (
        len(versions)
        == sum(leaf(*row) != tampered_leaf(*row) for row in make_edge_case_rows())
        > 30
    )
    for version in versions:
        updated_leaves = replace_digest(
            leaves[version.source], version["index"], version.new_leaf
        )
        rebuilt_nodes = expected_merkle_nodes(leaves | {version.source: updated_leaves})
        copied_nodes = {
            (None if node.in_crown else version.source, *node[:3]): node.digest
            for node in version.copied
        }
        assert copied_nodes == dict(rebuilt_nodes.items() - original_nodes.items())


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(4, "a\nb", None, None, None)], []],
    ids=["odd", "lone", "empty"],
)
def test_applying_all_edits_matches_rebuilt_tree(spark, rows):
    docs_df = make_documents_df(spark, rows, METADATA_COLUMNS)
    original_nodes, rebuilt_nodes = (
        expected_merkle_nodes(
            {
                source: [hash_row(*row) for row in source_rows]
                for source, source_rows in group_by_source(rows).items()
            }
        )
        for hash_row in (leaf, tampered_leaf)
    )
    expected = [
        (*node_key, digest, [*rebuilt_nodes.values()][-1])
        for node_key, digest in rebuilt_nodes.items() - original_nodes.items()
    ]
    noop_edits = [
        ("unlisted", "x"),
        (None, "x"),
        *[(leaf(*row), None) for row in rows[:9]],
    ]
    conflicting_edits = [
        (leaf(*row), "g") for row in rows if leaf(*row) != tampered_leaf(*row)
    ]
    edits_df = tamper(docs_df).union(
        spark.createDataFrame(
            noop_edits + conflicting_edits, "leaf string, new_leaf string"
        )
    )
    assert bool(expected) == bool(rows)
    assert_same_rows(
        apply_edits(build_manifest(docs_df, shape=TreeShape(3, 2)), edits_df), expected
    )


def test_verify_accepts_manifest_documents_and_rejects_forgeries(spark):
    # The forgery is synthetic. A manifest document's text is the forged leaf hash, and the forged proof uses that document as its parent node.
    forged_row = (9, "forged", "a", "en", 6)
    rows = [
        (1, leaf(*forged_row), "a", "en", 64),
        (2, None, "a", None, None),
        (None, "x" * 1_000_000, None, "en", 0),
    ]
    proofs_df = build_proofs(
        build_manifest(make_documents_df(spark, rows, METADATA_COLUMNS))
    )
    root = expected_audit_rows(rows)[0][3]
    forged_proof = [
        (False, 0, 0, "1:11:a2:en2:6464:", ""),
        *proofs_df.filter("doc_id = 1").first().proof,
    ]
    proofs_df = proofs_df.select("leaf", "proof")
    forged_proofs_df = spark.createDataFrame(
        [(leaf(*forged_row), forged_proof), (leaf(*forged_row), None)],
        proofs_df.schema.toNullable(),
    )
    assert (
        forged_proofs_df.filter(
            compute_root_from_proof("leaf", "proof") == root
        ).count()
        == 1
    )

    unlisted_rows = [forged_row, (2, "", "a", None, None)]
    received_df = make_documents_df(
        spark, [*rows, *rows, *unlisted_rows], METADATA_COLUMNS
    )
    expected = [
        (row[0], leaf(*row), 1 + (row in rows), row in rows)
        for row in rows + unlisted_rows
    ]
    assert_same_rows(
        verify(received_df, proofs_df.union(proofs_df).union(forged_proofs_df), root),
        expected,
    )
    assert (
        verify(received_df, proofs_df, sha("another corpus"))
        .filter("verified")
        .isEmpty()
    )
    assert verify(received_df.limit(0), proofs_df, root).isEmpty()


def test_diff_reports_added_removed_and_changed_documents(spark):
    rows = [(i, f"text {i}", "site", "en", 6) for i in range(6)]
    manifest = build_manifest(make_documents_df(spark, rows, METADATA_COLUMNS))
    updated_df = make_documents_df(
        spark,
        [*rows[2:], rows[3], (1, "edited", "site", "en", 6), (None, "new", "", "", 3)],
        METADATA_COLUMNS,
    )
    assert_same_rows(
        diff_manifest(manifest, updated_df),
        [(0, "removed"), (1, "changed"), (3, "added"), (None, "added")],
    )
