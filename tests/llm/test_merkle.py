"""Test the Merkle manifest against a pure-Python reference implementation."""

import hashlib
import random
from collections import defaultdict
from itertools import batched

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, lower

from mirepoix.llm.merkle import (
    MerkleManifest,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from tests.llm.corpora import EDGE_CASE_DOCS, sort_rows, documents

FIELDS = ("doc_id", "text", "source")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(fields):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def tree(leaves, fanout):
    """Return the Merkle root and each leaf's proof, which lists its left and right siblings at every level."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        groups = list(batched(level, fanout))
        for proof, (group_idx, offset) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        level, positions = [digest(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return level[0], proofs


def brute_force(rows, fanout):
    """Yield (doc_id, leaf, subroot, root, proof) for each (doc_id, source, leaf) row."""
    leaves_by_source = defaultdict(list)
    for doc_id, source, leaf_hash in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        leaves_by_source[source is not None, (source or "").encode()].append(
            (doc_id, leaf_hash)
        )
    groups = [leaves_by_source[source] for source in sorted(leaves_by_source)]
    subtrees = [tree([leaf_hash for _, leaf_hash in group], fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (doc_id, leaf_hash, subroot, root, proof + subroot_proof)
            for (doc_id, leaf_hash), proof in zip(group, proofs)
        )


def assert_equals_brute_force(spark, rows, fanout=16):
    docs_df = documents(spark, rows, "source").withColumns(
        dict.fromkeys(("tree", "position", "note", "path"), lit(0))
    )
    manifest = build_manifest(docs_df, FIELDS, fanout)
    expected = list(brute_force([(row[0], row[2], leaf(row)) for row in rows], fanout))
    verified_df = verify_proofs(manifest.proofs(), "leaf")
    actual = verified_df.select(
        "doc_id", "leaf", "subroot", "root", "proof", proof_digest(), "verified"
    ).collect()
    assert sort_rows(
        (*row[:4], list(map(tuple, row.proof)), *row[5:]) for row in actual
    ) == sort_rows((*row, digest(*map("".join, row[4])), True) for row in expected)
    assert manifest.root() == expected[0][3]
    return manifest


@pytest.mark.parametrize("fanout", [4, 16])
def test_proofs_match_brute_force(spark, fanout):
    source_sizes = {
        "large": 600,
        "full": 256,
        "one over": 17,
        None: 3,
        "": 16,
        "\uffff": 2,
        "😀": 2,
    }
    sources = [name for name, size in source_sizes.items() for _ in range(size)] + [
        f"lone {i}" for i in range(10)
    ]
    random.Random(0).shuffle(sources)
    rows = [(7 * i - 300, f"text {i}", source) for i, source in enumerate(sources)]
    manifest = assert_equals_brute_force(spark, rows, fanout)
    assert (
        dict(manifest.subroots().select("source", "n_docs").collect()).items()
        >= source_sizes.items()
    )


def test_handles_edge_case_rows(spark):
    assert_equals_brute_force(
        spark,
        [(*row, "odd") for row in [*EDGE_CASE_DOCS, (1, "é" * 3_000_000), (2, "-")]],
    )


def test_single_leaf_is_the_root(spark):
    assert assert_equals_brute_force(spark, [(1, None, None)]).root() == digest("1:1--")


def test_empty_input_has_no_root(spark):
    manifest = build_manifest(documents(spark, [], "source"), FIELDS)
    assert (
        manifest.root(),
        manifest.proofs().collect(),
        manifest.subroots().collect(),
    ) == (None, [], [])


def test_changed_rows_fail_verification_and_appear_in_diff(spark):
    rows = [(i, "Text" if i % 3 else "text", f"s{i % 2}") for i in range(40)]
    lowercased_digest = leaf_digest(["doc_id", lower("text"), "source"])
    manifest = build_manifest(
        documents(spark, rows, "source"), FIELDS, note=lowercased_digest
    )
    verified_df = verify_proofs(manifest.proofs(), "note")
    assert dict(verified_df.select("doc_id", "verified").collect()) == {
        i: not i % 3 for i in range(40)
    }

    updated_df = documents(
        spark, [(1, "other", "s1"), rows[2], *rows[2:], (None, "new", None)], "source"
    )
    assert dict(manifest.differences(updated_df).collect()) == {
        0: "removed",
        1: "changed",
        2: "changed",
        None: "added",
    }


@pytest.mark.parametrize("count", [0, 7])
def test_manifest_round_trip_preserves_proofs_and_diffs(spark, tmp_path, count):
    rows = [(i, f"text {i}", "web" if i % 2 else None) for i in range(count)]
    manifest = build_manifest(documents(spark, rows, "source"), FIELDS, fanout=3)
    manifest_path = str(tmp_path / "manifest")
    manifest.write(manifest_path)
    loaded = MerkleManifest.read(spark, manifest_path)
    assert (loaded.root(), loaded.fields, loaded.fanout) == (manifest.root(), FIELDS, 3)
    verified_df = verify_proofs(loaded.proofs(), "leaf").select(
        "doc_id", "leaf", "verified"
    )
    assert sort_rows(verified_df) == sort_rows(
        [(row[0], leaf(row), True) for row in rows]
    )
    updated_df = documents(spark, [*rows[1:], (99, "new", "web")], "source")
    assert sort_rows(loaded.differences(updated_df)) == sort_rows(
        [(99, "added"), *((row[0], "removed") for row in rows[:1])]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        manifest.write(manifest_path)
