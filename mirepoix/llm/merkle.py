"""Merkle manifest of a dataset: a root hash that covers every document, and an inclusion proof for each.

Each source has a tree over its documents, and the roots of these trees (*subroots*) are the leaves of an upper tree.
Each level is a DataFrame of nodes with their ``tree``, their ``position`` and the level's ``width`` in that tree. Nodes
get their siblings from lag and lead at fixed offsets, and the first node of each sibling group computes the parent
hash. Each window partition holds only a few sibling groups, so a large source does not cause skew. All digests are
lower-case hexadecimal SHA-256.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from mirepoix.llm.frames import doc_id, add_group_positions
from mirepoix.operators.ranking import add_global_row_number
from mirepoix.scratch import materialize, materialize_with_metrics

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_RUNS_PER_WINDOW = 16
_HEADER = ("root", "fields", "fanout", "lower_levels", "upper_levels")


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``-`` if null and as ``<UTF-8 byte length>:<text>`` otherwise."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root hash from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return sha2(
        concat_ws(
            "", transform(proof, lambda step: concat(step["before"], step["after"]))
        ),
        256,
    )


def _sibling_window(fanout: int) -> WindowSpec:
    return Window.partitionBy(
        "tree", expr(f"position div {fanout * _RUNS_PER_WINDOW}")
    ).orderBy("position")


def _with_siblings(level: DataFrame, fanout: int, *extra_cols: Column) -> DataFrame:
    """Add the concatenated sibling digests ``before`` and ``after`` each node, and ``extra_cols`` over the same window."""
    child_index = col("position") % fanout
    window = _sibling_window(fanout)
    group_size = least(lit(fanout), col("width") - (col("position") - child_index))
    before = (
        when(child_index >= offset, lag("digest", offset).over(window))
        for offset in range(fanout - 1, 0, -1)
    )
    after = (
        when(child_index + offset < group_size, lead("digest", offset).over(window))
        for offset in range(1, fanout)
    )
    return level.select(
        "*",
        concat_ws("", *before).alias("before"),
        concat_ws("", *after).alias("after"),
        *extra_cols,
    )


def _build_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Build levels bottom-up until every tree has one node. The root of a shorter tree is carried up unchanged."""
    level, max_width = materialize_with_metrics(leaves, F.max("width"))
    levels = [level]
    while fanout ** (len(levels) - 1) < (max_width or 0):
        first_children = _with_siblings(levels[-1], fanout).filter(
            col("position") % fanout == 0
        )
        parents = first_children.selectExpr(
            "tree",
            f"position div {fanout} AS position",
            f"(width + {fanout - 1}) div {fanout} AS width",
            "if(width = 1, digest, sha2(digest || after, 256)) AS digest",
        )
        levels.append(materialize(parents))
    return levels


def _propagate_proof_paths(
    roots: DataFrame, levels: Sequence[DataFrame], fanout: int
) -> DataFrame:
    """Propagate each root's ``path`` struct down through ``levels``, prepending each level's siblings to the proof.

    Paths are joined to first children only and forward-filled within the window, which avoids shuffling one per leaf.
    """
    current = roots
    for level in reversed(levels):
        parent_paths = current.select(
            "tree", (col("position") * fanout).alias("position"), "path"
        )
        filled_path = last("path", ignorenulls=True).over(
            _sibling_window(fanout).rowsBetween(Window.unboundedPreceding, 0)
        )
        nodes = _with_siblings(
            level.join(parent_paths, ["tree", "position"], "left"),
            fanout,
            filled_path.alias("above"),
        )
        extended_path = col("above").withField(
            "proof", concat(array(struct("before", "after")), "above.proof")
        )
        current = nodes.select(
            *level.columns,
            when(col("width") > 1, extended_path).otherwise(nodes.above).alias("path"),
        )
    return current


@dataclass(frozen=True)
class MerkleManifest:
    """The levels of the per-source trees (``lower``) and of the tree over their subroots (``upper``), leaves first."""

    lower: Sequence[DataFrame]
    upper: Sequence[DataFrame]
    fields: Sequence[str]
    fanout: int

    def write(self, directory: str) -> None:
        """Write the levels as Parquet to a new ``directory``, so later jobs can build proofs or audit without the texts.

        The header is written last, so a partially written manifest cannot be read. Existing data is never overwritten.
        """
        for name, levels in (("lower", self.lower), ("upper", self.upper)):
            for height, level in enumerate(levels):
                level.write.parquet(f"{directory}/{name}/{height}")
        values = (
            self.root(),
            list(self.fields),
            self.fanout,
            len(self.lower),
            len(self.upper),
        )
        header = (
            self.upper[0]
            .sparkSession.range(1, numPartitions=1)
            .select(*map(lit, values))
            .toDF(*_HEADER)
        )
        header.withColumn("root", col("root").cast("string")).write.parquet(
            f"{directory}/header"
        )

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> MerkleManifest:
        """Read a manifest saved by :meth:`write`. Only the header is loaded eagerly."""
        header = spark.read.parquet(f"{directory}/header").first()
        lower, upper = (
            [
                spark.read.parquet(f"{directory}/{name}/{height}")
                for height in range(header[f"{name}_levels"])
            ]
            for name in ("lower", "upper")
        )
        return cls(lower, upper, tuple(header["fields"]), header["fanout"])

    def root(self) -> str | None:
        """Return the root hash of the dataset, or ``None`` if it is empty."""
        root_row = self.upper[-1].first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return ``n_docs`` and ``subroot`` per ``source``. Two manifests match on a source if both are equal."""
        sources = (
            self.lower[0]
            .filter("position = 0")
            .selectExpr("tree", "source", "width AS n_docs")
        )
        return sources.join(
            self.lower[-1].selectExpr("tree", "digest AS subroot"), "tree"
        ).drop("tree")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``note`` for each document.

        A proof has one step per level, from leaf to root. Each step holds the concatenated sibling digests ``before``
        and ``after`` the node.
        """
        empty_proof = (
            array().cast("array<struct<before: string, after: string>>").alias("proof")
        )
        root = self.upper[-1].withColumn(
            "path", struct(empty_proof, col("digest").alias("root"))
        )
        subroots = _propagate_proof_paths(root, self.upper[:-1], self.fanout).select(
            col("source_tree").alias("tree"),
            col("path").withField("subroot", col("digest")).alias("path"),
        )
        leaves = _propagate_proof_paths(
            self.lower[-1].join(subroots, "tree"), self.lower[:-1], self.fanout
        )
        return leaves.selectExpr(
            "doc_id",
            "source",
            "digest AS leaf",
            "path.subroot",
            "path.root",
            "path.proof",
            "note",
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff ``docs`` against the manifest, labelling each differing ``doc_id`` 'added', 'removed' or 'changed'."""
        manifest_leaves = self.lower[0].select(
            "doc_id", "digest", lit(1).alias("listed"), lit(0).alias("found")
        )
        all_leaves = manifest_leaves.union(
            docs.select(doc_id(), leaf_digest(self.fields), lit(0), lit(1))
        )
        totals = [F.sum(side).alias(side) for side in ("listed", "found")]
        counts_by_leaf = all_leaves.groupBy("doc_id", "digest").agg(*totals)
        counts_by_id = counts_by_leaf.groupBy("doc_id").agg(
            *totals, expr("bool_or(listed != found) AS differs")
        )
        change_expr = "CASE WHEN listed = 0 THEN 'added' WHEN found = 0 THEN 'removed' ELSE 'changed' END AS change"
        return counts_by_id.filter("differs").selectExpr("doc_id", change_expr)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    fanout: int = 16,
    note: Column | None = None,
) -> MerkleManifest:
    """Build the manifest of ``docs``, using the :func:`leaf_digest` of ``fields`` as leaves. Texts are scanned once.

    Within a source, leaves are sorted by ``doc_id``. Each group of ``fanout`` consecutive nodes (the last group may be
    smaller) is hashed into a parent until one node remains. Subroots are sorted by source in byte order and combined
    into the root in the same way. ``note`` is an optional small value that is passed through to each row's proof.

    Null sources form their own group and sort first, and null ids also sort first. Every row becomes a leaf, including
    duplicates; ties on id are broken by leaf digest. Null and empty texts hash differently, and long texts are not
    truncated. Empty input yields no root and no proofs. Other columns are ignored.
    """
    if fanout < 2:
        raise ValueError("A node must be able to have two children.")
    source = col("source").cast("string")
    note = lit(None).cast("string") if note is None else note
    leaves = docs.select(doc_id(), source, leaf_digest(fields), note).toDF(
        "doc_id", "source", "digest", "note"
    )
    indexed_leaves = add_group_positions(leaves, "source", ["doc_id", "digest"]).drop(
        "section"
    )
    lower = _build_levels(
        indexed_leaves.withColumnsRenamed(
            {"group_start": "tree", "group_size": "width"}
        ),
        fanout,
    )
    subroots = add_global_row_number(lower[-1], ["tree"], "rank").selectExpr(
        "tree AS source_tree",
        "0L AS tree",
        "rank - 1 AS position",
        f"{lower[-1].count()}L AS width",
        "digest",
    )
    return MerkleManifest(lower, _build_levels(subroots, fanout), fields, fanout)


def verify_proofs(proofs: DataFrame, leaf: Column | str) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and ``proof``, and ``verified``, true if it equals ``root``."""
    recomputed = proofs.withColumn("folded_root", compute_root_from_proof(leaf))
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))
