"""Gradient-boosted trees that judge proposed spans, trained by MLlib and applied as one SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lead, lit, xxhash64

from mirepoix.llm.frames import text_or_empty
from mirepoix.llm.personal_data.candidates import features, find_candidate_spans
from mirepoix.llm.personal_data.expressions import case_by_kind, let
from mirepoix.scratch import materialize

# One text in this many is kept from the trees and sets the thresholds.
_FOLDS = 4


@dataclass(frozen=True)
class SpanClassifier:
    """The summed ``trees`` as SQL over an array named ``feature``, and per kind the least sum that selects a span."""

    trees: str
    thresholds: Mapping[str, float]

    def accepts(self) -> str:
        """SQL for whether the match named ``span`` is personal data. A kind without a threshold never is."""
        threshold = case_by_kind(
            "span.kind",
            ((kind, f"{least!r}D") for kind, least in self.thresholds.items()),
            "null",
        )
        return f"coalesce({let(self.trees, feature=features())} >= {threshold}, false)"


def train_span_classifier(
    labelled: DataFrame,
    precision: float = 0.99,
    max_texts: int = 50_000,
    trees: int = 12,
    depth: int = 6,
) -> SpanClassifier:
    """Learn from rows of ``text`` and its true ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_texts`` are used, chosen by hash. A proposal is right if it equals a true span. Each kind's threshold
    is the lowest at which the proposals of held-out texts are right with the given ``precision``; one that only
    overlaps a true span hides no harmless text, and counts neither way. Held out are a quarter of the texts and all
    that a column ``held_out`` marks. Without anything to learn from, nothing is accepted.
    """
    marked = (
        col("held_out").eqNullSafe(True)
        if "held_out" in labelled.columns
        else lit(False)
    )
    texts = labelled.select(
        text_or_empty(), "spans", marked.alias("marked")
    ).withColumn("draw", xxhash64("text"))
    sample = materialize(texts.orderBy("draw").limit(max_texts))
    right = "exists(spans, truth -> (truth.kind, truth.start, truth.end) = (span.kind, span.start, span.stop))"
    proposals = materialize(
        sample.selectExpr(
            "draw",
            "marked",
            "spans",
            f"explode({find_candidate_spans('text')}) AS span",
        ).selectExpr(
            "span.kind",
            f"marked OR pmod(draw, {_FOLDS}) = 0 AS held_out",
            f"double(coalesce({right}, false)) AS label",
            "coalesce(exists(spans, truth -> truth.start < span.stop AND span.start < truth.end), false) AS touches",
            f"{features()} AS feature",
        )
    )
    training = proposals.filter("NOT held_out").select(
        "label", array_to_vector(col("feature")).alias("features")
    )
    if training.isEmpty():
        return SpanClassifier("0D", {})
    boosting = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        checkpointInterval=-1,
        seed=0,
    )
    summed = trees_to_sql(boosting.fit(training))
    # Within a lambda the trees are interpreted. As generated code they would pass the JVM's limit on a method's size.
    score = expr(let(summed, feature="feature"))
    scored = proposals.filter("held_out AND (label = 1 OR NOT touches)").withColumn(
        "score", score
    )
    return SpanClassifier(summed, _select_thresholds(scored, precision))


def trees_to_sql(model: GBTClassificationModel) -> str:
    """The model's margin, as SQL over an array named ``feature``."""
    described = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return " + ".join(
        _tree_to_sql(lines, weight)
        for lines, weight in zip(described, model.treeWeights)
    )


def _tree_to_sql(lines: Iterator[str], weight: float) -> str:
    """A tree, given the lines of its description, as nested conditions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{weight * float(line.removeprefix('Predict: '))!r}D"
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree_to_sql(lines, weight)
    _ = next(lines)
    above = _tree_to_sql(lines, weight)
    return f"if(feature[{feature}] <= {limit}D, {below}, {above})"


def _select_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Per kind, the point halfway between the last score that keeps the precision and the next lower one."""
    levels = scored.groupBy("kind", "score").agg(
        F.sum("label").alias("right"), count("*").alias("proposed")
    )
    downwards = Window.partitionBy("kind").orderBy(desc("score"))
    levels = levels.withColumns(
        {
            "precise": F.sum("right").over(downwards)
            >= precision * F.sum("proposed").over(downwards),
            "cut": (
                col("score")
                + coalesce(lead("score").over(downwards), F.least("score", lit(0)))
            )
            / 2,
        }
    )
    return dict(
        sorted(
            levels.filter("precise AND 2 * right > proposed")
            .groupBy("kind")
            .agg(F.min("cut"))
            .collect()
        )
    )
