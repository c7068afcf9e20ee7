"""Second-order character Markov chains for random and ordinary strings, scored by log-likelihood ratio.

Hexadecimal keys differ greatly from base64 keys, as do paths from camel case, so a separate chain is trained for each
sample *style*. Each class is a uniform mixture of its styles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    percentile_approx,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from mirepoix.llm.arrays import from_binary, numbers, row_indices
from mirepoix.llm.frames import broadcast_with_code, text_or_empty
from mirepoix.llm.words import rebatch_by_text_size
from mirepoix.scratch import materialize

ALPHABET = (ascii_letters + digits + "+/_-").encode()

# Bytes outside the alphabet map to the last symbol, which is also the start-of-string padding.
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(value) % _NUM_SYMBOLS for value in range(256)], np.int32
)
_NUM_CELLS = _NUM_SYMBOLS**3
# Even a frequent context leaves 10% of the weight to the next lower order, to handle unseen kinds of strings.
_MAX_INTERPOLATION_WEIGHT = 0.9
# A context reaches half the maximum weight at this many observations per distinct following symbol.
_SMOOTHING_COUNT = 4
# One in this many samples is held out from training to calibrate the threshold.
_FOLDS = 4


def _extract_transitions(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, the index of its string and the flat index of the trigram that ends at that byte."""
    data, offsets = from_binary(values)
    rows = row_indices(np.diff(offsets))
    symbols = _BYTE_TO_SYMBOL[data]
    trigram_ids = symbols.copy()
    for lag in (1, 2):
        lagged = np.full_like(symbols, _NUM_SYMBOLS - 1)
        lagged[lag:] = np.where(
            rows[lag:] == rows[:-lag], symbols[:-lag], _NUM_SYMBOLS - 1
        )
        trigram_ids += lagged * _NUM_SYMBOLS**lag
    return rows, trigram_ids


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute one style's transition log probabilities, with Witten-Bell interpolation from a uniform base."""
    trigram_counts = counts.reshape(3 * [_NUM_SYMBOLS])
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for ngram_counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        num_distinct = (ngram_counts > 0).sum(axis=-1, keepdims=True)
        weight_per_count = _MAX_INTERPOLATION_WEIGHT / np.maximum(
            total + _SMOOTHING_COUNT * num_distinct, 1
        )
        probs = weight_per_count * ngram_counts + (1 - weight_per_count * total) * probs
    return np.log(probs, dtype=np.float32).ravel()


@dataclass(frozen=True)
class RandomnessModel:
    """Markov chains for ``random`` and ``ordinary`` styles, and the log ratio above which a string is random."""

    random: tuple[np.ndarray, ...]
    ordinary: tuple[np.ndarray, ...]
    threshold: float = math.inf

    def log_ratios(self, values: pa.Array) -> np.ndarray:
        """Return each string's random vs. ordinary log-likelihood ratio in nats, or 0 if either class is missing."""
        if not (self.random and self.ordinary):
            return np.zeros(len(values))
        rows, trigram_ids = _extract_transitions(values)

        def log_likelihoods(chains: tuple[np.ndarray, ...]) -> np.ndarray:
            by_style = [
                np.bincount(rows, chain[trigram_ids], len(values)) for chain in chains
            ]
            return np.logaddexp.reduce(by_style, dtype=float) - np.log(len(chains))

        return log_likelihoods(self.random) - log_likelihoods(self.ordinary)


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in rebatch_by_text_size(batches):
        for style in batch["style"].unique().to_pylist():
            _, trigram_ids = _extract_transitions(
                batch["text"].filter(pc.equal(batch["style"], style))
            )
            totals[style] = totals.get(style, 0) + np.bincount(
                trigram_ids, minlength=_NUM_CELLS
            )
    for style, counts in totals.items():
        yield pa.record_batch(
            {
                "cell": style * _NUM_CELLS + np.flatnonzero(counts),
                "times": counts[counts > 0],
            }
        )


def train_randomness_model(
    samples: DataFrame,
    false_positive_rate: float = 1e-4,
    min_odds: float = 1000,
    max_styles: int = 64,
) -> RandomnessModel:
    """Train a model on rows of ``text``, ``is_random`` and ``style``. Tasks emit only aggregated counts.

    A string is classified as random if its odds exceed both ``min_odds`` and the ``1 - false_positive_rate`` quantile
    of the held-out ordinary samples.

    Unlabelled rows are ignored, null texts are treated as empty, a null style is a style of its own, and duplicate rows
    are all counted. If either class has no samples, no string is classified as random. Each style adds 1.2 MB to the
    broadcast model, so more than ``max_styles`` styles raise a ``ValueError``.
    """
    label = to_json(struct("is_random", "style")).alias("label")
    held_out = (pmod(xxhash64("text"), _FOLDS) == 0).alias("held_out")
    labelled = materialize(
        samples.filter("is_random IS NOT NULL").select(
            text_or_empty(), "is_random", label, held_out
        )
    )
    training = labelled.filter("NOT held_out")
    styles = dict(
        training.select("label", "is_random")
        .distinct()
        .orderBy("label")
        .take(max_styles + 1)
    )
    if len(styles) > max_styles:
        raise ValueError(f"The samples have more than {max_styles} styles.")
    if len(set(styles.values())) < 2:
        return RandomnessModel((), ())

    indexed = training.select(
        "text", (array_position(lit(list(styles)), col("label")) - 1).alias("style")
    )
    totals = (
        indexed.mapInArrow(_count_transitions, "cell bigint, times bigint")
        .groupBy("cell")
        .sum("times")
        .toArrow()
    )
    counts = np.zeros((len(styles), _NUM_CELLS))
    counts.flat[numbers(totals[0])] = numbers(totals[1])
    is_random = np.array(list(styles.values()))
    model = RandomnessModel(
        *(
            tuple(map(_log_probabilities, counts[mask]))
            for mask in (is_random, ~is_random)
        )
    )

    broadcast_model = broadcast_with_code(samples.sparkSession, model)
    log_ratio = arrow_udf(
        lambda values: pa.array(broadcast_model.value.log_ratios(values)), "double"
    )("text")
    quantile = percentile_approx(
        log_ratio,
        1 - false_positive_rate,
        accuracy=math.ceil(10 / max(false_positive_rate, 1e-5)),
    )
    calibrated_threshold = (
        labelled.filter("held_out AND NOT is_random").agg(quantile).first()[0]
    )
    broadcast_model.unpersist()
    return replace(
        model, threshold=max(calibrated_threshold or 0.0, math.log(min_odds))
    )
