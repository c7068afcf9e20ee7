"""Language identification with unigram models, marginalised over all segmentations.

Each language has its own probabilities for the pieces of one fixed vocabulary. The likelihood of a text is the sum,
over all segmentations, of the product of the piece probabilities (Kudo, "Subword Regularization", 2018). No piece
spans two words, so the sum factorises by word, and the forward algorithm runs once per distinct word in a batch.

The top posterior among the known languages is close to 1 for almost any text, even one in an unknown language. Each
text therefore also gets a *fit*: the log-likelihood ratio, in nats per byte, of its language to a uniform model.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    map_from_arrays,
    percentile_approx,
)
from sentencepiece import SentencePieceProcessor

from mirepoix.llm.arrays import (
    lengths_to_offsets,
    numbers,
    slice_by_weight,
    release_memory,
    row_indices,
    whole,
)
from mirepoix.llm.frames import broadcast_with_code, text_or_empty, unique_column_name
from mirepoix.llm.lattice import Lattice, PieceTrie, Segmentations
from mirepoix.llm.words import Words, slice_texts_by_bytes
from mirepoix.scratch import materialize

UNDETERMINED = "und"
# Fraction of each language's probability mass that is spread uniformly, so that no piece has zero probability.
SMOOTHING = 1e-3

# Words consist of ASCII letters and all non-ASCII bytes. Digits and ASCII punctuation say little about a language.
_LETTER_BYTES = bytes(value >= 0x80 or bytes([value]).isalpha() for value in range(256))
_BATCH_BYTES = 12 << 20
_LATTICE_CELLS = 1 << 18
_PREDICTION = "struct<lang_pred: string, score: double, fit: double>"


def load_piece_trie(model_path: str) -> PieceTrie:
    """Build a trie of the SentencePiece model's pieces that can occur in lowercase words, ignoring their scores."""
    model = SentencePieceProcessor(model_file=model_path)
    texts = (
        model.id_to_piece(piece_id).replace("\u2581", " ")
        for piece_id in range(len(model))
    )
    pieces = (text.lower().encode() for text in texts)
    return PieceTrie.of(
        piece
        for piece in pieces
        if all(piece.removeprefix(b" ").translate(_LETTER_BYTES))
    )


def _words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the lowercased words of all texts and the word count of each text."""
    chunks, counts = [], []
    for rows in slice_texts_by_bytes(texts):
        words = Words.of(pc.utf8_lower(texts[rows]), _LETTER_BYTES)
        chunks.append(words.to_arrow())
        counts.append(words.counts)
    return pa.chunked_array(chunks), np.concatenate(counts)


def _slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_weight(numbers(pc.binary_length(values)) + 1, max_bytes)


def _uniform_log_probabilities(trie: PieceTrie, num_models: int) -> np.ndarray:
    return np.full(
        (len(trie.pieces), num_models), -np.log(len(trie.pieces)), np.float32
    )


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each piece (rows) in each language (columns), and the languages' log priors.

    A calibrated model also has ``least_fits``, the minimum fit threshold for each language.
    """

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    least_fits: Mapping[str, float] | None = None

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each full text's log likelihood per language, with the uniform baseline in the last column."""
        words, counts = _words(texts)
        words = whole(words).dictionary_encode()
        offsets = lengths_to_offsets(counts)
        log_probs = np.hstack(
            [self.log_probabilities, _uniform_log_probabilities(self.trie, 1)]
        )
        word_scores = np.empty((log_probs.shape[1], len(words.dictionary)))
        max_bytes = _LATTICE_CELLS // (log_probs.shape[1] + 2)
        release_memory()
        for rows in _slice_by_bytes(words.dictionary, max_bytes):
            segmentations = Segmentations(
                words.dictionary[rows],
                self.trie,
                lambda lattice: log_probs[lattice.pieces],
                max_bytes,
            )
            word_scores[:, rows] = segmentations.log_likelihoods().T
        text_scores = np.empty((log_probs.shape[1], len(texts)))
        for rows in slice_texts_by_bytes(texts):
            text_indices, word_ids = (
                row_indices(counts[rows]),
                numbers(words.indices)[offsets[rows.start] : offsets[rows.stop]],
            )
            text_scores[:, rows] = [
                np.bincount(text_indices, scores[word_ids], rows.stop - rows.start)
                for scores in word_scores
            ]
        return text_scores.T

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids, (scores, fits) = np.full(len(texts), len(self.languages)), np.zeros(
            (2, len(texts))
        )
        if self.languages:
            for rows in _slice_by_bytes(
                texts, _BATCH_BYTES // (1 + len(self.languages) // 32)
            ):
                lang_scores, baseline = np.hsplit(
                    self.log_likelihoods(texts[rows]), [-1]
                )
                log_joint = lang_scores + self.log_priors
                has_letter = numbers(pc.match_substring_regex(texts[rows], r"\pL"))
                label_ids[rows] = np.where(
                    has_letter, log_joint.argmax(axis=1), len(self.languages)
                )
                scores[rows] = has_letter / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
                log_ratios = np.take_along_axis(
                    lang_scores - baseline,
                    log_joint.argmax(axis=1, keepdims=True),
                    axis=1,
                )[:, 0]
                fits[rows] = np.where(has_letter, log_ratios, 0) / np.maximum(
                    numbers(pc.binary_length(texts[rows])), 1
                )
        release_memory()
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores), pa.array(fits)], ["lang_pred", "score", "fit"]
        )

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of the most likely language (``lang_pred``), its posterior (``score``) and ``fit``."""
        broadcast_model = broadcast_with_code(spark, self)
        predict_udf = arrow_udf(
            lambda texts: broadcast_model.value.predict(texts), _PREDICTION
        )
        # Mark the UDF nondeterministic so that Spark does not copy it into a filter on its result and run it twice.
        return predict_udf.asNondeterministic()(text)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in _slice_by_bytes(batch["text"], _BATCH_BYTES)
    ):
        for language in chunk["language"].unique():
            words, _ = _words(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            )
            unique_words, counts = words.value_counts().flatten()
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(counts)),
                    "word": unique_words,
                    "times": counts,
                }
            )
        release_memory()


def _accumulate_expected_counts(
    counts: np.ndarray,
    words: pa.RecordBatch,
    trie: PieceTrie,
    log_probabilities: np.ndarray,
) -> None:
    def flat_indices(lattice: Lattice) -> np.ndarray:
        return (
            lattice.pieces * log_probabilities.shape[1]
            + numbers(words["language"])[lattice.edge_words]
        )

    def score_edges(lattice: Lattice) -> np.ndarray:
        return log_probabilities.reshape(-1, 1)[flat_indices(lattice)]

    segmentations = Segmentations(
        words["word"].cast(pa.binary()), trie, score_edges, _LATTICE_CELLS // 4
    )
    for lattice, posteriors in segmentations.edge_shares():
        np.add.at(
            counts,
            flat_indices(lattice),
            posteriors[:, 0] * numbers(words["times"])[lattice.edge_words],
        )


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximisation step, re-estimating the piece log probabilities from their expected counts."""
    broadcast_model = broadcast_with_code(
        word_counts.sparkSession, (trie, log_probabilities)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_trie, log_probs = broadcast_model.value
        counts = np.zeros(log_probs.size)
        for batch in batches:
            for rows in _slice_by_bytes(batch["word"], _LATTICE_CELLS // 4):
                _accumulate_expected_counts(counts, batch[rows], piece_trie, log_probs)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    counts = np.zeros(log_probabilities.shape)
    counts.flat[numbers(totals[0])] = numbers(totals[1])
    return np.log(
        (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(counts)
    ).astype(np.float32)


def train_language_model(
    labelled: DataFrame,
    vocabulary_path: str,
    iterations: int = 3,
    max_languages: int = 500,
) -> LanguageModel:
    """Train on the full ``text`` of all rows with a ``lang``; rows without a label or without letters are ignored.

    The corpus is aggregated into word counts per language, and each iteration is one Spark job over that table. Empty
    input gives a model with no languages. The model has one parameter per language and piece and is broadcast to every
    task, so more than ``max_languages`` distinct labels raise a ``ValueError``.
    """
    trie = load_piece_trie(vocabulary_path)
    train_df = labelled.select(col("lang").cast("string"), text_or_empty())
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    docs_per_lang = dict(
        train_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values.")
    log_probabilities = _uniform_log_probabilities(trie, len(docs_per_lang))
    if docs_per_lang:
        language_index = (
            array_position(lit(list(docs_per_lang)), col("lang")) - 1
        ).cast("int")
        partial_counts = train_df.select(
            language_index.alias("language"), "text"
        ).mapInArrow(_count_words, "language int, word binary, times bigint")
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(
                F.sum("times").alias("times")
            )
        )
        for _ in range(iterations):
            log_probabilities = _run_em_step(word_counts, trie, log_probabilities)
    doc_counts = np.array(list(docs_per_lang.values()), float)
    return LanguageModel(
        trie,
        tuple(docs_per_lang),
        np.log(doc_counts / max(doc_counts.sum(), 1)),
        log_probabilities,
    )


def calibrate(
    model: LanguageModel, held_out: DataFrame, median_fraction: float = 1 / 3
) -> LanguageModel:
    """Return the model with a minimum fit per language, estimated from the correctly classified ``held_out`` texts.

    The threshold is ``median_fraction`` of their median fit, or three interquartile ranges below the first quartile if
    that is lower. It is therefore robust to outliers and does not reject a fixed fraction of texts. A language without
    such texts gets the lowest threshold of the others. If no language has any, the model is returned unchanged.
    """
    labelled = held_out.filter(col("lang").isNotNull())
    predicted = labelled.select(
        "lang",
        model.prediction(held_out.sparkSession, text_or_empty()).alias("prediction"),
    )
    correct = predicted.select("lang", "prediction.*").filter(
        col("lang").cast("string") == col("lang_pred")
    )
    quartiles = (
        correct.groupBy("lang_pred")
        .agg(percentile_approx("fit", [0.25, 0.5, 0.75]))
        .collect()
    )
    min_fits = {
        lang: min(median_fraction * median, q1 - 3 * (q3 - q1))
        for lang, (q1, median, q3) in quartiles
    }
    if not min_fits:
        return model
    return replace(
        model,
        least_fits={
            lang: min_fits.get(lang, min(min_fits.values())) for lang in model.languages
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, computed solely from each row's full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties go
    to the language that sorts first. Every row is kept regardless of its id; existing columns with these two names are
    replaced. Texts and words may have any length, and empty input returns an empty result.
    """
    temp_col = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(
        temp_col, model.prediction(docs.sparkSession, text_or_empty())
    )
    return predicted.withColumns(
        {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    ).drop(temp_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    fill: str | None = None,
) -> DataFrame:
    """Keep the rows of ``docs`` whose prediction meets both ``min_score`` and the predicted language's minimum fit.

    The fit threshold lets a calibrated model also reject unknown scripts and junk. Rows are unchanged, except that
    nulls in the column named by ``fill`` are filled with the predicted language. A model with no languages rejects
    only texts that are null or have no letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "prediction")
    language, score, fit = (
        col(temp_col)[field] for field in ("lang_pred", "score", "fit")
    )
    filtered = docs.withColumn(
        temp_col, model.prediction(docs.sparkSession, text_or_empty())
    )
    filtered = filtered.filter((score > 0) & (score >= min_score))
    if model.least_fits:
        min_fits = map_from_arrays(
            lit(list(model.least_fits)), lit(list(model.least_fits.values()))
        )
        filtered = filtered.filter(fit >= min_fits[language])
    return (
        filtered.withColumn(fill, coalesce(col(fill).cast("string"), language))
        if fill
        else filtered
    ).drop(temp_col)
