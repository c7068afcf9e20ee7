"""Test the forward algorithm against exhaustive segmentation, and language ID accuracy on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mirepoix.llm import queries
from mirepoix.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from mirepoix.llm.lattice import PieceTrie, Segmentations
from mirepoix.llm.tokens import resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_DOCS, sort_rows, documents, read_stored_rows

VOCABULARY_PATH = resolve_vocabulary_path("piece_bpe_32k.model")
LABELLED_DOCS = [
    (
        1,
        "The children were walking through the old town, thinking of nothing but the weather.",
        "en",
    ),
    (
        2,
        "Die Kinder gingen durch die alte Stadt und dachten an nichts als das schöne Wetter.",
        "de",
    ),
    (3, "Дети шли по старому городу и думали только о погоде.", "ru"),
    (4, "孩子们走过老城区，只想着天气。" * 30, "zh"),
    (5, "no label", None),
    (6, None, "en"),
    (7, "12345", "digits"),
]


def segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


def test_lattice_sums_over_every_segmentation():
    trie = PieceTrie.of(
        [b" a", b" ab", b"ab", b"ba", b"aba", b"abab", b"bb", "é".encode()]
    )
    words = [b"a", b"ababab", b"bbb", "aébx".encode()]
    scores = np.log(np.random.default_rng(0).random((len(trie.pieces), 2)))
    segmented = Segmentations(
        pa.array(words), trie, lambda lattice: scores[lattice.pieces], part_bytes=100
    )
    log_likelihoods, [(lattice, edge_posteriors)] = (
        segmented.log_likelihoods(),
        segmented.edge_shares(),
    )
    for model_idx in range(2):
        expected_counts = Counter()
        for word_idx, word in enumerate(words):
            path_probs = {
                tuple(path): math.exp(scores[path, model_idx].sum())
                for path in segmentations(b" " + word, trie.pieces)
            }
            assert log_likelihoods[word_idx, model_idx] == pytest.approx(
                math.log(sum(path_probs.values()))
            )
            for path, probability in path_probs.items():
                for piece in path:
                    expected_counts[piece] += probability / sum(path_probs.values())
        assert {
            piece: edge_posteriors[lattice.pieces == piece, model_idx].sum()
            for piece in expected_counts
        } == pytest.approx(expected_counts)


@pytest.mark.parametrize("part_bytes", [1, 2, 5, 16, 56, 57, 58])
def test_chunking_a_word_preserves_likelihood_and_piece_counts(part_bytes):
    trie = PieceTrie.of([b" a", b" ab", b"ab", b"ba", b"aba", b"abab", b"bb"])
    word = pa.array([bytes(random.Random(0).choices(b"ab", k=60))])
    scores = np.log(np.random.default_rng(0).random((len(trie.pieces), 1)))

    def compute_likelihood_and_counts(chunk_bytes):
        segmented = Segmentations(
            word, trie, lambda lattice: scores[lattice.pieces], chunk_bytes
        )
        piece_counts = (
            np.bincount(lattice.pieces, posteriors[:, 0], len(scores))
            for lattice, posteriors in segmented.edge_shares()
        )
        return [segmented.log_likelihoods().item(), *sum(piece_counts)]

    assert compute_likelihood_and_counts(part_bytes) == pytest.approx(
        compute_likelihood_and_counts(1000)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, LABELLED_DOCS, "lang"), VOCABULARY_PATH
    )


def test_predicts_language_from_full_text(spark, model):
    cases = {
        "THINKING OF THE TOWN": "en",
        "the old town " * 300 + "durch die schöne Stadt " * 20_000: "de",
        "старый город": "ru",
        "天气" * 5000: "zh",
        "12 + 34 = 46 € 😀": "und",
        "": "und",
        None: "und",
    }
    rows = identify_languages(
        documents(spark, [(1, text, "xx") for text in cases], "lang"), model
    ).collect()
    assert model.languages == ("de", "en", "ru", "zh")
    assert {row.text: row.lang_pred for row in rows} == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )


def test_scores_match_reference_forward_algorithm(spark, model):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(model.trie.pieces)}

    def forward(word):
        log_alphas = [np.zeros(len(model.languages))]
        for end in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(0, end - 50), end)
                if word[start:end] in piece_ids
            )
            path_scores = [
                log_alphas[start] + model.log_probabilities[piece_ids[word[start:end]]]
                for start in starts
            ]
            log_alphas.append(np.logaddexp.reduce(path_scores))
        return log_alphas[-1]

    texts = [
        "in",
        "a Stadt, the 2 an",
        "孩子们走过老城区" * 210,
        "thinkingofthetown" * 300,
        "ding" * 10_000 + " und",
    ]
    words_per_text = (
        re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()) for text in texts
    )
    expected = np.array(
        [sum(forward(b" " + word) for word in words) for words in words_per_text]
    )
    assert model.log_likelihoods(pa.array(texts))[:, :-1] == pytest.approx(expected)
    log_joint = expected + model.log_priors
    posteriors = np.exp(
        log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
    )
    actual = identify_languages(documents(spark, enumerate(texts)), model).collect()
    assert {row.doc_id: (row.lang_pred, row.score) for row in actual} == {
        doc_id: (model.languages[probs.argmax()], pytest.approx(probs.max(), abs=1e-4))
        for doc_id, probs in enumerate(posteriors)
    }


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3"):
        train_language_model(
            documents(spark, LABELLED_DOCS, "lang"), VOCABULARY_PATH, max_languages=3
        )


def test_calibrated_filter_drops_unknown_scripts_and_junk_and_fills_missing_labels(
    spark, training_dir
):
    sample = read_stored_rows(training_dir, "documents", "doc_id", "text", "lang")
    clean_labels = {
        doc_id: lang
        for doc_id, text, lang in sample
        if re.fullmatch(r"(?:[^\W\d_]|[\s.,])+", text)
    }
    outlier_texts = [
        text for _, text, lang in LABELLED_DOCS if lang in ("ru", "zh")
    ] + [
        "كان الأطفال يسيرون في المدينة القديمة",
        "xkcd qwrtz zzkjh vvbnm pqxz wwkk jjqq",
        "%%% ### 1234567890 $$$ @@@ *** the &&& 0987654321 !!! ^^^ ((( )))",
        "".join(
            random.Random(0).choices(
                "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
                k=400,
            )
        ),
    ]
    rows = [
        (doc_id, text, lang if doc_id % 3 else None) for doc_id, text, lang in sample
    ]
    docs_df = documents(
        spark, rows + [(-1, text, None) for text in outlier_texts], "lang"
    )
    filtered_df = filter_by_language(
        docs_df, queries.train_language_filter(docs_df), fill="lang"
    )
    labels = dict(filtered_df.select("doc_id", "lang").collect())
    assert (
        filtered_df.columns == docs_df.columns
        and -1 not in labels
        and None not in labels.values()
    )
    assert len(clean_labels.items() & labels.items()) >= 0.99 * len(clean_labels) > 500


def test_filter_keeps_rows_unchanged(spark, model):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    assert sort_rows(filter_by_language(docs_df, model, min_score=0)) == [
        row for row in sort_rows(docs_df) if row[0] not in (9001, 9002, 9003)
    ]
    assert filter_by_language(documents(spark, []), model).collect() == []


def test_tie_resolves_to_first_language_and_fails_strict_filter(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same words", "b"), (2, "same words", "a")], "lang"),
        VOCABULARY_PATH,
        1,
    )
    docs_df = documents(spark, [(1, "same")])
    assert tuple(
        identify_languages(docs_df, tied_model).select("lang_pred", "score").first()
    ) == ("a", 0.5)
    assert filter_by_language(docs_df, tied_model, min_score=0.6).collect() == []


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    empty_model = train_language_model(documents(spark, [], "lang"), VOCABULARY_PATH)
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert (
        sort_rows(identify_languages(docs_df, empty_model).select("lang_pred", "score"))
        == [("und", 0)] * 2
    )
    assert sort_rows(filter_by_language(docs_df, empty_model).select("doc_id")) == [
        (1,)
    ]


def test_held_out_accuracy(spark, training_dir):
    labels = dict(read_stored_rows(training_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, training_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_held_out_documents_are_excluded_from_training(spark):
    docs = [
        (
            doc_id,
            "some words",
            "hidden" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "seen",
        )
        for doc_id in range(20)
    ]
    assert queries.train_language_identifier(
        documents(spark, docs, "lang")
    ).languages == ("seen",)
