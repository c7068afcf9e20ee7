"""Test secret scanning against reference regexes and unseen strings. All keys are synthetic test data."""

import hashlib
import inspect
import math
import random
import re
import socket
import string
import unittest
from collections import Counter

import pyarrow as pa
import pyspark.ml.classification
import pytest

from mirepoix.llm.queries import secret_spans
from mirepoix.llm.secret_scan.markov import ALPHABET, train_randomness_model
from mirepoix.llm.secret_scan.samples import (
    build_labelled_samples,
    load_vocabulary_words,
)
from mirepoix.llm.secret_scan.scanning import find_secrets, redact_secrets
from mirepoix.llm.tokens import resolve_vocabulary_path
from mirepoix.sources.tables import load_table
from tests.llm.corpora import EDGE_CASE_DOCS, sort_rows, documents, read_stored_rows

SAMPLE_SCHEMA = "text string, style string, is_random boolean"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
SAMPLE_SECRET = "q7ZxK2vRw9TbYm4NfJ8sLp3D"


def find_reference_spans(text):
    matches = (
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, training_dir):
    words = load_vocabulary_words(resolve_vocabulary_path("byte_bpe_50k.json"))
    return train_randomness_model(
        build_labelled_samples(load_table(spark, training_dir, "documents"), words)
    )


def flagged_fraction(model, values):
    return (model.log_ratios(pa.array(list(values))) > model.threshold).mean()


def test_log_ratios_match_reference_ngram_model(spark):
    rng = random.Random(1)
    styles = {("keys", True): "abc12", ("codes", True): "AB-", (None, False): "aab_é"}
    rows = [
        ("".join(rng.choices(chars, k=9)), *style)
        for style, chars in styles.items()
        for _ in range(60)
    ]
    samples_df = spark.createDataFrame(
        [*rows, rows[0], (None, "keys", True), ("unlabelled", "keys", None)],
        SAMPLE_SCHEMA,
    )
    training_rows = samples_df.filter(
        "pmod(xxhash64(text), 4) != 0 AND is_random IS NOT NULL"
    ).collect()

    def extract_trigrams(text):
        symbols = [
            None,
            None,
            *(value if value in ALPHABET else None for value in (text or "").encode()),
        ]
        return zip(symbols, symbols[1:], symbols[2:])

    def compute_likelihood(text, style):
        trigrams = (
            gram
            for row in training_rows
            if row[1:] == style
            for gram in extract_trigrams(row.text)
        )
        ngram_counts = Counter(gram[skip:] for gram in trigrams for skip in range(3))
        likelihood = 1
        for gram in extract_trigrams(text):
            probability = 1 / (len(ALPHABET) + 1)
            for skip in (2, 1, 0):
                successor_counts = [
                    count
                    for ngram, count in ngram_counts.items()
                    if ngram[:-1] == gram[skip:-1]
                ]
                weight = 0.9 / max(sum(successor_counts) + 4 * len(successor_counts), 1)
                probability = (
                    weight * ngram_counts[gram[skip:]]
                    + (1 - weight * sum(successor_counts)) * probability
                )
            likelihood *= probability
        return likelihood

    values = ["", "a", "ab", "c21abc1", "ab_aébaa_", "B-AAB", "zzz"]
    style_likelihoods = [
        [compute_likelihood(value, style) for style in styles] for value in values
    ]
    expected = [
        math.log((p_keys + p_codes) / 2 / p_non_random)
        for p_keys, p_codes, p_non_random in style_likelihoods
    ]
    assert train_randomness_model(samples_df).log_ratios(
        pa.array(values)
    ) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    "alphabet, length",
    [
        (string.ascii_letters + string.digits, 20),
        (string.ascii_letters + string.digits + "+/", 40),
        (string.ascii_letters, 24),
        (string.ascii_lowercase + string.digits, 24),
        (string.ascii_uppercase + string.digits, 24),
        ("0123456789ABCDEF", 32),
        (string.ascii_lowercase, 40),
        # Two alphabets absent from the training data: base58 and lowercase base32.
        (re.sub("[0OIl]", "", string.digits + string.ascii_letters), 22),
        (string.ascii_lowercase + "234567", 32),
    ],
)
def test_detects_unseen_keys(model, alphabet, length):
    rng = random.Random(length)
    assert (
        flagged_fraction(
            model, ("".join(rng.choices(alphabet, k=length)) for _ in range(2000))
        )
        >= 0.97
    )


def test_low_false_positive_rate_on_code_identifiers(model):
    modules = (pyspark.ml.classification, pyspark.sql, pa.compute, unittest, socket)
    namespaces = [
        *modules,
        *(
            cls
            for module in modules
            for _, cls in inspect.getmembers(module, inspect.isclass)
        ),
    ]
    identifiers = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 12
    }
    assert len(identifiers) > 1000
    assert flagged_fraction(model, identifiers) <= 0.002
    assert (
        flagged_fraction(
            model,
            [
                "/usr/local/share/doc",
                "2024-05-13/2024-05-19",
                "4000123412341234",
                "x" * 40,
            ],
        )
        == 0
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "toKen",
        "secret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "é😀",
        "AKIA",
        "AKIA",
    ]
    fragments += ["ABCDEFG", "0123abcd", "deadbeef", "x.y", "passwd="]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [
        *enumerate([*texts, "é" * 3_000_000 + " token=" + "g" * 12]),
        *EDGE_CASE_DOCS,
    ]
    results = find_secrets(
        documents(spark, rows).withColumnRenamed("spans", "secrets"), model
    ).collect()
    actual = [
        (
            row.doc_id,
            row.text,
            [span[:3] for span in row.secrets if span.kind != "random"],
        )
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, text, find_reference_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for *_, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_and_redacts_random_strings(spark, model):
    path = "documentation/development/configuration/authentication/"
    cases = {
        f"naïve 😀 {SAMPLE_SECRET}, and {SAMPLE_SECRET[::-1]}": "naïve 😀 [SECRET], and [SECRET]",
        f"see {3 * path}{SAMPLE_SECRET}/{path} now": f"see {3 * path}[SECRET]/{path} now",
        f'password = "{SAMPLE_SECRET}" stays named': 'password = "[SECRET]" stays named',
        "token: 0123456789abcdef0123": "token: [SECRET]",
        "call getCustomerAddress with MAX_RETRY_COUNT": "call getCustomerAddress with MAX_RETRY_COUNT",
        "": "",
        None: None,
    }
    docs_df = documents(spark, enumerate(cases)).coalesce(1)
    assert sort_rows(
        redact_secrets(docs_df, model).select("doc_id", "text")
    ) == sort_rows(enumerate(cases.values()))
    spans = dict(find_secrets(docs_df, model).select("doc_id", "secrets").collect())
    assert [span[:3] for span in spans[0]] == [("random", 8, 32), ("random", 38, 62)]
    assert [span.kind for span in spans[2]] == ["assign"]


def test_untrained_model_reports_only_rule_based_spans(spark):
    untrained_model = train_randomness_model(spark.createDataFrame([], SAMPLE_SCHEMA))
    spans = (
        find_secrets(
            documents(spark, [(1, f"{SAMPLE_SECRET} {'ab' * 8}")]), untrained_model
        )
        .first()
        .secrets
    )
    assert [span.kind for span in spans] == ["hex"]
    assert find_secrets(documents(spark, []), untrained_model).collect() == []


def test_raises_when_max_styles_exceeded(spark):
    samples_df = spark.range(40).selectExpr(
        "string(id) AS text", "string(id) AS style", "id % 2 = 0 AS is_random"
    )
    with pytest.raises(ValueError, match="more than 3 styles"):
        train_randomness_model(samples_df, max_styles=3)


def test_query_reports_rule_based_spans_and_rarely_flags_prose(spark, training_dir):
    results_by_id = {
        row.doc_id: row for row in secret_spans(spark, training_dir).collect()
    }
    docs_with_extra_spans = 0
    for doc_id, text in read_stored_rows(training_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        expected = (
            *(counts[kind] for kind, *_ in REFERENCE_RULES),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert results_by_id[doc_id][1:5] == expected
        docs_with_extra_spans += results_by_id[doc_id].spans != serialized
    assert docs_with_extra_spans <= len(results_by_id) / 500
