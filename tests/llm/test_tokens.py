"""Test sequence packing and token files against full-text encoding by the ``tokenizers`` library."""

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from mirepoix.llm import queries, tokens
from mirepoix.llm.packing import assemble_sequences, pack_documents
from mirepoix.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sort_rows,
    documents,
    prose,
    read_stored_rows,
)

BY_BYTES, BY_WORDS = (
    tokens.resolve_vocabulary_path(name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
FRAGMENTS = [
    *" \n\t\r.,'aZ1×é\u0301\u00a0\u0085\u2003\u3000Σ漢😀\x00\x1c",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    " The",
    " éa",
    " İß",
    "<|endoftext|>",
]
DOCS = [
    (doc_id, " ".join(prose(random.Random(doc_id), 7 * doc_id))) for doc_id in range(40)
]
DOCS += [*EDGE_CASE_DOCS, (77, "long " * 20_000)]


def encode_with_reference(path, texts, eos_id):
    return [
        [*encoding.ids, eos_id]
        for encoding in Tokenizer.from_file(path).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_with_encoder(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()), 7)
    return [
        row.tolist()
        for _, ids, offsets in batches
        for row in np.split(ids, offsets[1:-1])
    ]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("path", [BY_BYTES, BY_WORDS])
def test_chunked_encoding_matches_full_text_encoding(
    monkeypatch, path, special_as_text
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    encoder = tokens.Encoder(path, special_as_text)
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = special_as_text

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
                "".join
            ),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        assert encode_with_encoder(encoder, texts) == [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("path", [BY_BYTES, BY_WORDS])
def test_encoding_matches_reference_for_european_letters(path):
    texts = [f" {letter}a{letter} {letter}" for letter in map(chr, range(0x530))]
    assert encode_with_encoder(tokens.Encoder(path), texts) == encode_with_reference(
        path, texts, 7
    )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(BY_BYTES).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    path = str(tmp_path / "other.json")
    texts = ["one, two.\nthree", ""]
    assert encode_with_encoder(tokens.Encoder(path), texts) == encode_with_reference(
        path, texts, 7
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(spark):
    pieces_df = pack_documents(documents(spark, DOCS), BY_WORDS, 1, sequence_length=100)
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert [100 * row.sequence_id + row.offset for row in rows] == [
        0,
        *accumulate(row.length for row in rows),
    ][:-1]
    assert all(
        0 < row.length == len(unpack_token_ids(row)) <= 100 - row.offset for row in rows
    )
    rebuilt_docs = []
    for row in rows:
        if row.start == 0:
            rebuilt_docs.append((row.doc_id, row.doc_tokens, []))
        assert (row.doc_id, row.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(row))
    encoded_docs = encode_with_reference(BY_WORDS, [text for _, text in DOCS], 1)
    assert sort_rows(rebuilt_docs) == sort_rows(
        (doc_id, len(ids), ids) for (doc_id, _), ids in zip(DOCS, encoded_docs)
    )

    sequences = (
        assemble_sequences(pieces_df, pad_id=0, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [token for row in rows for token in unpack_token_ids(row)]
    assert [
        token for row in sequences for token in unpack_token_ids(row)[: row.length]
    ] == token_stream
    assert [piece.offset for row in sequences for piece in row.boundaries] == [
        row.offset for row in rows
    ]


@pytest.mark.parametrize(("text", "padded_length"), [("a b c", 4), ("a b c d", 16)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, text, padded_length):
    pieces_df = pack_documents(
        documents(spark, [(1, text)]), BY_WORDS, 1, sequence_length=16
    )
    sequence = assemble_sequences(pieces_df, 300, 16).first()
    assert unpack_token_ids(sequence)[sequence.length :] == [300] * (
        padded_length - sequence.length
    )


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    write_token_files(documents(spark, DOCS), str(tmp_path), BY_BYTES, 0)
    docs = sorted(
        DOCS, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    encoded_docs = encode_with_reference(BY_BYTES, [text for _, text in docs], 0)
    expected = [
        (doc[0], start, len(ids), ids)
        for doc, start, ids in zip(
            docs, [0, *accumulate(map(len, encoded_docs))], encoded_docs
        )
    ]
    assert sort_rows(read_token_files(spark, str(tmp_path))) == sort_rows(expected)
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == encoded_docs


def test_token_files_have_stripes_indexes_and_bloom_filters(spark, tmp_path):
    docs_df = spark.range(40_000).selectExpr(
        "2 * id AS doc_id", "repeat(concat(' w', id % 997, ' v', id % 991), 8) AS text"
    )
    write_token_files(
        docs_df, str(tmp_path), BY_BYTES, 0, OrcLayout(stripe_bytes=1 << 14)
    )
    jvm = spark._jvm
    largest_file = max(
        (tmp_path / "tokens").glob("*.orc"), key=lambda path: path.stat().st_size
    )
    options = jvm.org.apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.orc.OrcFile.createReader(
        jvm.org.apache.hadoop.fs.Path(str(largest_file)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList().toArray()
    }
    assert len(reader.getStripes()) > 1
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumns(5).getKind().name() == "DIRECT_V2"

    for doc_id, max_rows_scanned in ((5000, 1000), (5001, 0)):
        lookup_df = read_token_files(spark, str(tmp_path)).filter(f"doc_id = {doc_id}")
        assert len(lookup_df.collect()) == bool(max_rows_scanned)
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= max_rows_scanned


def test_handles_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BY_BYTES, 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(documents(spark, []), BY_WORDS, 1).collect() == []


def test_queries_match_reference_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_ids = encode_with_reference(BY_BYTES, texts, 0)
    expected = zip(
        doc_ids,
        [0, *accumulate(map(len, token_ids))],
        map(len, token_ids),
        map(crc32, token_ids),
    )
    assert sort_rows(queries.stored_token_ids(spark, sample_dir)) == sort_rows(expected)

    token_ids = dict(zip(doc_ids, encode_with_reference(BY_WORDS, texts, 1)))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        piece.ids_crc32 == crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
