"""Tests for the compact encodings and word hashes used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mirepoix.llm import exchange
from mirepoix.llm.arrays import lengths_to_offsets, rebatch_by_group
from mirepoix.llm.words import Words
from tests.llm.corpora import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1)))
def test_varint_and_delta_encodings_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, rows)), int))
    decoded, decoded_offsets = exchange.decode_varints(
        exchange.encode_varints(values, offsets)
    )
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )
    assert exchange.decode_deltas(
        exchange.encode_deltas(values, offsets)[1:]
    ).tolist() == sum(rows[1:], [])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"a\x00é \n\x0b\x1c", "12345678"])).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    flat_words = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.to_arrow().cast(pa.string()).to_pylist() == flat_words
    assert (
        len(set(flat_words))
        == len(set(words.hashes()))
        == len(set(zip(flat_words, words.hashes())))
    )


def test_rebatch_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [3, 4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_group(batches, "key")] == [
        [1, 1, 1, 2],
        [3, 3, 3],
        [4],
    ]
