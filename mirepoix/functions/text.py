"""Unicode normalization and tokenization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    concat_ws,
    java_method,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    when,
)

# Spark SQL has no NFKC function, but Spark bundles ICU for collations, and ICU's compose(text, true) applies NFKC.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_case(text: Column) -> Column:
    """Apply Unicode NFKC normalization, then lowercase. ASCII text is already NFKC and skips the first step."""
    nfkc_text = java_method(lit(_ICU_NORMALIZER), lit("compose"), text, lit(True))
    return lower(
        when(octet_length(text) > char_length(text), nfkc_text).otherwise(text)
    )


def tokens(text: Column) -> Column:
    """Normalize text and extract runs of a-z and 0-9, preserving order and duplicates. Null yields an empty array."""
    return regexp_extract_all(
        coalesce(normalize_case(text), lit("")), lit("[a-z0-9]+"), 0
    )


def tokenize_normalized(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Tokenize normalized, non-null texts on an executor, matching :func:`tokens`.

    Return the flattened tokens and the token count for each text.
    """
    padded = pc.binary_join_element_wise(texts, "", " ")
    text_ends = pc.binary_length(padded).to_numpy().cumsum()
    text_bytes = np.frombuffer(padded.buffers()[2], np.uint8)[
        : text_ends.max(initial=0)
    ]
    is_alnum = ((text_bytes >= ord("a")) & (text_bytes <= ord("z"))) | (
        (text_bytes >= ord("0")) & (text_bytes <= ord("9"))
    )
    starts, stops = np.flatnonzero(np.diff(is_alnum, prepend=False)).reshape(-1, 2).T
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(stops - starts, out=offsets[1:])
    flat_tokens = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(text_bytes[is_alnum])
    )
    return flat_tokens, np.diff(starts.searchsorted(text_ends), prepend=0)


def build_document_text(title: Column, lines: Column) -> Column:
    """Join a title and its ingredient lines with spaces to form the text used for duplicate search."""
    return concat_ws(" ", title, lines)


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first value that is neither null nor empty, or '' if there is none."""
    return coalesce(*[nullif(text, lit("")) for text in texts], lit(""))
