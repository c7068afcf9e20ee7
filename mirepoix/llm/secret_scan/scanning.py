"""Secret detection and redaction. Each row is processed independently, so no shuffle is needed."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from mirepoix.llm.arrays import lengths_to_offsets, numbers, release_memory, row_indices
from mirepoix.llm.frames import broadcast_with_code, text_or_empty
from mirepoix.llm.secret_scan.markov import ALPHABET, RandomnessModel
from mirepoix.llm.words import Words, slice_texts_by_bytes

# Patterns for an assignment to a credential-like name, a cloud access key and a hexadecimal string. The last capture
# group of each is the secret value, which must meet the given minimum length.
FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]{14,})", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
KINDS = (*FORMATS, "random")
# Shorter strings cannot be reliably distinguished from ordinary words.
MIN_LENGTH = 12

RUN_BYTE_MASK = bytes(value in ALPHABET for value in range(256))
_ALNUM_BYTE_MASK = bytes(bytes([value]).isalnum() for value in range(256))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    log_ratio: float | None = None


_SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()],
        )
    )
)


def _filter_runs(runs: Words, mask: np.ndarray) -> Words:
    return replace(
        runs,
        starts=runs.starts[mask],
        ends=runs.ends[mask],
        bounds=lengths_to_offsets(mask)[runs.bounds],
    )


def find_long_runs(texts: pa.Array, byte_mask: bytes, min_length: int) -> Words:
    runs = Words.of(texts, byte_mask)
    return _filter_runs(runs, runs.ends - runs.starts >= min_length)


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield ``(row, span)`` for each pattern match. Arrow prefilters the rows but does not report match positions."""
    for kind, (pattern, min_length) in FORMATS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    yield row, Span(kind, *match.span(), match.start(match.lastindex))


def _find_random_spans(
    texts: pa.Array, model: RandomnessModel, min_length: int
) -> Iterator[tuple[int, Span]]:
    """Yield ``(row, span)`` for each random-looking string.

    Both whole runs and their alphanumeric segments are scored, because a long path may contain a short key.
    """
    for byte_mask in (RUN_BYTE_MASK, _ALNUM_BYTE_MASK):
        runs = find_long_runs(texts, byte_mask, min_length)
        ratios = model.log_ratios(runs.to_arrow())
        if (is_random := ratios > model.threshold).any():
            runs = _filter_runs(runs, is_random)
            rows = row_indices(runs.counts)
            continuation_bytes = np.flatnonzero(runs.data >> 6 == 0b10)
            text_starts = lengths_to_offsets(numbers(pc.utf8_length(texts)) + 1)
            starts = (
                runs.starts
                - continuation_bytes.searchsorted(runs.starts)
                - text_starts[rows]
            )
            columns = rows, starts, starts + runs.ends - runs.starts, ratios[is_random]
            for row, start, end, ratio in zip(*(column.tolist() for column in columns)):
                yield row, Span("random", start, end, start, ratio)


def _drop_nested_random_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans in sorted order, skipping random spans that are contained in an earlier span."""
    max_end = 0
    for span in sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), -span.end)
    ):
        if span.kind in FORMATS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int,
    return_type: pa.DataType,
    result_fn: Callable[..., object],
) -> Column:
    """Return a column with ``result_fn(text, spans)`` for texts that contain secrets, and null otherwise."""
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row: dict[int, list[Span]] = defaultdict(list)
        for rows in slice_texts_by_bytes(texts):
            for row, span in (
                *_find_pattern_spans(texts[rows]),
                *_find_random_spans(texts[rows], broadcast_model.value, min_length),
            ):
                spans_by_row[rows.start + row].append(span)
        release_memory()
        results = {
            row: result_fn(texts[row], list(_drop_nested_random_spans(spans)))
            for row, spans in spans_by_row.items()
        }
        return pa.array(map(results.get, range(len(texts))), return_type)

    return arrow_udf(scan, from_arrow_type(return_type))(text_or_empty())


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Add a ``secrets`` column listing the ``kind``, ``start`` and ``end`` (in code points) of each secret in the text.

    The leftmost non-overlapping matches of each pattern in ``FORMATS`` are always reported; ``value_start`` is where
    the secret value begins, after the name in an assignment. Other runs of at least ``min_length`` letters, digits and
    ``+/_-`` that the model classifies as random are reported as kind 'random', with their ``log_ratio``. This also
    flags checksums and UUIDs. Spans are sorted by start, then by the order of ``KINDS``.

    Null and empty texts have no secrets, and long texts are scanned in full. All rows are preserved, regardless of ids
    or duplicates; empty input returns no rows. An existing ``secrets`` column is overwritten.
    """
    spans = _scan_secrets(docs, model, min_length, _SPANS_TYPE, lambda _, spans: spans)
    return docs.withColumn("secrets", coalesce(spans, array()))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = MIN_LENGTH,
    tag: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret detected by :func:`find_secrets` with ``tag``, merging overlapping secrets into one tag.

    The name in an assignment is preserved. Texts without secrets, including nulls, and all other columns are unchanged.
    """

    def redact(text: pa.StringScalar, spans: list[Span]) -> str:
        original, pieces, max_end = text.as_py(), [], 0
        for start, end in sorted((span.value_start, span.end) for span in spans):
            if start >= max_end:
                pieces += original[max_end:start], tag
            max_end = max(max_end, end)
        return "".join([*pieces, original[max_end:]])

    return docs.withColumn(
        "text",
        coalesce(_scan_secrets(docs, model, min_length, pa.string(), redact), "text"),
    )
