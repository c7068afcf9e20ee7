"""PII detection and redaction. Each row is processed independently, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mirepoix.llm.personal_data.candidates import (
    find_strict_spans,
    find_candidate_spans,
)
from mirepoix.llm.personal_data.classifier import SpanClassifier
from mirepoix.llm.personal_data.expressions import let, prefix_scan

_SANITIZED_TEXT = "make_valid_utf8(coalesce(string(text), ''))"


def _running_max_end(spans: str) -> str:
    """Return SQL for the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(f"transform({spans}, span -> span.end)", "greatest({}, {})")


def _detect_spans(text: str, classifier: SpanClassifier) -> str:
    def with_sort_keys(spans: str, certain: bool) -> str:
        sort_keys = (
            f"'start', span.start, 'shorter', -span.stop, 'doubtful', {not certain}"
        )
        return f"transform({spans}, span -> named_struct({sort_keys}, 'kind', span.kind, 'end', span.stop))"

    accepted = f"filter({find_candidate_spans(text)}, span -> {classifier.accepts()})"
    deduplicated = (
        "filter(ordered, (span, i) -> NOT span.doubtful OR span.end > reach[i])"
    )
    span_struct = "named_struct('kind', span.kind, 'start', span.start, 'end', span.end, 'certain', NOT span.doubtful)"
    return let(
        f"transform({deduplicated}, span -> {span_struct})",
        ordered=f"sort_array(concat({with_sort_keys(find_strict_spans(text), True)}, {with_sort_keys(accepted, False)}))",
        reach=_running_max_end("ordered"),
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` column of detected PII: ``kind``, ``start`` and ``end`` in code points, and ``certain``.

    Spans flagged ``certain`` match a strict format and are always kept, even if they overlap. The rest are candidates
    accepted by the classifier and not contained in an earlier span. Spans are sorted by start, then longest first.

    Each span is classified using only its value and surrounding characters. Null or empty texts have no spans, and
    long texts are not truncated. All rows are preserved regardless of id, and empty input gives empty output. An
    existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", expr(let(_detect_spans("whole", classifier), whole=_SANITIZED_TEXT))
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag.

    Texts without PII, including nulls, and all other columns are unchanged.
    """

    # UTF-32 is fixed-width, so slicing does not rescan the text from the start for every span. Prepending a space to
    # each slice stops the decoder from treating its first character as a byte order mark.
    def slice_text(start: str, end: str) -> str:
        byte_slice = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"substr(decode(concat(X'00000020', {byte_slice}), 'UTF-32'), 2)"

    tagged = f"if(span.start < reach[i], '', {slice_text('reach[i]', 'span.start')} || '[' || upper(span.kind) || ']')"
    redacted = let(
        f"array_join(transform(found, (span, i) -> {tagged}), '') || substr(whole, element_at(reach, -1) + 1)",
        wide="encode(whole, 'UTF-32')",
        reach=_running_max_end("found"),
    )
    text = let(
        f"if(size(found) = 0, text, {redacted})",
        whole=_SANITIZED_TEXT,
        found=_detect_spans("whole", classifier),
    )
    return docs.withColumn("text", expr(text))
