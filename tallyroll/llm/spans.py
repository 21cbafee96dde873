"""Span types and redaction logic shared by the secret and PII scanners."""

from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.tasks import (
    BroadcastModel,
    make_chunked_udf,
    make_struct_array,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)

REDACTION_MARKER = "[REDACTED]"

_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, is_plain: boolean>>, redacted string"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_plain": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A finding at code point offsets `[start, end)`. `is_plain` is true if a pattern matched the raw text."""

    kind: str
    start: int
    end: int
    is_plain: bool


class Scanner(Protocol):
    """Finds spans in a text. `hint` is an RE2 prefilter that must match every text for which `find` returns spans."""

    hint: str

    def find(self, text: str) -> list[Span]: ...


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, covered_until = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= covered_until:
            parts.append(text[covered_until : span.start])
        covered_until = max(covered_until, span.end)
    return marker.join([*parts, text[covered_until:]])


def scan_and_redact(
    docs_df: DataFrame, scanner: Scanner, text_column: str, marker: str
) -> DataFrame:
    """Add the `spans` found by `scanner` and the `redacted` text, with one `marker` per group of overlapping spans.

    A linear-time regex prefilter selects the texts to scan in each chunk. Texts without spans are left unchanged.
    """
    broadcast_scanner = BroadcastModel(docs_df.sparkSession, scanner)

    def scan_chunk(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        redacted_texts = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, broadcast_scanner.value.hint)
        ).to_pylist():
            if spans := broadcast_scanner.value.find(text := texts[row].as_py()):
                spans_by_row[row], redacted_texts[row] = spans, _redact_spans(
                    text, spans, marker
                )
        return make_struct_array(
            spans=pa.array(spans_by_row, pa.list_(_SPAN_TYPE)),
            redacted=pa.array(redacted_texts, pa.string()),
        )

    findings = make_chunked_udf(scan_chunk, _FINDINGS_SCHEMA)(
        sanitize_text(text_column)
    )
    scanned_df = docs_df.withColumn(temp_column := temp_column_name(), findings)
    redacted = F.coalesce(f"{temp_column}.redacted", F.col(text_column).cast("string"))
    return with_struct_fields(
        scanned_df, F.col(temp_column).withField("redacted", redacted)
    ).drop(temp_column)
