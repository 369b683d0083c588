"""Detection and redaction of personally identifiable information (PII) in documents.

Strict regexes match well-formed email addresses, IP addresses, card numbers and international phone numbers. A
conditional random field (CRF) over word shapes detects what they miss: local phone numbers, obfuscated addresses,
names after a title, secret keys and so on. The CRF is trained on a small labelled table and decodes every line of
every document, in size-bounded batches and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, struct, when, xxhash64

from gradeloom.llm.corpus import (
    split_ranges_by_size,
    document_id,
    lengths_to_offsets,
    sanitized_text,
    unpack_with_text,
)
from gradeloom.llm.crf import Crf, train_crf
from gradeloom.llm.word_shapes import ShapeTokenizer, passes_luhn

_TAG_BATCH_BYTES = 2**21
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each PII kind to a regex and a validator. A match can only start at the beginning of a run of its leading
# characters, or where the previous match ended. Anchoring there changes no results and keeps long runs linear-time.
PATTERNS = {
    "email": (
        regex.compile(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
_PREFILTER_CHARS = "@0123456789"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches that pass validation, for each PII kind in order."""
    if not any(character in text for character in _PREFILTER_CHARS):
        return []
    return [
        Span(kind, *match.span(), True)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


@dataclass(frozen=True)
class Tagger:
    """A trained BIO tagger for PII. Tag 2k + 1 begins a span of ``kinds[k]``, and tag 2k + 2 continues it."""

    kinds: list[str]
    crf: Crf
    shaper: ShapeTokenizer

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's regex spans plus any CRF spans they do not fully cover, sorted by kind and start."""
        text_spans = [find_pattern_spans(text) for text in texts]
        offsets = lengths_to_offsets([len(text) + 1 for text in texts]).tolist()
        pattern_mask = np.zeros(offsets[-1], bool)
        for offset, spans in zip(offsets, text_spans):
            for span in spans:
                pattern_mask[offset + span.start : offset + span.end] = True
        kinds, starts, ends = self._decode("\n".join(texts))
        for kind, start, end, row in zip(
            kinds, starts, ends, np.searchsorted(offsets, starts, side="right") - 1
        ):
            if not pattern_mask[start:end].all():
                text_spans[row].append(
                    Span(
                        self.kinds[kind],
                        start - offsets[row],
                        end - offsets[row],
                        False,
                    )
                )
        return [
            sorted(spans, key=lambda span: (self.kinds.index(span.kind), span.start))
            for spans in text_spans
        ]

    def _decode(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Run Viterbi decoding and return the kind index, start and end of each span."""
        tokens = self.shaper.tokenize(text)
        tags = self.crf.viterbi(tokens.shapes, tokens.line_lengths)
        kinds = (tags - 1) // 2
        is_continuation = (tags % 2 == 0) & (kinds == np.roll(kinds, 1))
        is_continuation[lengths_to_offsets(tokens.line_lengths)[:-1]] = False
        is_start = (tags > 0) & ~is_continuation
        is_end = (tags > 0) & ~np.roll(is_continuation, -1)
        return (
            kinds[is_start].tolist(),
            tokens.starts[is_start].tolist(),
            tokens.ends[is_end].tolist(),
        )


def fit_tagger(labelled_df: DataFrame, max_rows: int = 20_000) -> Tagger:
    """Train a tagger on short ``text`` rows labelled with ``spans`` (``kind``, ``start``, ``end``, in code points).

    At most ``max_rows`` rows, sampled by hash, are collected to the driver. Null texts and incomplete spans are
    ignored. With no training rows, the CRF detects nothing and only the regexes apply.
    """
    sample = (
        labelled_df.select(sanitized_text(), "spans")
        .orderBy(xxhash64("text", "spans"))
        .limit(max_rows)
        .toArrow()
    )
    texts, labels = sample.to_pydict().values()
    valid_spans = [
        [span for span in spans or [] if span and None not in span.values()]
        for spans in labels
    ]
    kinds = [
        *PATTERNS,
        *sorted(
            {span["kind"] for spans in valid_spans for span in spans} - set(PATTERNS)
        ),
    ]
    tokenizer = ShapeTokenizer()
    tokens = tokenizer.tokenize("\n".join(texts))
    tags = np.zeros(len(tokens.shapes), np.intp)
    for offset, text, spans in zip(
        lengths_to_offsets([len(text) + 1 for text in texts]), texts, valid_spans
    ):
        for span in spans:
            first_token, end_token = np.searchsorted(
                tokens.starts,
                offset + np.clip([span["start"], span["end"]], 0, len(text)),
            )
            tags[first_token:end_token] = (
                2 * kinds.index(span["kind"])
                + 1
                + (np.arange(first_token, end_token) > first_token)
            )
    line_offsets = lengths_to_offsets(tokens.line_lengths)
    sequences = [
        (tokens.shapes[start:end], tags[start:end])
        for start, end in zip(line_offsets, line_offsets[1:])
    ]
    return Tagger(kinds, train_crf(sequences, 2 * len(kinds) + 1), tokenizer)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found by :meth:`Tagger.spans` for each row of ``docs``.

    Null and empty texts have no spans, and long texts and lines are not truncated. Spans may overlap. Null ids
    and duplicate rows are preserved, other columns are dropped, and empty input gives empty output.
    """
    data_type = (
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    spans = _apply_tagger_udf(
        tagger, lambda _, spans: spans, data_type, pa.list_(_SPAN_TYPE)
    )
    return docs.select(document_id(), spans.alias("spans"))


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return all rows of ``docs`` with each PII span replaced by a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null. ``n_chars`` is
    recomputed, and other columns are unchanged.
    """
    redacted_df = docs.select(
        struct("*").alias("row"),
        _apply_tagger_udf(tagger, _redact, "string", pa.string()).alias("redacted"),
    )
    return unpack_with_text(redacted_df, when(isnotnull("row.text"), col("redacted")))


def _apply_tagger_udf(
    tagger: Tagger,
    result_fn: Callable[[str, list[Span]], object],
    sql_type: str,
    arrow_type: pa.DataType,
) -> Column:
    """Return a column that tags each text and evaluates ``result_fn(text, spans)``."""

    @arrow_udf(sql_type)
    def tag_batch(batch: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start, end in split_ranges_by_size(
            pc.binary_length(batch).to_numpy(), _TAG_BATCH_BYTES
        ):
            texts = batch[start:end].to_pylist()
            chunks.append(
                pa.array(list(map(result_fn, texts, tagger.spans(texts))), arrow_type)
            )
        return pa.concat_arrays(chunks)

    return tag_batch(sanitized_text())


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
