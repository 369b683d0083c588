"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from gradeloom.llm import jobs
from gradeloom.llm.crf import WINDOW_RADIUS, Crf, build_shape_windows
from gradeloom.llm.pii import detect_pii, fit_tagger, find_pattern_spans, redact_pii
from gradeloom.llm.pii_examples import LABELLED_SCHEMA, generate_labelled_examples
from gradeloom.llm.word_shapes import N_SHAPES
from gradeloom.sources.local import create_local_df
from tests.llm.corpora import (
    to_document_rows,
    collect,
    documents,
    sort_rows,
    edge_case_documents,
)
from tests.support import read_records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_labelled_examples(spark))


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_linear_time_patterns_match_reference_patterns():
    rng = np.random.default_rng(0)
    fragments = [
        "a",
        "a.b",
        "@",
        "_",
        "+",
        "-",
        ".",
        " ",
        "(",
        "0",
        "1",
        "25",
        "256.",
        "1.2.",
        "4111 1111",
        "٣",
        "+49 30",
    ]
    detected_kinds = set()
    for _ in range(4000):
        text = "".join(rng.choice(fragments, 30))
        assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)
        detected_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert detected_kinds == set(REFERENCE_PATTERNS)


def test_patterns_avoid_excessive_backtracking_on_long_input():
    text = "a" * 500_000 + " @ " + "7" * 500_000 + " " + "0" * 5000 + "1.2.3.4"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def random_model() -> tuple[Crf, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    crf = Crf(
        rng.normal(size=(2 * WINDOW_RADIUS + 1, N_SHAPES, 3)) / 3,
        rng.normal(size=(3, 3)),
    )
    return crf, rng.integers(1, 6, 13), np.array([3, 1, 5, 4])


def score_all_tag_sequences(
    crf: Crf, shapes: np.ndarray
) -> dict[tuple[int, ...], float]:
    scores = crf.token_scores(build_shape_windows(shapes, np.array([len(shapes)])))
    return {
        tags: scores[range(len(tags)), tags].sum()
        + crf.transitions[(0, *tags), (*tags, 0)].sum()
        for tags in product(range(3), repeat=len(shapes))
    }


def test_viterbi_finds_highest_scoring_tag_sequence():
    crf, shapes, lengths = random_model()
    line_scores = [
        score_all_tag_sequences(crf, line)
        for line in np.split(shapes, np.cumsum(lengths)[:-1])
    ]
    assert crf.viterbi(shapes, lengths).tolist() == [
        tag for scores in line_scores for tag in max(scores, key=scores.get)
    ]


def test_gradient_matches_finite_difference():
    crf, shapes, lengths = random_model()
    tags = np.arange(len(shapes)) % 3
    offsets = np.cumsum(lengths)[:-1]
    direction = [
        np.random.default_rng(2).normal(size=weights.shape)
        for weights in (crf.emissions, crf.transitions)
    ]

    def loss(step: float) -> float:
        perturbed = Crf(
            crf.emissions + step * direction[0], crf.transitions + step * direction[1]
        )
        lines = zip(
            (
                score_all_tag_sequences(perturbed, line)
                for line in np.split(shapes, offsets)
            ),
            np.split(tags, offsets),
        )
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(true_tags)]
            for scores, true_tags in lines
        )

    gradient = crf.gradient(shapes, lengths, tags)
    directional_derivative = (gradient.emissions * direction[0]).sum() + (
        gradient.transitions * direction[1]
    ).sum()
    assert directional_derivative == pytest.approx(
        (loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_precision_and_recall_on_held_out_lines(spark, tagger):
    texts, labels = zip(*collect(generate_labelled_examples(spark, 1500, seed=1)))
    expected = {(i, *span.values()) for i, spans in enumerate(labels) for span in spans}
    predicted = {
        (i, *span[:3]) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(expected), len(predicted))


def test_redacts_pattern_and_model_spans_and_preserves_other_text(spark, tagger):
    redactions = {
        "😀 Mail jo.doe@mail.example.com today": "😀 Mail <EMAIL> today",
        "Ask Dr. Jane Roe on (555) 010-9999 or\nat jane [at] example [dot] org": (
            "Ask Dr. <NAME> on <PHONE> or\nat <EMAIL>"
        ),
        'set token = "04dbebab91ab85687d33eeaaf9ac699e" on 10.0.0.7': 'set token = "<SECRET>" on <IP>',
        "with password=00ff00ff00ff00ff00 and MADEUP00KEY11FOR22TEST": "with password=<SECRET> and <SECRET>",
        "both at once +4222222222222 here": "both at once <PHONE> here",
    }
    hard_negative = "Version 2.0 of the Apache License came out on 2004-01-15, as order 1234567812345678."
    clean_rows = [*edge_case_documents(), (20, hard_negative)]
    docs = documents(spark, [*enumerate(redactions, 30), *clean_rows])
    assert collect(redact_pii(docs, tagger)) == to_document_rows(
        [*enumerate(redactions.values(), 30), *clean_rows]
    )
    assert detect_pii(docs, tagger).count() == len(redactions) + len(clean_rows)


def test_empty_tables_and_incomplete_labels(spark, tagger):
    assert detect_pii(documents(spark, []), tagger).count() == 0
    assert redact_pii(documents(spark, []), tagger).count() == 0
    assert tagger.spans([""]) == [[]]
    for labelled_rows in (
        [],
        [(None, None), ("some words", [None, {"kind": None, "start": 0, "end": 4}])],
    ):
        untrained_tagger = fit_tagger(
            create_local_df(spark, labelled_rows, LABELLED_SCHEMA)
        )
        assert untrained_tagger.spans(["Dr. Jane Roe a@b.co"]) == [
            [("email", 13, 19, True)]
        ]


def test_job_reports_pattern_matches_and_ignores_plain_text(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    result = collect(jobs.personal_data(spark, sample_dir))
    assert sort_rows((row[0],) for row in result) == sort_rows(
        (doc_id,) for doc_id in texts
    )
    for doc_id, *counts, digest, spans in result:
        pattern_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert set(pattern_spans) <= set(spans.split(","))
        assert not spans or pattern_spans or "token = " in texts[doc_id].lower()
