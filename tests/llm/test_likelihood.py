from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gradeloom.llm import jobs
from gradeloom.llm.lattice import Lattice, PieceTrie
from gradeloom.llm.likelihood import load_piece_model, score_documents
from tests.llm.corpora import (
    collect,
    documents,
    lower_ascii,
    edge_case_documents,
    split_words,
)
from tests.support import assert_rows


def enumerate_segmentations(text: bytes, pieces: list[bytes]) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


def test_lattice_marginalises_over_all_segmentations():
    pieces = [
        b" a",
        b"ab",
        b"ba",
        b"aba",
        b" abab",
        "é".encode(),
        b"cc",
        *(bytes([byte]) for byte in range(256)),
    ]
    log_weights = np.random.default_rng(0).uniform(-6, -1, len(pieces))
    words = ["ababa", "x", "abécccab", "a", "bab"]
    counts = np.array([3, 1, 2, 0, 5])
    log_marginals = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(f" {word}".encode(), pieces))
        log_marginals.append(
            np.logaddexp.reduce([log_weights[path].sum() for path in paths])
        )
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * np.exp(log_weights[path].sum() - log_marginals[-1]),
            )
    lattice = Lattice(words, PieceTrie(pieces), log_weights)
    assert lattice.log_marginals() == pytest.approx(log_marginals)
    assert lattice.expected_counts(counts) == pytest.approx(expected_counts)


def test_scores_use_vocabulary_weights_without_training_rows(spark, piece_model):
    model = load_piece_model(piece_model)
    log_weights = dict(zip(model.pieces, model.log_weights))
    assert np.exp(model.log_weights).sum() == pytest.approx(1)

    @cache
    def log10_marginal(word: str) -> float:
        text, log_alpha = f" {word}".encode(), [0.0]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(0, end - 48), end)
                if text[start:end] in log_weights
            )
            log_alpha.append(
                np.logaddexp.reduce(
                    [
                        log_alpha[start] + log_weights[text[start:end]]
                        for start in starts
                    ]
                )
            )
        return float(log_alpha[-1]) / math.log(10)

    expected = [
        (
            doc_id,
            len(words) + 1,
            0,
            0,
            0.0,
            sum(map(log10_marginal, words)) + (len(words) + 1) * math.log10(0.5),
        )
        for doc_id, words in (
            (doc_id, split_words(lower_ascii(text)))
            for doc_id, text in edge_case_documents()
        )
    ]
    assert_rows(
        score_documents(
            documents(spark, edge_case_documents()), piece_model, lit(False)
        ),
        expected,
    )


def test_job_counts_all_training_words(spark, mixed_rows, mixed_dir):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1,
            [*split_words(lower_ascii(text)), None],
        )
        for doc_id, text in mixed_rows
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_metrics(tokens: list[str | None]) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )

    expected = [
        (doc_id, held_out, *compute_metrics(tokens))
        for doc_id, held_out, tokens in rows
    ]
    assert_rows(jobs.lattice_scores(spark, mixed_dir).drop("score"), expected)


def test_adaptation_improves_held_out_likelihood(spark, mixed_rows, piece_model):
    docs = documents(spark, mixed_rows[:200])
    is_training = col("doc_id") % 4 > 0
    before, after = (
        score_documents(docs, piece_model, is_training, steps).filter(~is_training)
        for steps in (0, 1)
    )
    assert np.sum(collect(before, "score")) * 0.8 < np.sum(collect(after, "score")) < 0


def test_empty_table(spark, piece_model):
    assert score_documents(documents(spark, []), piece_model, lit(True)).count() == 0
