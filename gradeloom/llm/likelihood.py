"""Score documents by their likelihood under a unigram model of subword pieces.

The model samples pieces independently and can emit an end-of-text token before any word. A text's probability is
the sum over all of its segmentations, which :mod:`gradeloom.llm.lattice` computes with the forward algorithm.
Pieces never cross word boundaries, so this runs once per distinct word in the corpus.

The pieces and their initial weights come from an existing SentencePiece vocabulary. Expectation maximisation (EM)
over the word counts of all training documents then adapts the weights to the corpus; the vocabulary itself stays
fixed. A smoothed word-level unigram model is also computed as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from sentencepiece import SentencePieceProcessor

from gradeloom.llm.corpus import split_batches_by_size
from gradeloom.llm.lattice import Lattice, PieceTrie
from gradeloom.llm.piece_codec import SPACE_MARKER
from gradeloom.llm.word_index import WordIndex, split_on_whitespace
from gradeloom.sources.scratch import Workspace

_LATTICE_BYTES = 2**18
_WORD_SMOOTHING = 0.5
_SCORES_SCHEMA = (
    "doc_id LONG, n_words LONG, n_known LONG, log_counts DOUBLE, log_marginal DOUBLE"
)


@dataclass(frozen=True)
class PieceModel:
    """Subword ``pieces``, with the space marker replaced by a space, and their natural-log probabilities."""

    pieces: list[bytes]
    log_weights: np.ndarray
    trie: PieceTrie

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(words, self.trie, self.log_weights)


def load_piece_model(model_file: str) -> PieceModel:
    """Load a SentencePiece vocabulary and derive the piece weights from its scores.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are converted
    to probabilities using Zipf's law. Bytes missing from the vocabulary are added as fallback pieces with the
    lowest weight, so any text can be segmented.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    regular_ids = (
        i
        for i in range(processor.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    piece_scores = {
        processor.id_to_piece(i)
        .replace(SPACE_MARKER, " ")
        .encode(): processor.get_score(i)
        for i in regular_ids
    }
    pieces = [piece for piece in piece_scores if b" " not in piece[1:]]
    scores = np.array([piece_scores[piece] for piece in pieces])
    if (scores == scores.round()).all():
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    fallback = [
        bytes([byte]) for byte in range(256) if bytes([byte]) not in piece_scores
    ]
    scores = np.append(scores, np.full(len(fallback), scores.min()))
    return PieceModel(
        pieces + fallback,
        scores - np.logaddexp.reduce(scores),
        PieceTrie(pieces + fallback),
    )


def reestimate_weights(
    model: PieceModel, vocabulary: DataFrame, iterations: int
) -> PieceModel:
    """Re-estimate the piece weights with EM from each ``word`` and its ``count``.

    The initial weights act as a prior averaging one pseudocount per piece, so no weight drops to zero. Only one
    sum per piece is collected to the driver.
    """
    prior = np.exp(model.log_weights) * len(model.pieces)
    words = vocabulary.select(col("word").alias("text"), "count")
    for _ in range(iterations):
        piece_counts = prior + _expected_piece_counts(model, words)
        model = replace(model, log_weights=np.log(piece_counts / piece_counts.sum()))
    return model


def score_documents(
    docs: DataFrame, model_file: str, training: Column, iterations: int = 1
) -> DataFrame:
    """Score every row of ``docs`` with models fitted on the rows where ``training`` is true.

    A text's tokens are its words, split on ASCII whitespace and ASCII-lowercased, plus one end-of-text token.
    The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the word
    model's ``base_score``, and ``score``, the log10 probability of the text under the piece model. If
    ``iterations`` is 0, the vocabulary's original weights are used.

    Null or blank text has only the end-of-text token. Long texts and words are not truncated. Duplicate rows each
    count in training and each produce an output row; null ids stay null. With no training rows, the vocabulary's
    weights apply. Other columns are dropped, and empty input returns an empty result.
    """
    training = training.eqNullSafe(True)
    index = WordIndex(
        docs, lambda texts: split_on_whitespace(pc.ascii_lower(texts)), training
    )
    n_end_tokens = docs.filter(training).count()
    with Workspace() as workspace:
        vocabulary = workspace.table(index.vocabulary().filter(col("count") > 0))
        n_words, n_distinct = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        model = reestimate_weights(load_piece_model(model_file), vocabulary, iterations)

    def score_words(words: list[str], counts: np.ndarray) -> pa.ListArray:
        terms = np.column_stack(
            [
                counts > 0,
                _log_smoothed_counts(counts),
                model.lattice(words).log_marginals(),
            ]
        )
        return pa.ListArray.from_arrays(np.arange(0, terms.size + 1, 3), terms.ravel())

    n_tokens = col("n_words") + 1
    train_tokens = n_words + n_end_tokens
    n_types = n_distinct + (n_end_tokens > 0)
    log_total = math.log10(train_tokens / _WORD_SMOOTHING + n_types + 1)
    base_score = (
        col("log_counts")
        + float(_log_smoothed_counts(n_end_tokens))
        - n_tokens * log_total
    )
    # Probability of emitting the end-of-text token instead of another word.
    end_prob = (n_end_tokens + 1) / (train_tokens + 2)
    score = (
        col("log_marginal") / math.log(10)
        + col("n_words") * math.log10(1 - end_prob)
        + math.log10(end_prob)
    )
    return index.look_up(lambda: score_words, _sum_terms, _SCORES_SCHEMA).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
    )


def _log_smoothed_counts(counts: np.ndarray | int) -> np.ndarray:
    """Return the log10 ratio of each smoothed count to that of an unseen token."""
    return np.log10(counts / _WORD_SMOOTHING + 1)


def _expected_piece_counts(model: PieceModel, words: DataFrame) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.pieces))
        for batch in split_batches_by_size(batches, _LATTICE_BYTES):
            piece_counts += model.lattice(batch["text"].to_pylist()).expected_counts(
                batch["count"].to_numpy()
            )
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    totals = (
        words.mapInArrow(count_pieces, "piece LONG, uses DOUBLE")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(model.pieces))


def _sum_terms(doc_ids: pa.Array, terms: pa.ListArray) -> pa.RecordBatch:
    """Sum the per-word terms (known flag, log smoothed count and log marginal) for each document."""
    n_words = terms.value_lengths().to_numpy().astype(np.int64) // 3
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_words)
    columns = terms.flatten().to_numpy().reshape(-1, 3).T
    n_known, log_counts, log_marginal = (
        np.bincount(doc_indices, column, len(doc_ids)).astype(float)
        for column in columns
    )
    sums = {
        "n_known": n_known.astype(np.int64),
        "log_counts": log_counts,
        "log_marginal": log_marginal,
    }
    return pa.record_batch({"doc_id": doc_ids, "n_words": n_words, **sums})
