from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from gradeloom.llm import jobs
from gradeloom.llm.corpus import resolve_tokenizer_path
from gradeloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_patterns,
)
from gradeloom.sources.local import create_local_df
from tests.llm.corpora import (
    collect,
    documents,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import group_records


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(jobs.WORD_TOKENIZER)


def reference_chunks(
    rows: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    """Tokenise each text in full and return ``(doc_id, start, length, doc_tokens, ids)`` for each chunk."""
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + capacity]),
            len(ids),
            chunk.tobytes(),
        )
        for (doc_id, _), ids in zip(
            rows, (np.array([*encoding.ids, 1], "<u4") for encoding in encodings)
        )
        for start in range(0, len(ids), capacity)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_patterns_match_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [min(64, 1 + int(rng.expovariate(1 / 15))) for _ in range(400)] + [
        3
    ] * 300 * seed
    sequence_lengths: list[int] = []
    for length in sorted(lengths, reverse=True):
        sequence_lengths.sort()
        if sequence_lengths and sequence_lengths[0] + length <= 64:
            sequence_lengths[0] += length
        else:
            sequence_lengths.append(length)
    patterns = [
        pattern
        for pattern in plan_patterns(Counter(lengths), 64)
        for _ in range(pattern.n_sequences)
    ]
    assert sorted(pattern.used for pattern in patterns) == sorted(sequence_lengths)
    packed_lengths = (
        length
        for pattern in patterns
        for length, repeats in pattern.runs
        for _ in range(repeats)
    )
    assert sorted(packed_lengths) == sorted(lengths)


def test_sequences_contain_each_token_once_and_are_right_padded(
    spark, word_tokenizer, as_if_large
):
    rows = edge_case_documents() + [(50, "the same short row")] * 200
    packed_df = pack_pieces(
        with_conflicting_columns(
            chunk_documents(documents(spark, rows), word_tokenizer, 64, 1).drop("ids")
        ),
        64,
    )
    assert packed_df.count() == len(reference_chunks(rows, word_tokenizer, 64))

    packed_df = pack_pieces(
        chunk_documents(documents(spark, rows), word_tokenizer, 64, 1), 64
    )
    chunks = packed_df.toArrow().to_pylist()
    assert sort_rows(list(chunk.values())[:5] for chunk in chunks) == sort_rows(
        reference_chunks(rows, word_tokenizer, 64)
    )
    expected = []
    for sequence_id, members in group_records(
        sorted(chunks, key=lambda chunk: chunk["offset"]), "sequence_id"
    ).items():
        lengths = [chunk["length"] for chunk in members]
        assert [chunk["offset"] for chunk in members] == [0, *accumulate(lengths)][:-1]
        padding = np.full(64 - sum(lengths), 7, "<u4").tobytes()
        expected.append(
            (
                sequence_id,
                b"".join(chunk["ids"] for chunk in members) + padding,
                lengths,
            )
        )
    assert collect(assemble_sequences(packed_df, 64, pad_id=7)) == sort_rows(expected)
    assert sorted(row[0] for row in expected) == list(range(len(expected)))


def test_job_has_correct_checksums_and_low_padding(
    spark, mixed_rows, mixed_dir, word_tokenizer
):
    columns = "doc_id", "start", "length", "doc_tokens", "ids_crc32", "sequence_id"
    result = collect(jobs.sequence_packing(spark, mixed_dir), *columns)
    expected = sort_rows(
        (*fields, zlib.crc32(ids))
        for *fields, ids in reference_chunks(mixed_rows, word_tokenizer, 2048)
    )
    assert sort_rows(row[:5] for row in result) == expected
    assert sum(row[2] for row in result) > 0.98 * 2048 * len({row[5] for row in result})


def test_empty_table_and_invalid_input(spark, word_tokenizer):
    assert (
        pack_pieces(
            chunk_documents(documents(spark, []), word_tokenizer, 64, 1), 64
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_df(
                spark,
                [(1, 0, 65), (2, 0, None)],
                "doc_id LONG, start LONG, length LONG",
            ),
            64,
        )
    with pytest.raises(ValueError, match="white space"):
        chunk_documents(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 64, 1
        )
