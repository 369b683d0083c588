from __future__ import annotations

import hashlib
import random

from sentencepiece import SentencePieceProcessor

from gradeloom.llm import jobs
from gradeloom.llm.piece_codec import decode_pieces, encode_pieces
from gradeloom.sources.local import create_local_df
from tests.llm.corpora import collect, documents, sort_rows, edge_case_documents


def test_encoding_in_small_blocks_matches_sentencepiece(spark, piece_model):
    rng = random.Random(0)
    fragments = [" ", " ", "   ", "▁", "\n", "\r", "the", "ing", ";", "é", "😀", "7"]
    rows = edge_case_documents() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 25)))
        for doc_id in range(500)
    ]
    processor = SentencePieceProcessor(model_file=piece_model)
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    result = decode_pieces(
        encode_pieces(documents(spark, rows), piece_model, block_bytes=2000),
        piece_model,
    )
    assert collect(result) == sort_rows(
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in encoded
    )


def test_job_hashes_token_ids_and_decoded_text(
    spark, mixed_rows, mixed_dir, piece_model
):
    processor = SentencePieceProcessor(model_file=piece_model)

    def compute_digests(text: str) -> tuple:
        ids = processor.encode(text)
        texts = ",".join(map(str, ids)), text.replace("▁", " ")
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = sort_rows(
        (doc_id, *compute_digests(text or "")) for doc_id, text in mixed_rows
    )
    assert collect(jobs.piece_round_trip(spark, mixed_dir)) == expected


def test_null_text_empty_text_and_empty_table(spark, piece_model):
    assert collect(
        encode_pieces(documents(spark, [(1, None), (2, "")]), piece_model)
    ) == [(1, []), (2, [])]
    assert encode_pieces(documents(spark, []), piece_model).count() == 0


def test_null_ids_decode_to_null(spark, piece_model):
    encoded_df = create_local_df(
        spark, [(1, None), (2, [5, None]), (3, [])], "doc_id LONG, ids ARRAY<INT>"
    )
    assert collect(decode_pieces(encoded_df, piece_model), "doc_id", "decoded") == [
        (1, None),
        (2, None),
        (3, ""),
    ]
