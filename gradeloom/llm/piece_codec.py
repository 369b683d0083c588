"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

SentencePiece replaces whitespace with a marker. If no piece contains a marker after another character, no
piece crosses a word boundary, and a text's token ids are the concatenation of its words' ids. Each distinct
word in the corpus is therefore encoded once, and its ids are joined back by position.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from gradeloom.llm.corpus import broadcast_file
from gradeloom.llm.word_index import (
    BLOCK_BYTES,
    WordFeaturesFn,
    WordIndex,
    to_id_list_array,
)

SPACE_MARKER = "▁"


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching SentencePiece's encoding of the full text.

    No BOS or EOS ids are added. With ``decode``, :func:`decode_pieces` is applied in the same pass, which saves
    a Python worker per task. Null and empty texts produce no tokens. Null document ids and duplicate rows are
    preserved, other columns are dropped, and empty input gives empty output. Raises ``ValueError`` if the model
    cannot encode words independently.
    """
    _validate_wordwise_encoding(SentencePieceProcessor(model_file=model_file))
    model = broadcast_file(docs.sparkSession, model_file)

    def split_into_chunks(texts: pa.Array) -> pa.ListArray:
        processor = SentencePieceProcessor(model_proto=model.value)
        delimited = (
            _delimit_chunks(processor.normalize(text.as_py())) for text in texts
        )
        return pc.split_pattern(pa.array(delimited, pa.string(), size=len(texts)), " ")

    def make_encoder() -> WordFeaturesFn:
        processor = SentencePieceProcessor(model_proto=model.value)
        marker_ids = [processor.piece_to_id(SPACE_MARKER)]
        return lambda chunks, _: to_id_list_array(
            [ids or marker_ids for ids in processor.encode(chunks, num_threads=1)]
        )

    def build_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        encoded = pa.record_batch({"doc_id": doc_ids, "ids": ids})
        return (
            encoded.append_column("decoded", _decode(ids, model.value))
            if decode
            else encoded
        )

    schema = "doc_id LONG, ids ARRAY<INT>" + (", decoded STRING" if decode else "")
    return WordIndex(docs, split_into_chunks, block_bytes=block_bytes).look_up(
        make_encoder, build_batch, schema
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into the ``decoded`` column, which is null if ``ids`` is null or contains a null."""
    model = broadcast_file(encoded_df.sparkSession, model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, model.value)

    return encoded_df.withColumn("decoded", decode("ids"))


def _decode(id_lists: pa.ListArray, model: bytes) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_ids(ids: pa.Array | None) -> str | None:
        return (
            None
            if ids is None or ids.null_count
            else processor.decode(ids.to_numpy().tolist())
        )

    return pa.array(
        (decode_ids(ids.values) for ids in id_lists), pa.string(), size=len(id_lists)
    )


def _validate_wordwise_encoding(processor: SentencePieceProcessor) -> None:
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if multiword_piece := next(
        (piece for piece in pieces if SPACE_MARKER in piece.lstrip(SPACE_MARKER)), None
    ):
        raise ValueError(
            f"The piece {multiword_piece!r} reaches across words, so words cannot be encoded on their own"
        )
    if not processor.normalize("a").startswith(SPACE_MARKER):
        raise ValueError(
            "The model does not mark the first word of a text, so words cannot be encoded on their own"
        )


def _delimit_chunks(normalised: str) -> str | None:
    """Return a normalised text as space-delimited chunks, or None if it is empty.

    A chunk is a run of markers plus the following word, since pieces may contain several markers. The first
    marker is dropped because the encoder prepends one to every input.
    """
    if not normalised:
        return None
    delimited = normalised[1:].replace(SPACE_MARKER, " ")
    return (
        re.sub("(?<![^ ]) ", SPACE_MARKER, delimited)
        if SPACE_MARKER * 2 in normalised
        else delimited
    )
