"""Pack documents into fixed-length training sequences with little padding.

Documents are split into chunks that fit in a sequence. Packing runs only on the histogram of chunk lengths,
using shortest-pack-first (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). This
produces *patterns*, each a list of lengths and the number of sequences that use it. Chunks are ranked within
each length and joined to the patterns by rank. The sizes of the histogram and the plan are bounded by the
sequence length, regardless of corpus size.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from gradeloom.llm.corpus import arrow_schema
from gradeloom.llm.word_index import (
    WordFeaturesFn,
    WordIndex,
    to_id_list_array,
    split_on_whitespace,
)
from gradeloom.operators.ordering import Ordering, row_number
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import materialize

_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY"
_SLOTS_SCHEMA = "length LONG, first_rank LONG, end_rank LONG, repeats LONG, first_sequence LONG, first_offset LONG"


class PackingPattern(NamedTuple):
    """Layout shared by ``n_sequences`` sequences of ``used`` tokens, as ordered ``runs`` of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    def extended(self, length: int, n_sequences: int) -> PackingPattern:
        """Return a pattern for ``n_sequences`` of these sequences with a chunk of ``length`` tokens appended."""
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.used + length, runs, n_sequences)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row of ``docs``, append ``end_id``, and split the ids into chunks of at most ``capacity``.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens``, and its ``ids`` as little-endian unsigned
    32-bit integers. Null or blank text yields only the end id, and long text yields multiple chunks. Rows with
    null or duplicate ids are processed normally, and other columns are dropped. Each distinct word is tokenised
    once, so a tokenizer that does not discard whitespace raises ``ValueError``.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    _validate_wordwise_encoding(tokenizer)
    # A tokenizer leaves a cache in every thread it uses, so each worker loads one instance and runs it single-threaded.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = arrow_schema(_PIECES_SCHEMA)

    def make_tokenizer() -> WordFeaturesFn:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = broadcast_tokenizer.value.encode_batch_fast
        return lambda words, _: to_id_list_array(
            [encoding.ids for encoding in encode(words, add_special_tokens=False)]
        )

    def split_into_chunks(doc_ids: pa.Array, documents: pa.ListArray) -> pa.RecordBatch:
        chunks = []
        for doc_id, document in zip(doc_ids.to_pylist(), documents):
            ids = np.append(document.values.to_numpy(), end_id).astype("<u4")
            for start in range(0, len(ids), capacity):
                chunk = ids[start : start + capacity]
                chunks.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
        return pa.record_batch(list(zip(*chunks)), schema=schema)

    return WordIndex(docs, split_on_whitespace).look_up(
        make_tokenizer, split_into_chunks, _PIECES_SCHEMA
    )


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``; other columns pass through unchanged. Chunks of equal
    length are assigned in order of ``doc_id`` (nulls first) and ``start``, and duplicate rows each get a slot.
    Empty input returns an empty result. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    sort_keys = ["doc_id", "start", "row_no"]
    row_no = monotonically_increasing_id().alias("row_no")
    rows = materialize(
        chunks.select(struct("*").alias("row"), "length", "doc_id", "start", row_no)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = create_local_df(
        chunks.sparkSession,
        _generate_slots(plan_patterns(histogram, capacity)),
        _SLOTS_SCHEMA,
    )

    ranked = Ordering(rows, ["length"], sort_keys).scan(rows, rank=row_number())
    relative_rank = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("repeats")
    )
    offset = col("first_offset") + relative_rank % col("repeats") * col("length")
    return (
        ranked.join(broadcast(slots), "length")
        .filter((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .select(
            col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` padded to ``capacity`` and its chunk ``lengths``."""
    chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack a histogram of chunk lengths in descending order, always extending the shortest sequences first.

    Chunks that fit in no existing sequence start new ones, each holding as many as fit. Each length adds at most
    two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(count, shortest.n_sequences)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.n_sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(n_sequences=shortest.n_sequences - n_assigned),
                )
            count -= n_assigned
        n_full, remainder = divmod(count, capacity // length)
        for repeats, n_sequences in ((capacity // length, n_full), (remainder, 1)):
            if repeats and n_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(repeats * length, ((length, repeats),), n_sequences),
                )
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield each pattern run's range of 1-based chunk ranks, with the sequence id and offset of its first chunk."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * pattern.n_sequences
            yield length, first_rank, assigned_counts[
                length
            ] + 1, repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += pattern.n_sequences


def _validate_wordwise_encoding(tokenizer: Tokenizer) -> None:
    sample_text = " It's 42,\tsaid  Zoë.\r\n\x0b\x0cYes "
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [sample_text, *sample_text.split()], add_special_tokens=False
    )
    if text_encoding.ids != [
        token for encoding in word_encodings for token in encoding.ids
    ]:
        raise ValueError(
            "The tokenizer's ids depend on white space, so words cannot be tokenised on their own"
        )
