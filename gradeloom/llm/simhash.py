"""Near-duplicate detection using SimHash, with Golay-code bucket keys for candidate generation.

A fingerprint consists of two 23-bit segments and two 9-bit tails. If two fingerprints differ in at most 3 bits,
then by the pigeonhole principle either one segment is equal, or both differ in at most 2 bits and one tail is equal.
The bucket keys are therefore each exact segment, and each combination of a codeword near the first segment,
a codeword near the second, and a tail. Similar fingerprints always share one of these roughly 58 keys, while two
unrelated ones collide with probability 4e-7. Candidates that share a key are then verified by Hamming distance.

Only distinct fingerprints are searched, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    first,
    isnull,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from gradeloom.llm.components import find_connected_components, min_per_component
from gradeloom.llm.corpus import DOCUMENT_KEY, document_key, with_document_key
from gradeloom.llm.golay import INDEX_BITS, SEGMENT_BITS, nearby_codewords
from gradeloom.llm.tiles import build_tiles, filter_shared_buckets, find_local_roots
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import find_hot_keys, repartition_for_parallelism
from gradeloom.sources.scratch import Workspace

MAX_DISTANCE = 3
_SEED = 42
_TAIL_BITS = 9
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component is
    identified by its smallest id. Null and blank texts have fingerprint 0 and are linked as usual. Long texts are not
    truncated, and duplicate rows are preserved. Rows with null ids link others but never supply the component id, which
    is null if all its rows have null ids. Other columns are dropped, and empty input gives empty output.
    """
    fingerprints_df, components_df = _group_documents(docs, shingle_words, max_distance)
    joined_df = join_lookup(
        fingerprints_df,
        components_df,
        ["node"],
        "inner",
        find_hot_keys(fingerprints_df, ["node"]),
        match_nulls=False,
    )
    fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return joined_df.select(
        "doc_id", fingerprint, col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`simhash_components`, with all its columns.

    Null ids sort last, and ties on id are broken by text hash. Duplicate rows are reduced to one.
    """
    _, components_df = _group_documents(docs, shingle_words, max_distance)
    key = struct(*DOCUMENT_KEY).alias("key")
    representatives_df = components_df.select("first.*").select(key).distinct()
    deduplicated_df = (
        with_document_key(docs).groupBy(key).agg(first("row").alias("row"))
    )
    return deduplicated_df.join(representatives_df, "key", "left_semi").select("row.*")


def link_similar_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    workspace: Workspace,
    block_size: int = 1024,
) -> DataFrame:
    """Return edges that connect distinct fingerprints (``node``) as all pairs within ``max_distance`` would."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints that differ in 0 to {MAX_DISTANCE} bits"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(
                *(
                    batch[side].to_numpy(zero_copy_only=False)
                    for side in ("rows", "columns")
                )
            )
            src, dst = np.hstack(
                [_connect_tile(rows, columns, max_distance) for rows, columns in tiles]
            )
            yield pa.record_batch({"one": src, "other": dst})

    tiles_df = build_tiles(
        filter_shared_buckets(_explode_bucket_keys(fingerprints_df), workspace),
        col("node"),
        block_size,
    )
    return tiles_df.mapInArrow(find_edges, "one LONG, other LONG")


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint (``node``), and each fingerprint's component representative (``first``)."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = np.fromiter(
            (simhash(text.as_py() or b"", shingle_words) for text in texts), np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    with Workspace() as workspace:
        fingerprints_df = workspace.table(
            docs.select(
                *document_key(),
                compute_fingerprints(col("text").cast("binary")).alias("node"),
            )
        )
        representative = F.min(
            struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        ).alias("first")
        nodes_df = workspace.table(
            repartition_for_parallelism(
                fingerprints_df.groupBy("node").agg(representative), ["node"]
            )
        )
        roots_df = find_connected_components(
            link_similar_fingerprints(nodes_df.select("node"), max_distance, workspace),
            workspace,
        )
        return workspace.keep(fingerprints_df), workspace.keep(
            workspace.table(min_per_component(nodes_df, roots_df, "first"))
        )


def _explode_bucket_keys(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each ``node`` into one row per key. The high bits of ``bucket`` identify one of the four key types."""

    def extract_bits(start: int, count: int) -> Column:
        return shiftrightunsigned("node", start).bitwiseAND(2**count - 1)

    def explode_buckets(first_key_type: int, keys: list[Column]) -> Column:
        return explode(
            array(
                *(
                    key + (key_type << 40)
                    for key_type, key in enumerate(keys, first_key_type)
                )
            )
        ).alias("bucket")

    segments = [extract_bits(start, SEGMENT_BITS) for start in (0, SEGMENT_BITS)]
    tails = [
        extract_bits(2 * SEGMENT_BITS + start, _TAIL_BITS) for start in (0, _TAIL_BITS)
    ]
    decoded_df = fingerprints_df.withColumn("codewords", lit(0).cast("long"))
    for segment in segments:
        high_bits, errors = nearby_codewords(segment)
        codewords = shiftleft("codewords", INDEX_BITS) + high_bits.bitwiseXOR(
            col("error")
        )
        decoded_df = decoded_df.withColumn("error", explode(errors)).select(
            "node", codewords.alias("codewords")
        )
    fuzzy_keys_df = decoded_df.select(
        "node",
        explode_buckets(
            2, [shiftleft("codewords", _TAIL_BITS) + tail for tail in tails]
        ),
    )
    return fingerprints_df.select("node", explode_buckets(0, segments)).union(
        fuzzy_keys_df
    )


def _connect_tile(
    rows: np.ndarray, columns: np.ndarray | None, max_distance: int
) -> np.ndarray:
    """Return the endpoints of edges connecting a tile's similar fingerprints, using no more edges than fingerprints."""
    nodes = rows if columns is None else np.concatenate([rows, columns])
    column_offset = 0 if columns is None else len(rows)
    row_indices, column_indices = np.nonzero(
        np.bitwise_count((rows[:, None] ^ nodes[column_offset:]).view(np.uint64))
        <= max_distance
    )
    edges = np.array([row_indices, column_indices + column_offset])
    edges = edges[:, edges[0] < edges[1]]
    if edges.shape[1] > len(nodes):
        edges = np.array([np.arange(len(nodes)), find_local_roots(len(nodes), *edges)])
    return nodes[edges]
