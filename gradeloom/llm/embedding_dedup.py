"""Near-duplicate embedding detection using learned binary codes, verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is encoded by :mod:`gradeloom.llm.quantiser` and
indexed in one Hamming table per substring of its code. Only vectors that share a bucket are fetched and reranked
tile by tile. A pair is counted only in the first table where it collides, so tiles emit per-vector link counts
and a few edges that preserve connectivity, without materializing all pairs.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from gradeloom.llm.components import find_connected_components, min_per_component
from gradeloom.llm.quantiser import Quantiser, fit_quantiser, normalise_vectors
from gradeloom.llm.tiles import build_tiles, filter_shared_buckets, find_local_roots
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.scratch import Workspace

_ENCODE_BATCH_SIZE = 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HammingIndex:
    """Configuration for the candidate pair search.

    The quantiser is fitted on at most ``sample_size`` distinct vectors, and all vectors are indexed. It uses the
    longest keys that still find a pair at the threshold with probability ``min_recall``; closer pairs have higher
    recall. More tables therefore allow longer keys and smaller buckets. ``block_size`` only partitions the work.
    """

    n_tables: int = 32
    min_recall: float = 0.999
    sample_size: int = 4096
    block_size: int = 512


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.98, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Cluster near-duplicate rows and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    The input needs ``vec_id``, ``embedding`` and ``label``. Two rows are linked if they have the same label and
    dimension, and their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a row's
    direct links, ``component_id`` is the smallest id in its connected component, and ``kept`` marks rows with that
    id. A row has no links if its label is null, or its vector is null, empty or zero, or contains a null, NaN or
    infinity. Duplicate rows are retained and link to each other. Null ids are ignored when choosing
    ``component_id`` and are marked ``kept`` only if the component has no non-null id. Other columns are dropped,
    and empty input produces empty output.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    ).eqNullSafe(True)
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding", is_valid.alias("usable")
    )
    valid_rows = rows.filter("usable").drop("usable")
    dedup_keys = ["label", "embedding"]
    with Workspace() as workspace:
        deduplicated = valid_rows.groupBy(*dedup_keys).agg(
            count("*").alias("copies"), F.min("vec_id").alias("first")
        )
        vectors = workspace.keep(
            workspace.table(
                deduplicated.withColumn("node", monotonically_increasing_id())
            )
        )
        neighbours = workspace.table(
            _find_neighbours(vectors, threshold, index, workspace)
        )
        components = min_per_component(
            vectors,
            find_connected_components(
                neighbours.select("node", "neighbour"), workspace
            ),
            "first",
        )
        link_counts = neighbours.groupBy("node").agg(F.sum("n_links").alias("n_others"))
        node_results = workspace.keep(
            workspace.table(components.join(link_counts, "node", "left"))
        )
    vector_results = vectors.drop("first").join(node_results, "node")
    joined = join_lookup(
        valid_rows,
        vector_results,
        dedup_keys,
        "inner",
        find_hot_keys(valid_rows, dedup_keys),
        match_nulls=False,
    )
    n_links = col("copies") - 1 + zeroifnull("n_others")
    invalid_rows = rows.filter(~col("usable")).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    result = joined.select(
        "vec_id", n_links.alias("n_links"), col("first").alias("component_id")
    ).union(invalid_rows)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _fit_quantiser_on_sample(
    vectors: DataFrame, threshold: float, index: HammingIndex
) -> Quantiser:
    """Sample the vectors and fit the quantiser on those with the most common dimension."""
    stride = math.ceil(vectors.count() / index.sample_size) or 1
    downsampled = vectors.filter(xxhash64("label", "embedding") % stride == 0).select(
        "embedding"
    )
    sample_table = (
        downsampled.orderBy(F.hash("embedding")).limit(index.sample_size).toArrow()
    )
    sample = list(sample_table["embedding"].to_numpy()) or [np.ones(1)]
    dimension = Counter(map(len, sample)).most_common(1)[0][0]
    sample = normalise_vectors(
        np.array([vector for vector in sample if len(vector) == dimension])
    )
    quantiser = fit_quantiser(sample, threshold, index.n_tables, index.min_recall)
    _log.info(
        "Keys of %d bits find %.4f of the pairs at the threshold",
        quantiser.key_bits,
        quantiser.recall,
    )
    return quantiser


def _find_neighbours(
    vectors: DataFrame, threshold: float, index: HammingIndex, workspace: Workspace
) -> DataFrame:
    """Return rows of ``node``, a ``neighbour`` in its component, and its partial ``n_links`` to other vectors' rows."""
    quantiser = _fit_quantiser_on_sample(vectors, threshold, index)

    @arrow_udf("array<int>")
    def table_keys(batch: pa.Array) -> pa.Array:
        return _compute_table_keys(batch, quantiser)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["rows"], batch["columns"])
            matches = np.hstack(
                [
                    _rerank_tile(rows.values, columns.values, threshold)
                    for rows, columns in tiles
                ]
            )
            yield pa.record_batch(list(matches), ["node", "neighbour", "n_links"])

    blocking_key = struct("label", size("embedding").alias("dimension"))
    encoded = workspace.table(
        vectors.select(
            "node", blocking_key.alias("group"), table_keys("embedding").alias("keys")
        )
    )
    index_entries = encoded.select(
        "node", "group", posexplode("keys").alias("table", "key")
    )
    candidates = filter_shared_buckets(
        index_entries.select("node", struct("key", "table", "group.*").alias("bucket")),
        workspace,
    )
    members = vectors.join(encoded, "node").join(candidates, "node")
    member_struct = struct("node", "copies", "embedding", "keys", "bucket.table")
    tiles = build_tiles(members, member_struct, index.block_size).drop("bucket")
    return tiles.mapInArrow(rerank, "node LONG, neighbour LONG, n_links LONG")


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _compute_table_keys(vectors: pa.ListArray, quantiser: Quantiser) -> pa.ListArray:
    keys = np.zeros((len(vectors), quantiser.n_tables), np.int32)
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for batch_indices in np.split(
            indices, range(_ENCODE_BATCH_SIZE, len(indices), _ENCODE_BATCH_SIZE)
        ):
            keys[batch_indices] = quantiser.keys(
                normalise_vectors(_to_matrix(vectors.take(batch_indices)))
            )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * quantiser.n_tables, keys.ravel()
    )


def _rerank_tile(
    rows: pa.StructArray, columns: pa.StructArray | None, threshold: float
) -> np.ndarray:
    """Return the node, local root and link count of each linked member, excluding pairs found in earlier tables."""
    members = rows if columns is None else pa.concat_arrays([rows, columns])
    column_offset = 0 if columns is None else len(rows)
    vectors = normalise_vectors(_to_matrix(members.field("embedding")))
    left, right = np.nonzero(
        vectors[: len(rows)] @ vectors[column_offset:].T >= threshold
    )
    right += column_offset
    is_new_pair = left < right
    for keys in _to_matrix(members.field("keys")).T[
        : members.field("table")[0].as_py()
    ]:
        left = left[is_new_pair]
        right = right[is_new_pair]
        is_new_pair = keys[left] != keys[right]
        if not is_new_pair.any():
            return np.empty((3, 0), np.int64)
    left = left[is_new_pair]
    right = right[is_new_pair]
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    return np.array(
        [
            nodes,
            nodes[find_local_roots(len(nodes), left, right)],
            n_links.astype(np.int64),
        ]
    )[:, n_links > 0]
