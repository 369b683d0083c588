"""Compute expensive features once per distinct word in a corpus and join them back by position.

A plain join would shuffle one row per word occurrence, twice. Instead, the corpus is stored as *blocks* of
documents, each with its own dictionary, and texts are encoded as indices into that dictionary. Dictionaries
are partitioned by word hash into *segments*. The first shuffle groups segments by hash bucket, so each distinct
word is counted and featurized once. The second returns the features to their blocks, which are never shuffled.

Even the most frequent word is shuffled only once per block, so there are no hot keys. Blocks and buckets are
bounded in size, and their number grows with the corpus. The two shuffles total about a third of the text size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, octet_length

from gradeloom.llm.corpus import (
    arrow_schema,
    split_batches_by_size,
    split_ranges_by_size,
    document_id,
    lengths_to_offsets,
    sanitized_text,
)
from gradeloom.operators.skew import repartition_for_parallelism
from gradeloom.sources.scratch import materialize

# Splits texts into lists of words. Words must not contain spaces.
SplitFn = Callable[[pa.Array], pa.ListArray]
# Maps distinct words and their counts to a list of numeric features per word.
WordFeaturesFn = Callable[[list[str], np.ndarray], pa.ListArray]
# Builds output rows from a batch of document IDs and each document's features, concatenated in word order.
FinalizeFn = Callable[[pa.Array, pa.ListArray], pa.RecordBatch]

BLOCK_BYTES = 16 * 2**20
_BLOCKS_PER_BUCKET = 8
_FEATURE_BATCH_BYTES = 2**17
_FINALIZE_BATCH_WORDS = 2**18

# Rows with a null ``bucket`` are blocks. All other rows are a block's dictionary segments.
_INDEX_SCHEMA = (
    "block LONG, bucket INT, words BINARY, counts BINARY, "
    "doc_ids ARRAY<LONG>, doc_words ARRAY<INT>, positions BINARY, word_buckets BINARY"
)
_FEATURES_SCHEMA = "block LONG, bucket INT, lengths BINARY, numbers BINARY"


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on runs of ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def dictionary_encode_words(
    word_lists: pa.ListArray,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the length of each list and the flattened, dictionary-encoded words."""
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    encoded = word_lists.flatten().dictionary_encode()
    # Release Arrow's large working buffers, which would otherwise stay unavailable to NumPy and Python.
    del word_lists
    pa.default_memory_pool().release_unused()
    return lengths, encoded


def to_id_list_array(ids: Sequence[Sequence[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))


class WordIndex:
    """An index of the words in ``docs``, eagerly materialized to a table that survives executor loss.

    Word counts include only rows where ``counted`` is true (all rows by default).
    """

    def __init__(
        self,
        docs: DataFrame,
        split: SplitFn,
        counted: Column | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_buckets = max(
            n_partitions, math.ceil(n_bytes / block_bytes / _BLOCKS_PER_BUCKET)
        )
        schema = arrow_schema(_INDEX_SCHEMA)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = itertools.count(TaskContext.get().partitionId() << 32)
            for block_id, batch in zip(
                block_ids, split_batches_by_size(batches, block_bytes)
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_index_block(block_id, batch, split, n_buckets)), schema
                )

        texts = docs.select(
            document_id(),
            sanitized_text(),
            lit(True if counted is None else counted).alias("counted"),
        )
        index_df = materialize(
            texts.mapInArrow(index_partition, _INDEX_SCHEMA), clustered_by="block"
        )
        segments = index_df.filter(isnotnull("bucket")).select(
            "block", "bucket", "words", "counts"
        )
        self._buckets = repartition_for_parallelism(segments, ["bucket"]).groupBy(
            "bucket"
        )
        self._blocks = (
            index_df.filter(isnull("bucket"))
            .drop("bucket", "words", "counts")
            .groupBy("block")
        )

    def vocabulary(self) -> DataFrame:
        """Return each distinct ``word`` and its ``count``, which is 0 if it occurs only in uncounted rows."""

        def count_words(segments: pa.Table) -> pa.Table:
            words, counts, _ = _merge_bucket_segments(segments)
            return pa.table({"word": words, "count": counts})

        return self._buckets.applyInArrow(count_words, "word STRING, count LONG")

    def look_up(
        self,
        make_features_fn: Callable[[], WordFeaturesFn],
        finalize_fn: FinalizeFn,
        schema: str,
    ) -> DataFrame:
        """Compute features once per distinct word and pass each document's word features to ``finalize_fn``.

        ``make_features_fn`` is called once per bucket, so it can load a model. ``finalize_fn`` must return
        rows matching ``schema``.
        """

        def compute_bucket_features(segments: pa.Table) -> pa.Table:
            return _compute_segment_features(segments, make_features_fn())

        def finalize_block(block: pa.Table, segment_features: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                itertools.starmap(
                    finalize_fn, _iter_document_features(block, segment_features)
                )
            )

        features_df = repartition_for_parallelism(
            self._buckets.applyInArrow(compute_bucket_features, _FEATURES_SCHEMA),
            ["block"],
        )
        return self._blocks.cogroup(features_df.groupBy("block")).applyInArrow(
            finalize_block, schema
        )


def _compress_numbers(numbers: np.ndarray) -> bytes:
    """Compress numbers by byte plane, which works well for small values. The first byte stores the dtype."""
    planes = (
        np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    )
    return numbers.dtype.char.encode() + zstandard.compress(planes.tobytes(), 1)


def _decompress_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    dtype = np.dtype(chr(data[0]))
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(planes, axis=1).ravel().view(dtype)


def _index_block(
    block_id: int, batch: pa.RecordBatch, split: SplitFn, n_buckets: int
) -> Iterable[dict]:
    """Yield a block's index rows. The dictionary is sorted by descending frequency to keep most indices small."""
    doc_lengths, encoded = dictionary_encode_words(split(batch["text"]))
    codes = encoded.indices.to_numpy()
    n_words = len(encoded.dictionary)
    dictionary = pa.table(
        {"frequency": np.bincount(codes, minlength=n_words), "word": encoded.dictionary}
    )
    order = pc.sort_indices(
        dictionary, [("frequency", "descending"), ("word", "ascending")]
    ).to_numpy()
    is_counted = np.repeat(batch["counted"].to_numpy(zero_copy_only=False), doc_lengths)
    counts = np.bincount(codes[is_counted], minlength=n_words)[order].astype(np.int32)
    words = (
        encoded.dictionary.cast(pa.binary()).take(order).to_numpy(zero_copy_only=False)
    )
    buckets = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n_words)
        % n_buckets
    ).astype(np.int32)
    yield {
        "block": block_id,
        "doc_ids": batch["doc_id"].to_pylist(),
        "doc_words": doc_lengths,
        "positions": _compress_numbers(_invert_permutation(order)[codes]),
        "word_buckets": _compress_numbers(buckets),
    }
    bucket_order = np.argsort(buckets, kind="stable")
    unique_buckets, starts = np.unique(buckets[bucket_order], return_index=True)
    for bucket, word_indices in zip(unique_buckets, np.split(bucket_order, starts[1:])):
        compressed_words = zstandard.compress(b" ".join(words[word_indices]), 1)
        yield {
            "block": block_id,
            "bucket": bucket,
            "words": compressed_words,
            "counts": _compress_numbers(counts[word_indices]),
        }


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _merge_bucket_segments(
    segments: pa.Table,
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return a bucket's distinct words, their counts, and each segment's indices into those words."""
    texts = pa.array(
        [zstandard.decompress(segment.as_py()) for segment in segments["words"]],
        pa.string(),
    )
    segment_sizes, encoded = dictionary_encode_words(pc.split_pattern(texts, " "))
    codes = encoded.indices.to_numpy()
    counts = np.bincount(
        codes,
        np.concatenate([_decompress_numbers(counts) for counts in segments["counts"]]),
    )
    return (
        encoded.dictionary,
        counts.astype(np.int64),
        np.split(codes, lengths_to_offsets(segment_sizes)[1:-1]),
    )


def _compute_segment_features(
    segments: pa.Table, features_fn: WordFeaturesFn
) -> pa.Table:
    words, counts, segment_codes = _merge_bucket_segments(segments)
    ranges = split_ranges_by_size(
        pc.binary_length(words).to_numpy(), _FEATURE_BATCH_BYTES
    )
    word_features = pa.concat_arrays(
        [
            features_fn(words[start:end].to_pylist(), counts[start:end])
            for start, end in ranges
        ]
    )
    packed = [
        (
            _compress_numbers(features.value_lengths().to_numpy()),
            _compress_numbers(features.flatten().to_numpy()),
        )
        for features in map(word_features.take, segment_codes)
    ]
    lengths, values = zip(*packed)
    return pa.table(
        {
            "block": segments["block"],
            "bucket": segments["bucket"],
            "lengths": lengths,
            "numbers": values,
        }
    )


def _iter_document_features(
    block: pa.Table, segment_features: pa.Table
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield batches of document IDs and their word features, given a block and its segments' features."""
    segment_features = segment_features.sort_by("bucket")
    lengths, values = (
        np.concatenate(
            [np.empty(0, np.int32), *map(_decompress_numbers, segment_features[name])]
        )
        for name in ("lengths", "numbers")
    )
    word_features = pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
    word_features = word_features.take(
        _invert_permutation(
            np.argsort(_decompress_numbers(block["word_buckets"][0]), kind="stable")
        )
    )
    doc_ids = block["doc_ids"][0].values
    doc_lengths = block["doc_words"][0].values.to_numpy()
    codes = _decompress_numbers(block["positions"][0])
    doc_offsets = lengths_to_offsets(doc_lengths)
    for start, end in split_ranges_by_size(doc_lengths, _FINALIZE_BATCH_WORDS):
        batch_features = word_features.take(
            codes[doc_offsets[start] : doc_offsets[end]]
        )
        feature_offsets = batch_features.offsets.take(
            doc_offsets[start : end + 1] - doc_offsets[start]
        )
        yield doc_ids[start:end], pa.ListArray.from_arrays(
            feature_offsets, batch_features.values
        )
