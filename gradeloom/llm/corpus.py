"""Shared helpers for reading the corpus, batching its texts, and joining per-document decisions back to it."""

from __future__ import annotations

import os
import posixpath
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import find_hot_keys

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so the executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def sanitized_text() -> Column:
    """Sanitize ``text`` for Python workers: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [document_id(), xxhash64("text").alias("text_hash")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *document_key())


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join :func:`with_document_key` output to a table with one row per document key. Skewed ids are salted."""
    keyed_docs = with_document_key(docs)
    return join_lookup(
        keyed_docs, decisions, DOCUMENT_KEY, how, find_hot_keys(keyed_docs, ["doc_id"])
    )


def unpack_with_text(keyed_docs: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its ``text`` and recomputing ``n_chars`` if that column exists."""
    docs = keyed_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Requires an active session, so it cannot run on executors."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``limit``. An oversized item gets its own range."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
