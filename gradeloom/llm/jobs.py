"""Predefined jobs over the corpus tables ``documents``, ``pages`` and ``embeddings``.

Each job takes a Spark session and the data directory, applies one operator to a full table, and returns a result
that is easy to audit, with large values replaced by digests. Vocabulary files are read from ``tokenizer_dir``,
falling back to the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from gradeloom.llm.corpus import document_id, read_corpus_table, resolve_tokenizer_path
from gradeloom.llm.embedding_dedup import find_embedding_duplicates
from gradeloom.llm.likelihood import score_documents
from gradeloom.llm.line_dedup import dedup_lines
from gradeloom.llm.packing import chunk_documents, pack_pieces
from gradeloom.llm.piece_codec import encode_pieces
from gradeloom.llm.pii import PATTERNS, detect_pii, fit_tagger
from gradeloom.llm.pii_examples import generate_labelled_examples
from gradeloom.llm.quality import evaluate_quality
from gradeloom.llm.sharding import assign_ranges, text_size
from gradeloom.llm.simhash import simhash_components
from gradeloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from gradeloom.sources.local import create_local_df

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

# DuckDB reference query for ``url_verdicts``. It evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
),
parsed AS (
    SELECT page_id, translate(part.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host, part.path AS path FROM parts
)
SELECT page_id, parsed.host, parsed.path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "verdict STRING, host STRING, path STRING"
    )
    return apply_url_rules(pages, rules).drop("url")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with exact and near duplicates of earlier lines in the corpus removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched PII spans, plus all spans as ``kind:start:end``."""
    detections = detect_pii(
        read_corpus_table(spark, data_dir, "documents"),
        fit_tagger(generate_labelled_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability. A fifth, selected by id checksum, are held out of training."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_documents(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot using the ``bytes`` strategy, which gives shards of nearly equal size.

    Adding a shard would shift every range boundary, so ``grown_shard`` is always null.
    """
    digests = read_corpus_table(spark, data_dir, "documents").select(
        document_id(),
        text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignments = assign_ranges(digests, col("text_hash"), n_shards)
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "key_range",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the :func:`sequence_packing` result for any DataFrame of documents."""
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    return simhash_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def fertility_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return whether each document passes the quality filter, with the underlying counts and token metrics."""
    vocab_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (PIECE_MODEL, BYTE_PAIR_RANKS)
    )
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), *vocab_paths
    )
    summary_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    detail_cols = evaluated.drop(*summary_cols, "text_hash", "out_of_band").columns
    return evaluated.select(
        *summary_cols, array_join("out_of_band", ",").alias("out_of_band"), *detail_cols
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of same-label matches at cosine similarity >= 0.98, and its duplicate group."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )
