"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last return
documents with the input columns preserved. Each result is checkpointed as Parquet under ``spark.checkpoint.dir``, so
losing an executor recomputes at most part of one stage. See the operators' docstrings for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm.corpus import read_corpus_table, resolve_tokenizer_path
from gradeloom.llm.jobs import BYTE_PAIR_RANKS, PIECE_MODEL, packing_layout
from gradeloom.llm.line_dedup import dedup_lines
from gradeloom.llm.pii import fit_tagger, redact_pii
from gradeloom.llm.pii_examples import generate_labelled_examples
from gradeloom.llm.quality import drop_low_quality
from gradeloom.llm.simhash import drop_near_duplicates
from gradeloom.sources.scratch import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outside their tokenizer fertility bands."""
    return drop_low_quality(
        docs,
        resolve_tokenizer_path(PIECE_MODEL),
        resolve_tokenizer_path(BYTE_PAIR_RANKS),
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines. Documents are retained even if they become empty."""
    return dedup_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Empty documents form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders."""
    return redact_pii(docs, fit_tagger(generate_labelled_examples(spark)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("pii_redaction", pii_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = source = read_corpus_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in STAGES:
            previous, docs = docs, workspace.table(stage(spark, docs, sf_dir))
            if previous is not source:
                workspace.release(previous)
        return workspace.keep(docs)
