"""Quality filtering of documents whose tokeniser fertility is an outlier for their language and script.

Prose has a stable number of characters per token, few byte-fallback tokens and high token entropy. Menus,
symbol-heavy or all-caps text, encoded data and corrupted text do not. Typical values depend on language, script
and text length, so tolerance bands are learnt from the whole corpus for each combination of the three.
Texts of a rare length fall back to statistics from other lengths.

Metrics are computed map-side, so only the metrics are shuffled, not the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from gradeloom.llm.corpus import (
    DOCUMENT_KEY,
    arrow_schema,
    split_batches_by_size,
    document_key,
    join_decisions,
    broadcast_file,
    sanitized_text,
)
from gradeloom.llm.fertility import FertilityScorer, compute_word_stats
from gradeloom.operators.joins import join_aggregate
from gradeloom.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_PEERS = 20

_METRICS_BATCH_BYTES = 16 * 2**20
_QUARTILE_Z_SCORE = 0.6745
_METRICS_SCHEMA = (
    "doc_id LONG, text_hash LONG, n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, "
    "n_repeat_words LONG, lang STRING, script STRING, n_pieces LONG, chars_per_piece DOUBLE, "
    "chars_per_byte_pair DOUBLE, byte_fallback_share DOUBLE, piece_entropy DOUBLE"
)


@dataclass(frozen=True)
class ToleranceBand:
    """The allowed deviation of a metric from its peer group's median, in the directions that are checked.

    The tolerance is the larger of ``sigmas`` robust standard deviations and ``margin`` plus a fraction of the median.
    The fraction is ``share + noise / sqrt(characters)``, since short texts vary more. This floor also stops a large
    group of near-duplicates from narrowing the band. ``fixed`` gives fallback bounds for when even the script has too
    few documents. ``growth`` is the maximum increase in the metric when a homogeneous text doubles in length.
    """

    fixed: tuple[float, float]
    share: float
    noise: float
    margin: float = 0.0
    sigmas: float = 6.0
    below: bool = True
    above: bool = True
    growth: float = 0.0


TOLERANCE_BANDS = {
    "chars_per_piece": ToleranceBand(fixed=(0.25, 12), share=0.12, noise=3),
    "chars_per_byte_pair": ToleranceBand(fixed=(0.25, 12), share=0.12, noise=3),
    "byte_fallback_share": ToleranceBand(
        fixed=(0, 1), share=0.25, noise=3, margin=0.15, below=False
    ),
    "piece_entropy": ToleranceBand(
        fixed=(2, 32), share=0.03, noise=1.5, sigmas=5, above=False, growth=1
    ),
}


def evaluate_quality(
    docs: DataFrame,
    model_file: str,
    ranks_file: str,
    bands: Mapping[str, ToleranceBand] = TOLERANCE_BANDS,
) -> DataFrame:
    """Return each row's document key, counts, token metrics, ``base_failed``, ``out_of_band`` and ``kept``.

    ``model_file`` is a SentencePiece model, and ``ranks_file`` holds byte-level BPE ranks. A document fails the base
    rules if it has fewer than 10 words, or over 20% of them are in repeated 5-grams. ``out_of_band`` lists the
    metrics outside their tolerance band, and a document is kept if it passes both checks. Its peers are the distinct
    documents that pass the base rules and share its ``lang``, dominant script and power-of-two size class.
    With fewer than 20 peers, the bands are pooled over all lengths for its language and script; entropy, which grows
    with length, uses the nearest size class with at least 20. If the language has too few documents, script-level
    bands are chosen the same way, at twice the width. If the script also has too few, the fixed bounds apply.

    Null and blank texts have zero counts and null token metrics, and fail. Long texts are not truncated. A null
    or missing ``lang`` is treated as a separate language, and band bounds are inclusive. Duplicate rows get identical
    results, other columns are dropped, and empty input gives empty output.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics_df = materialize(_compute_metrics(docs, model_file, ranks_file))
    enriched_df = metrics_df.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            "size_class": floor(log2("word_chars")),
        }
    )
    peers_df = materialize(
        enriched_df.filter(~col("base_failed"))
        .select("lang", "script", "size_class", *bands)
        .distinct()
    )
    for name, group_cols in {
        "by_language": ["lang", "script"],
        "by_script": ["script"],
    }.items():
        enriched_df = join_aggregate(
            enriched_df,
            _compute_quartiles(peers_df, group_cols, list(bands)),
            group_cols,
        )
        enriched_df = enriched_df.withColumn(
            name, struct(_nearest_size_class().alias("nearest"), "pooled")
        ).drop("classes", "pooled")
    violations = (
        when(~_in_band(metric, band), metric) for metric, band in bands.items()
    )
    evaluated_df = enriched_df.select(
        *metrics_df.columns,
        "base_failed",
        array_compact(array(*violations)).alias("out_of_band"),
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("out_of_band") == 0)
    )


def drop_low_quality(
    docs: DataFrame,
    model_file: str,
    ranks_file: str,
    bands: Mapping[str, ToleranceBand] = TOLERANCE_BANDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns.

    Rows with the same id and text but different ``lang`` are all dropped if any of them is rejected.
    """
    rejected_df = (
        evaluate_quality(docs, model_file, ranks_file, bands)
        .filter(~col("kept"))
        .select(*DOCUMENT_KEY)
    )
    return join_decisions(
        docs, materialize(rejected_df.distinct()), "left_anti"
    ).select("row.*")


def _compute_metrics(docs: DataFrame, model_file: str, ranks_file: str) -> DataFrame:
    model, ranks = (
        broadcast_file(docs.sparkSession, path) for path in (model_file, ranks_file)
    )
    schema = arrow_schema(_METRICS_SCHEMA)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for batch in split_batches_by_size(batches, _METRICS_BATCH_BYTES):
            scorer = scorer or FertilityScorer(model.value, ranks.value)
            word_stats = (
                compute_word_stats(text.as_py())
                for text in batch["text"].cast(pa.binary())
            )
            row_parts = zip(
                batch.drop_columns("text").to_pylist(),
                word_stats,
                scorer.measure(batch["text"]),
            )
            yield pa.RecordBatch.from_pylist(
                [keys | stats | metrics for keys, stats, metrics in row_parts], schema
            )

    lang = col("lang") if "lang" in docs.columns else lit(None)
    texts_df = docs.select(
        *document_key(), lang.cast("string").alias("lang"), sanitized_text()
    )
    return texts_df.mapInArrow(score_batches, _METRICS_SCHEMA)


def _compute_quartiles(
    peers_df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute each group's exact quartiles by size class (``classes``) and overall (``pooled``), given enough peers.

    Rounding limits the number of distinct values that the aggregation tracks per group.
    """
    quartiles = (
        percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name) for name in metrics
    )
    is_pooled = col("size_class").isNull()
    return (
        peers_df.withColumn("size_class", explode(array("size_class", lit(None))))
        .groupBy(*group_cols, "size_class")
        .agg(
            struct("size_class", *quartiles).alias("quartiles"),
            count("*").alias("n_peers"),
        )
        .filter(col("n_peers") >= MIN_PEERS)
        .groupBy(*group_cols)
        .agg(
            collect_list(when(~is_pooled, col("quartiles"))).alias("classes"),
            first(when(is_pooled, col("quartiles")), ignorenulls=True).alias("pooled"),
        )
    )


def _nearest_size_class() -> Column:
    """Return the entry of ``classes`` nearest to the document's size class, preferring the smaller class on ties."""

    def with_distance(peer_stats: Column) -> Column:
        return struct(
            F.abs(peer_stats["size_class"] - col("size_class")).alias("distance"),
            peer_stats.alias("peers"),
        )

    return array_min(transform("classes", with_distance))["peers"]


def _in_band(metric: str, band: ToleranceBand) -> Column:
    value = col(metric)

    def is_within_tolerance(group_stats: Column, width_factor: int) -> Column:
        nearest = group_stats["nearest"]
        size_class_gap = nearest["size_class"] - col("size_class")
        peer_stats = (
            nearest
            if band.growth
            else when(size_class_gap == 0, nearest).otherwise(group_stats["pooled"])
        )
        q1, median, q3 = (peer_stats[metric][i] for i in range(3))
        # Outliers cluster on one side of the median, so estimate the spread from the other side.
        sigma = least(median - q1, q3 - median) / _QUARTILE_Z_SCORE
        min_width = band.margin + median * (
            band.share + try_divide(lit(band.noise), sqrt("word_chars"))
        )
        width = width_factor * greatest(band.sigmas * sigma, min_width)
        # For a text shorter than its peers, relax the lower bound by the length-related growth, down to the fixed bound.
        allowance = when(
            (size_class_gap > 0) & (value >= band.fixed[0]),
            band.growth * size_class_gap,
        ).otherwise(0)
        too_low = value + allowance < median - width
        too_high = value > median + width
        return ~((lit(band.below) & too_low) | (lit(band.above) & too_high))

    by_language = col("by_language")
    by_script = col("by_script")
    return coalesce(
        is_within_tolerance(by_language, 1),
        is_within_tolerance(by_script, 2),
        value.between(*band.fixed),
    )
