from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when
from sentencepiece import SentencePieceProcessor

from gradeloom.llm import jobs
from gradeloom.llm.corpus import resolve_tokenizer_path
from gradeloom.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.corpora import (
    to_document_rows,
    collect,
    documents,
    sort_rows,
    random_text,
    split_words,
)
from tests.support import read_records


@pytest.fixture(scope="module")
def vocabularies(piece_model) -> tuple[str, str]:
    return piece_model, resolve_tokenizer_path(jobs.BYTE_PAIR_RANKS)


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeated,
        base_failed,
    )


def test_job_matches_reference_counts(spark, mixed_rows, mixed_dir):
    result = collect(jobs.fertility_quality(spark, mixed_dir))
    assert sort_rows(row[:7] for row in result) == sort_rows(
        (row[0], *reference_counts(row[1] or "")) for row in mixed_rows
    )
    assert not any(
        base_failed and kept for *_, base_failed, kept in (row[:8] for row in result)
    )


def test_token_metrics_match_reference(spark, vocabularies):
    text = f"{random_text(1, 300)} ꙮꙮ"
    processor = SentencePieceProcessor(model_file=vocabularies[0])
    token_ids = processor.encode(text)
    entropy = -sum(
        count / len(token_ids) * math.log2(count / len(token_ids))
        for count in Counter(token_ids).values()
    )
    quality_df = evaluate_quality(
        documents(spark, [(1, text.replace(" ", " \n "))]), *vocabularies
    )
    [actual] = collect(
        quality_df,
        "script",
        "chars_per_piece",
        "byte_fallback_share",
        "piece_entropy",
        "kept",
    )
    assert actual == pytest.approx(
        (
            "Latin",
            len(text.replace(" ", "")) / len(token_ids),
            6 / len(token_ids),
            entropy,
            True,
        )
    )


def test_quality_bands_are_per_script_and_robust_to_duplicates(spark, vocabularies):
    to_armenian = {
        code: code - ord("a") + ord("ա") for code in range(ord("a"), ord("z") + 1)
    }
    clean_rows = [(seed, random_text(seed, 180)) for seed in range(30)] + [
        (100, random_text(100, 180))
    ] * 60
    clean_rows += [
        (seed, random_text(seed, 180).translate(to_armenian)) for seed in range(30, 60)
    ] + [(None, random_text(61, 3000))]
    # Synthetic low-quality documents: encoded data, a menu, and text with out-of-vocabulary characters.
    rng = random.Random(0)
    low_quality_texts = [
        " ".join(rng.randbytes(10).hex() for _ in range(36)),
        " | | ".join(random_text(70, 120).split()),
    ]
    low_quality_texts += [
        random_text(71, 180).replace("a", "\U0001d4b6"),
        "too short",
        "and again and again " * 50,
        "",
        None,
    ]
    docs = documents(spark, clean_rows + list(enumerate(low_quality_texts))).withColumn(
        "lang", lit(None).cast("string")
    )
    assert collect(
        drop_low_quality(docs, *vocabularies).drop("lang")
    ) == to_document_rows(clean_rows)


def test_rare_lengths_fall_back_to_bands_from_other_lengths(spark, vocabularies):
    clean_rows = [(seed, random_text(seed, 180)) for seed in range(30)] + [
        (30, random_text(30, 12)),
        (31, random_text(31, 9000)),
    ]
    # Synthetic low-quality documents: symbol-heavy text, and text sampled from a small vocabulary.
    rng = random.Random(1)
    symbol_heavy_text = " ".join(
        word + "".join(rng.choices("#*$%&|<>", k=8))
        for word in random_text(40, 9000).split()
    )
    low_entropy_text = " ".join(rng.choices(random_text(41, 30).split(), k=9000))
    # Documents with negative IDs use a language that is too rare to have its own quality bands.
    rows = clean_rows + [
        (40, symbol_heavy_text),
        (41, low_entropy_text),
        (-1, random_text(32, 9000)),
        (-2, symbol_heavy_text),
        (-3, low_entropy_text),
    ]
    docs = documents(spark, rows).withColumn(
        "lang", when(col("doc_id") < 0, "eu").otherwise("en")
    )
    quality_rows = collect(
        evaluate_quality(docs, *vocabularies),
        "doc_id",
        "base_failed",
        "kept",
        "out_of_band",
    )
    assert not any(base_failed for _, base_failed, _, _ in quality_rows)
    rejected = {
        doc_id: list(reasons) for doc_id, _, kept, reasons in quality_rows if not kept
    }
    assert set(rejected) == {40, 41, -2, -3}
    assert "chars_per_byte_pair" in rejected[40]
    assert rejected[41] == ["piece_entropy"]


def test_bands_keep_labelled_prose_and_reject_low_quality_docs_missed_by_base_rules(
    spark, sample_dir
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    quality_rows = collect(
        jobs.fertility_quality(spark, sample_dir), "doc_id", "base_failed", "kept"
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept)
        for doc_id, base_failed, kept in quality_rows
        if doc_id in labels and not base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]


def test_empty_table(spark, vocabularies):
    assert drop_low_quality(documents(spark, []), *vocabularies).count() == 0
