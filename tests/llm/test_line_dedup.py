from __future__ import annotations

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

from gradeloom.llm import line_dedup
from gradeloom.llm.line_dedup import LineSimilarity, _compute_lsh_buckets, dedup_lines
from tests.llm.corpora import (
    Document,
    to_document_rows,
    collect,
    components,
    documents,
    random_text,
    split_words,
)
from tests.support import get_query_plan, settings


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right))


def brute_force_line_dedup(rows: list[Document]) -> list[Document]:
    first_occurrence = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        for line_no, line in enumerate((text or "").split("\n")):
            first_occurrence.setdefault(line, (len(first_occurrence), doc_id, line_no))
    shingle_sets = {
        line: shingles(line) for line in first_occurrence if split_words(line)
    }
    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if jaccard(*map(shingle_sets.get, pair)) >= Fraction(4, 5)
    )
    retained = {
        min(map(first_occurrence.get, members))[1:]
        for members in components(shingle_sets, edges).values()
    }

    def remove_duplicate_lines(doc_id: int | None, text: str) -> str:
        return "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) in retained or not split_words(line)
        )

    return [
        (doc_id, text and remove_duplicate_lines(doc_id, text)) for doc_id, text in rows
    ]


def apply_random_edits(line: str, n_edits: int, rng: random.Random) -> str:
    words = line.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["é", "ü😀"])
    return " ".join(words)


def test_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    cluster = [
        apply_random_edits(random_text(1, 24), rng.randint(1, 3), rng)
        for _ in range(120)
    ]
    edit_chain = [random_text(2, 40)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    lines = (
        cluster
        + edit_chain
        + ["Accept all cookies"] * 70
        + [random_text(seed, 12) for seed in range(10, 40)]
    )
    rng.shuffle(lines)
    rows = [
        (100 + start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    rows += [(None, "short\nshort\nshorts"), (1, None), (2, ""), (3, "\n \n\t\n")]
    rows += [(4, "short\n\nown\r\n"), (5, "short")]
    rows += [
        (6, random_text(3, 9)),
        (6, random_text(3, 9)),
        (7, random_text(4, 9000)),
        (8, apply_random_edits(random_text(4, 9000), 50, rng)),
    ]
    # The first two lines share exactly four of their five shingles, and the last two share three.
    rows += [(9, "abcdefghijk\nabcdefghijkl\nABCDEFGHIJ\nABCDEFGHIJKL")]
    high_recall_config = LineSimilarity(bands=24, band_rows=2, block_lines=16)
    assert collect(
        dedup_lines(documents(spark, rows), high_recall_config)
    ) == to_document_rows(brute_force_line_dedup(rows))


def test_default_bands_find_pairs_just_above_threshold_without_false_positives(spark):
    rng = random.Random(3)
    lines = (random_text(seed, 8 + seed % 50) for seed in range(1500))
    pairs = [
        (line, line[: round(len(line) * rng.uniform(0.78, 0.88))]) for line in lines
    ]
    result = dict(
        collect(
            dedup_lines(documents(spark, list(enumerate(map("\n".join, pairs))))),
            "doc_id",
            "text",
        )
    )
    deduped_ids = {doc_id for doc_id, text in result.items() if "\n" not in text}
    expected_ids = {
        doc_id
        for doc_id, pair in enumerate(pairs)
        if jaccard(*map(shingles, pair)) >= Fraction(4, 5)
    }
    assert deduped_ids <= expected_ids
    assert len(deduped_ids) >= 0.99 * len(expected_ids) > 900


def test_default_bands_meet_documented_recall_for_short_near_duplicates(spark):
    rng = random.Random(4)
    # (original, truncated) line lengths. Jaccard similarity is 0.8, or 0.9 for the last pair.
    lengths = [(12, 11), (17, 15), (22, 19), (27, 23), (32, 27), (17, 16)] * 1000
    lines = (
        "".join(rng.choices(string.ascii_lowercase, k=full_length))
        for full_length, _ in lengths
    )
    texts = [
        f"{line}\n{line[:prefix_length]}"
        for line, (_, prefix_length) in zip(lines, lengths)
    ]
    result = collect(
        dedup_lines(documents(spark, list(enumerate(texts)))), "doc_id", "text"
    )
    assert sorted(text.split("\n")[0] for _, text in result) == sorted(
        text.split("\n")[0] for text in texts
    )
    false_negatives = Counter(
        lengths[doc_id] for doc_id, text in result if "\n" in text
    )
    # Expect about 5 false negatives per 1,000 pairs at similarity 0.8, and 0.02 per 1,000 at 0.9.
    assert max(false_negatives.values(), default=0) <= 15
    assert false_negatives.total() <= 45
    assert false_negatives[17, 16] <= 1


def test_deduplicates_long_lines_with_few_distinct_shingles(spark):
    lines = [
        (random_text(seed, 3) + " ") * repeats
        for seed in range(20)
        for repeats in (2, 40, 900)
    ]
    rows = list(enumerate([*lines, "=" * 8, "=" * 5000, "-" * 5000]))
    expected = brute_force_line_dedup(rows)
    assert sum(bool(text) for _, text in expected) == 22
    assert collect(dedup_lines(documents(spark, rows))) == to_document_rows(expected)


def test_reshingles_only_unmatched_lines_with_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    n_shingled = []
    original_find_edges = line_dedup._links_of_strays

    def pad_randomly(prefix: str) -> str:
        return prefix + "".join(
            rng.choices(string.ascii_lowercase, k=200 - len(prefix))
        )

    def find_edges_spy(lines, *args):
        n_shingled.append(lines.select("node").distinct().count())
        return original_find_edges(lines, *args)

    # No variant matches its original. Only near-duplicate pairs match, whether they add a fifth to it or over a third.
    originals = [pad_randomly("") for _ in range(31)]
    singletons = [pad_randomly(originals[0][:165]) for _ in range(100)]
    variants = [
        pad_randomly(original[:prefix_length])
        for original, prefix_length in zip(originals[1:], [165, 125] * 15)
    ]
    near_duplicates = variants + [variant[:-1] + "!" for variant in variants]
    rows = list(enumerate(originals * 2 + singletons + near_duplicates))
    monkeypatch.setattr(line_dedup, "_links_of_strays", find_edges_spy)
    # With three bands all near-duplicate pairs are candidates, and some collide only in buckets
    # where their original is the representative.
    result = dedup_lines(
        documents(spark, rows), LineSimilarity(bands=3, band_rows=1, block_lines=16)
    )
    assert collect(result) == to_document_rows(brute_force_line_dedup(rows))
    assert 0 < sum(n_shingled) <= len(near_duplicates)


def test_signatures_hash_each_shingle_once_and_preserve_ansi_mode(spark):
    lines = spark.range(50).selectExpr(
        "id AS node", "1 AS copies", "repeat(md5(string(id)), 3) AS line"
    )
    signatures = []
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            buckets_df = _compute_lsh_buckets(lines, LineSimilarity(bands=2))
            assert spark.conf.get("spark.sql.ansi.enabled") == ansi_enabled
            assert not re.search(r"\bhash\(", get_query_plan(buckets_df))
            signatures.append(sorted(buckets_df.collect()))
    assert signatures[0] == signatures[1]
    assert len({bucket for row in signatures[0] for bucket in row.buckets}) == 100


def test_empty_table(spark):
    docs = documents(spark, [])
    result = dedup_lines(docs)
    assert (result.dtypes, result.count()) == (docs.dtypes, 0)
