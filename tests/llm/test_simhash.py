from __future__ import annotations

import random
from itertools import combinations, combinations_with_replacement

import pytest
import xxhash
from pyspark.sql.functions import col

from gradeloom.llm import jobs
from gradeloom.llm.golay import nearby_codewords
from gradeloom.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash,
    simhash_components,
)
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import Workspace
from tests.llm.corpora import (
    to_document_rows,
    collect,
    components,
    documents,
    sort_rows,
    lower_ascii,
    random_text,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_segments_within_hamming_distance_two_share_a_codeword(spark):
    centres = random.Random(0).sample(range(2**23), 40)
    flip_masks = [
        1 << bit_a ^ 1 << bit_b for bit_a, bit_b in combinations(range(24), 2)
    ]
    segments = [
        ((centre ^ mask) % 2**23,) for centre in centres for mask in [0, *flip_masks]
    ]
    decoded_df = create_local_df(spark, segments, "segment LONG").select(
        "segment", *nearby_codewords(col("segment"))
    )
    rows = collect(decoded_df.toDF("segment", "top", "errors"))
    codewords = {
        segment: {top_bits ^ error for error in errors}
        for segment, top_bits, errors in rows
    }
    assert set(map(len, codewords.values())) == {1, 6}
    assert all(
        codewords[centre] & codewords[(centre ^ mask) % 2**23]
        for centre in centres
        for mask in flip_masks
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_linking_handles_all_bit_flip_distributions_and_skewed_buckets(
    spark, as_if_large, distance
):
    rng = random.Random(1)
    bit_ranges = [range(23), range(23, 46), range(46, 55), range(55, 64)]
    unsigned_fingerprints = {
        0xABCDEF << 20 ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(150)
    }
    for flip_ranges in [
        *combinations_with_replacement(bit_ranges, 3),
        *combinations_with_replacement(bit_ranges, 4),
    ] * 6:
        original = rng.getrandbits(64)
        unsigned_fingerprints |= {
            original,
            original ^ sum({1 << rng.choice(bit_range) for bit_range in flip_ranges}),
        }
    nodes = {value - 2**63 for value in unsigned_fingerprints}
    with Workspace() as workspace:
        nodes_df = create_local_df(spark, [(node,) for node in nodes], "node LONG")
        edges = collect(
            link_similar_fingerprints(nodes_df, distance, workspace, block_size=8)
        )
    assert components(nodes, edges) == components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_job_matches_brute_force(spark, mixed_rows, mixed_dir):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in mixed_rows]
    fingerprints = {fingerprint for _, fingerprint in rows}
    component_by_fingerprint = components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            {
                doc_id
                for doc_id, other in rows
                if other in component_by_fingerprint[fingerprint]
            }
            - {None},
            default=None,
        )

    expected = sort_rows(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    )
    assert collect(jobs.simhash_groups(spark, mixed_dir)) == expected


def test_large_shingle_count_does_not_overflow_bit_counters():
    assert simhash(b"a b c " * 70_000) == reference_simhash("a b c a b")


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    retained_rows = [
        (2, text),
        (7, random_text(2, 50)),
        (7, random_text(3, 50)),
        (None, random_text(4, 50)),
        (8, None),
    ]
    duplicate_rows = [
        (2, text),
        (3, text.upper()),
        (4, f"{text} more"),
        (None, text),
        (None, random_text(4, 50)),
        (9, " "),
    ]
    assert collect(
        drop_near_duplicates(documents(spark, retained_rows + duplicate_rows))
    ) == to_document_rows(retained_rows)


def test_handles_empty_table_and_rejects_out_of_range_distance(spark):
    assert simhash_components(documents(spark, []), 3, 3).count() == 0
    with pytest.raises(ValueError, match="0 to 3 bits"):
        simhash_components(documents(spark, []), 3, 4)
