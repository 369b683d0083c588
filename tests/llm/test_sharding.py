from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from gradeloom.llm import jobs
from gradeloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    to_document_rows,
    collect,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import group_records


def assert_contiguous_slots(rows: list[dict]) -> None:
    for shard_rows in group_records(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_shards_are_balanced_despite_heavily_duplicated_texts(spark):
    rows = [
        (doc_id, random_text(doc_id % 2000, 5 + doc_id % 20)) for doc_id in range(3000)
    ]
    rows += [(doc_id, random_text(-1, 15)) for doc_id in range(3000, 6000)] + [
        (None, random_text(-2, 15))
    ] * 3000
    assignments = assign_shards(documents(spark, rows), 8).toArrow().to_pylist()
    total_size = sum(row["size"] for row in assignments)
    for group_col, bounds in (
        ("shard", (0.98 * total_size / 8, 1.02 * total_size / 8)),
        ("key_range", (0, total_size / 8 / 32)),
    ):
        assert all(
            bounds[0] < sum(row["size"] for row in group) < bounds[1]
            for group in group_records(assignments, group_col).values()
        )
    assert_contiguous_slots(assignments)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[row["text"]].add(row["shard"])
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        random_text(-1, 15),
        random_text(-2, 15),
    }
    repartitioned_result = assign_shards(documents(spark, rows[::-1]).repartition(5), 8)
    assert collect(repartitioned_result, "doc_id", "shard") == sort_rows(
        (row["doc_id"], row["shard"]) for row in assignments
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = documents(spark, edge_case_documents())
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect(written_df, *docs.columns) == to_document_rows(edge_case_documents())
    assert_contiguous_slots(written_df.toArrow().to_pylist())


def test_job_reports_sizes_and_checksums(spark, mixed_rows, mixed_dir):
    rows = jobs.balanced_shards(spark, mixed_dir).toArrow().to_pylist()
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in mixed_rows)
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    )
    assert sort_rows(list(row.values())[:4] for row in rows) == expected
    assert {row["shard"] for row in rows} <= set(range(8))
    assert_contiguous_slots(rows)


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, []), 0)
