from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from gradeloom.sources.scratch import materialize
from tests.llm.corpora import to_document_rows, collect, documents, random_text


def test_each_stage_processes_previous_stage_output(spark):
    first, second, third, fourth, footer = (random_text(seed, 60) for seed in range(5))
    long_text = random_text(9, 30_000)
    # The email address is synthetic.
    pii_text = f"{third} jo@example.org"
    valid_rows = [
        (1, f"{first}\n{footer}"),
        (2, f"{second}\n{footer}."),
        (3, second.upper()),
        (4, pii_text),
        (4, pii_text),
    ]
    valid_rows += [(5, first), (6, first), (None, fourth), (7, long_text)]
    line_deduped = [
        valid_rows[0],
        (2, second),
        *valid_rows[2:5],
        (5, ""),
        (6, ""),
        *valid_rows[7:],
    ]
    doc_deduped = [valid_rows[0], (2, second), (4, pii_text), (5, ""), *valid_rows[7:]]
    redacted = [
        (doc_id, text.replace("jo@example.org", "<EMAIL>"))
        for doc_id, text in doc_deduped
    ]

    docs = documents(spark, [*valid_rows, (8, None), (9, ""), (10, "buy now " * 40)])
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        cleaning_stages, [valid_rows, line_deduped, doc_deduped, redacted], strict=True
    ):
        docs = materialize(stage(spark, docs, "unused"))
        assert collect(docs) == to_document_rows(expected), name
    assert set(collect(packing_stage(spark, docs, "unused"), "doc_id")) == {
        (doc_id,) for doc_id, _ in redacted
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
