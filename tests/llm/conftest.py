from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from gradeloom.llm import jobs
from gradeloom.llm.corpus import resolve_tokenizer_path
from tests.llm.corpora import Document, edge_case_documents
from tests.support import read_records, settings


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="session")
def mixed_rows(small_dir: str) -> list[Document]:
    """Return the smallest sample corpus followed by the edge-case documents."""
    return [
        (row["doc_id"] + 1000, row["text"])
        for row in read_records(small_dir, "documents")
    ] + edge_case_documents()


@pytest.fixture(scope="session")
def mixed_dir(
    mixed_rows: list[Document], tmp_path_factory: pytest.TempPathFactory
) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table(list(map(pa.array, zip(*mixed_rows))), ["doc_id", "text"]),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)
