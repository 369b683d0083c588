"""Spark SQL queries over the exam tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources.files import has_fingerprint, read_report, write_report
from gradeloom.sources.folders import Folder
from gradeloom.sources.tables import read_table, list_tables


@dataclass(frozen=True)
class NamedQuery:
    """A named SQL query, with values for its ``:name`` parameters."""

    name: str
    query: str
    args: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                f"{self.name!r} cannot name a folder; use letters, digits, '_' and '-'"
            )


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_exam_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> None:
    """Register the given tables in ``data_dir`` (all by default) as temporary views with the same names."""
    for name in list_tables(spark, data_dir) if names is None else names:
        register_table(read_table(spark, data_dir, name), name)


def run_sql(
    spark: SparkSession, query: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized query. Spark binds ``args`` to the ``:name`` markers as values, never as SQL text."""
    return spark.sql(query, args=dict(args or {}))


def run_named_queries(
    spark: SparkSession,
    queries: Sequence[NamedQuery],
    output_dir: str,
    overwrite: bool = False,
) -> dict[str, DataFrame]:
    """Write each query's result to ``output_dir/<name>`` and return the results read back from storage.

    A complete result for the same query, arguments and input files is reused unless ``overwrite``
    is set, so rerunning an interrupted job only executes the remaining queries.
    """
    if len({named_query.name.casefold() for named_query in queries}) < len(queries):
        raise ValueError("Every question needs a name of its own")
    # Analyse all queries up front so that an invalid one fails before any are executed.
    results = [
        run_sql(spark, named_query.query, named_query.args) for named_query in queries
    ]

    @cache
    def get_file_version(file: str) -> tuple[str, int, int]:
        return file, *Folder(spark, unquote(file)).size_and_time()

    saved_results = {}
    for named_query, result in zip(queries, results):
        folder = Folder(spark, output_dir).child(named_query.name)
        cache_key = (
            named_query.query,
            sorted(named_query.args.items()),
            sorted(map(get_file_version, result.inputFiles())),
        )
        fingerprint = hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]
        if overwrite or not has_fingerprint(folder, fingerprint):
            write_report(result, folder.path, overwrite=True, stamp=fingerprint)
        saved_results[named_query.name] = read_report(spark, folder.path, result.schema)
    return saved_results
