"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from operator import itemgetter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gradeloom.plans import get_reference_sql
from gradeloom.sources.schemas import TABLE_SCHEMAS

Record = Mapping[str, Any]

TERM_START = datetime(2024, 9, 2, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``TERM_START`` (a Monday)."""
    return TERM_START + timedelta(**offset)


def add_file(data_dir: Path | str, table_name: str, records: Sequence[Record]) -> None:
    """Append one Parquet file to a table. Columns missing from a record are null."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark skips hidden files, so a running stream never reads a partially written file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write each table to ``data_dir`` as up to three Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        records = tables.get(name, [])
        n_files = max(1, min(3, len(records)))
        for file_index in range(n_files):
            add_file(data_dir, name, records[file_index::n_files])
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_distinct_sittings(data_dir: str) -> list[dict[str, Any]]:
    """Read the sittings table, deduplicated by ``sitting_id``."""
    return list(
        {
            sitting["sitting_id"]: sitting
            for sitting in read_records(data_dir, "sittings")
        }.values()
    )


def group_records(records: Iterable[Record], *columns: str) -> dict[Any, list[Record]]:
    """Group records by the given columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for record in records:
        groups[itemgetter(*columns)(record)].append(record)
    return dict(groups)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""

    def get_sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=get_sort_key)


def assert_rows(
    result: DataFrame | Sequence[tuple],
    expected: Sequence[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual_rows = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else _sort_rows(result)
    )
    expected_rows = _sort_rows(expected)

    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, found and expected: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's column names, types and rows match its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = pa.table(connection.sql(get_reference_sql(job_name)))
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_rows(
        collect_sorted_rows(actual), collect_sorted_rows(expected), tolerance=1e-7
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the maximum number of shuffle records read by any task."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    max_rows = 0
    action()
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        tasks = context.statusStore().taskList(stage_id, 0, 2**31 - 1)
        for metrics in (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ):
            if metrics.isDefined():
                max_rows = max(
                    max_rows, metrics.get().shuffleReadMetrics().recordsRead()
                )
    return max_rows


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> Counter[str]:
    """Run an action and count rows ``read``, ``shuffled`` and ``written``, and completed ``tasks``, across its jobs."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    metrics = Counter()
    action()
    for stage_id in range(first_stage_id, get_next_stage_id()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                written=stage.outputRecords(),
            )
            metrics.update(tasks=stage.numCompleteTasks())
    return metrics
