"""Tests for report files, versioned tables and scratch storage. The malformed CSV data is synthetic."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, substring_index, when

from gradeloom.sources.files import (
    read_report,
    read_results,
    write_partitioned_by_label,
    write_report,
)
from gradeloom.sources.lines import read_lines
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import Workspace, materialize, shared_root
from gradeloom.sources.versioned import KeyedTable, VersionedTable
from gradeloom.streaming.live import SittingLog
from tests.awkward import BAD_HEADERS, HEADERS
from tests.support import assert_rows, get_query_plan, settings, collect_job_metrics

SPARK_ERRORS = (Py4JJavaError, PySparkException)
KEY_VALUE_SCHEMA = "key int, value string"
VALID_LINE = '1,2,female,group A,"college, no degree",standard,none,70,,90'


def pairs(spark, *rows):
    return create_local_df(spark, rows, KEY_VALUE_SCHEMA)


def make_failing_df(spark):
    value = when(col("id") == 3, raise_error("made-up failure")).otherwise("x")
    return spark.range(0, 4, 1, 4).select(
        col("id").cast("int").alias("key"), value.alias("value")
    )


def test_csv_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\x00",
        "#",
        "\ufeff",
        "é",
        "😀",
        "a",
        "null",
    ]
    texts = [
        None,
        "",
        "value",
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)),
    ]
    rows = [(text, key, rng.choice(texts)) for key, text in enumerate(texts)]
    df = create_local_df(spark, rows, "first string, key int, value string")
    assert_rows(write_report(df, str(tmp_path / "out"), "csv"), rows)


@pytest.mark.parametrize("header", HEADERS)
def test_headers_are_snake_cased(spark, tmp_path, header):
    (tmp_path / "results.csv").write_bytes(f"{header}\r\n{VALID_LINE}\r\n".encode())
    expected = (
        1,
        2,
        "female",
        "group A",
        "college, no degree",
        "standard",
        "none",
        70,
        None,
        90,
    )
    assert_rows(read_results(spark, str(tmp_path)), [expected])


def test_parquet_columns_are_snake_cased(spark, tmp_path):
    df = pairs(spark, (1, "a"))
    write_report(df.toDF("Key", " Value."), str(tmp_path / "out"))
    assert read_results(
        spark, str(tmp_path / "out"), "parquet", df.schema
    ).first().asDict() == {"key": 1, "value": "a"}


@pytest.mark.parametrize("header", BAD_HEADERS[:2])
def test_rejects_unexpected_columns(spark, tmp_path, header):
    (tmp_path / "results.csv").write_text(f"{header}\n{VALID_LINE}\n")
    with pytest.raises(ValueError, match="has the columns"):
        read_results(spark, str(tmp_path))


@pytest.mark.parametrize(
    "second_file",
    [
        f"{HEADERS[0]}\n{VALID_LINE.replace('70', 'abc')}",
        f"{HEADERS[0]}\n{VALID_LINE.replace('70', '72.5')}",
        f"{HEADERS[0]}\n{VALID_LINE},extra",
        f"{HEADERS[0]}\n1,2",
        f"{HEADERS[0]}\n" + VALID_LINE.replace("female", '"fe"male"'),
        f"{BAD_HEADERS[1]}\n{VALID_LINE}",
    ],
    ids=["text", "fraction", "extra field", "cut short", "stray quote", "other header"],
)
def test_read_fails_on_malformed_file(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text("\n".join([HEADERS[0], *[VALID_LINE] * 5]))
    (tmp_path / "b.csv").write_text(second_file)
    for action in (
        lambda df: df.collect(),
        lambda df: df.count(),
        lambda df: df.select("student_id").collect(),
    ):
        with pytest.raises(
            (ValueError, *SPARK_ERRORS), match="FAILED_READ_FILE|has the columns"
        ):
            action(read_results(spark, str(tmp_path)))


def test_failed_initial_write_can_be_retried(spark, tmp_path):
    with pytest.raises(SPARK_ERRORS):
        write_report(make_failing_df(spark), str(tmp_path / "report"))
    assert_rows(
        write_report(pairs(spark, (1, "a")), str(tmp_path / "report")), [(1, "a")]
    )


def test_report_is_replaced_only_by_successful_explicit_overwrite(spark, tmp_path):
    path = str(tmp_path / "report")
    original_df = write_report(
        pairs(spark, (1, "007"), (2, None)), path, partition_by=["value"]
    )
    with pytest.raises(FileExistsError):
        write_report(pairs(spark), path)
    with pytest.raises(SPARK_ERRORS):
        write_report(make_failing_df(spark), path, overwrite=True)
    assert_rows(read_report(spark, path, original_df.schema), [(1, "007"), (2, None)])

    assert_rows(
        write_report(original_df.filter("key = 1"), path, overwrite=True), [(1, "007")]
    )
    (backup_dir,) = tmp_path.glob(".report.replaced-*")
    assert (backup_dir / "value=007").is_dir()


def test_report_can_be_partitioned_by_arbitrary_labels(spark, tmp_path):
    labels = [
        None,
        "",
        "plain",
        "a/b",
        "..",
        "%" * 64,
        "高校",
        "x\0",
        "long " * 99,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    labels += ["x" * 64, "x" * 65, "x" * 249, "x" * 250, "%" * 84, "x" * 5000]
    assert_rows(
        write_partitioned_by_label(
            pairs(spark, *enumerate(labels)), str(tmp_path / "out"), "value"
        ),
        [*enumerate(labels)],
    )
    assert all(
        (tmp_path / "out" / f"value={label}").is_dir()
        for label in ("plain", "x" * 65, "x" * 249)
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("key", "full_label"),
        [*enumerate(labels)],
    )


def test_versioned_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert not table.exists()
    assert table.read().isEmpty()
    table.append(pairs(spark, (1, "a")), version=1)
    assert_rows(table.append(pairs(spark, (9, "ignored")), version=1), [(1, "a")])
    with pytest.raises(SPARK_ERRORS):
        table.append(make_failing_df(spark), version=2)
    assert_rows(table.read(), [(1, "a")])
    table.append(pairs(spark, (2, "b")), version=2)
    table.replace(pairs(spark, (3, "c")))
    assert_rows(table.read(), [(3, "c")])
    assert_rows(table.read(before=3), [(1, "a"), (2, "b")])


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    rng = random.Random(1)
    states = [{}]
    for version in range(7):
        changes = {
            key: rng.choice([None, f"v{version}", "gone"])
            for key in rng.sample([None, *range(6)], 4)
        }
        table.upsert(
            pairs(spark, *changes.items()),
            version,
            removed=col("value").eqNullSafe("gone"),
        )
        states.append(
            {
                key: value
                for key, value in (states[-1] | changes).items()
                if value != "gone"
            }
        )
        assert_rows(table.read(), list(states[-1].items()))
    assert_rows(table.read(before=6), list(states[-2].items()))

    active_dirs = {
        Path(file).parent.name
        for df in (table.read(), table.read(before=6))
        for file in df.inputFiles()
    }
    superseded_dirs = {Path(path).name for path in table.superseded_paths()}
    assert len(superseded_dirs) == 6
    assert not active_dirs & superseded_dirs


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    for change in [(1, "a"), (2, "gone"), (1, "b"), (-1, "new")]:
        table.upsert(pairs(spark, change), removed=col("value") == "gone")
    active_dirs = {
        Path(file).parent.name.rpartition("-")[0] for file in table.read().inputFiles()
    }
    assert active_dirs == {"000000000-since-0", "000000004-since-1"}
    assert table.read().count() == 20_000
    assert_rows(
        table.look_up(create_local_df(spark, zip([-1, 1, 1, 2]), "key int")),
        [(-1, "new"), (1, "b")],
    )


def test_revise_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        pairs(spark, (0, "elsewhere"), (1, "same"), (2, "old"), (3, "dropped"))
    )
    table.revise(
        table.read().filter("key > 0"),
        pairs(spark, (1, "same"), (2, None), (4, "added")),
    )
    assert_rows(table.read(), [(0, "elsewhere"), (1, "same"), (2, None), (4, "added")])
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).count() == 3


def test_sitting_log_deduplicates_ids_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SittingLog, "COMPACT_EVERY", 2)
    log = SittingLog(spark, str(tmp_path), "sitting_id bigint")
    for version, (ids, new_ids) in enumerate(
        [([1, 1, 5], [1, 5]), ([], []), ([5, 3], [3]), ([1, 3, 9], [9])], start=1
    ):
        assert_rows(
            log.admit(create_local_df(spark, zip(ids), log.schema), version),
            list(zip(new_ids)),
        )
    assert_rows(log.read(), [(1,), (3,), (5,), (9,)])
    active_dirs = {
        Path(file).parent.name.rpartition("-")[0] for file in log.read().inputFiles()
    }
    assert active_dirs == {"000000002-since-1", "000000004-since-3"}


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "big.csv": [f"line {line_no}" * (line_no % 4) for line_no in range(1, 500)],
        "small.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path))
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_rows(
        lines_df.select(substring_index("file_path", "/", -1), "line_no", "line_text"),
        expected,
    )
    assert lines_df.select("file_id").distinct().count() == 2


def test_small_files_are_listed_and_read_in_few_tasks(spark, tmp_path):
    n_files = 100 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        (tmp_path / f"school-{i}").mkdir()
        (tmp_path / f"school-{i}" / "results.csv").write_text(f"header\n{i}\n")
    conf = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "4m",
    }
    expected = [line for i in range(n_files) for line in ((1, "header"), (2, str(i)))]

    def read_and_verify():
        assert_rows(
            read_lines(spark, str(tmp_path)).select("line_no", "line_text"), expected
        )

    with settings(spark, conf):
        assert collect_job_metrics(spark, read_and_verify)["tasks"] < n_files / 5
        assert {key: spark.conf.get(key) for key in conf} == conf


def test_materialize_writes_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_workspace_deletes_tables_unless_retained(spark):
    with Workspace() as workspace:
        released_df, temp_df, retained_df = (
            workspace.table(spark.range(3)) for _ in range(3)
        )
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (released_df, temp_df, workspace.keep(retained_df))
        ]
        workspace.release(released_df)
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, False, True]


def test_clustered_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(spark):
    counts_df = (
        materialize(spark.range(100).selectExpr("id % 2 AS key"), clustered_by="key")
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in get_query_plan(counts_df)
    assert_rows(counts_df, [(0, 50), (1, 50)])
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
