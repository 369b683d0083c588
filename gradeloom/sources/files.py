"""Read result files and publish reports as Parquet, CSV or JSON Lines."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, md5, octet_length, regexp_count, when
from pyspark.sql.types import StructField, StructType

from gradeloom.functions.text import snake_case
from gradeloom.sources.folders import Folder
from gradeloom.sources.local import create_local_df
from gradeloom.sources.schemas import STUDENT_SCHEMA

FORMATS = ("parquet", "csv", "json")

# RFC 4180 with a header row; whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so CSV files are not splittable and must stay small.
_CSV_ROWS_PER_FILE = 2_000_000

# File names are limited to 255 bytes, and Spark percent-encodes each of these characters as three bytes.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FINGERPRINT_PREFIX = "_STAMP_"


def read_results(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    schema: StructType = STUDENT_SCHEMA,
) -> DataFrame:
    """Read files whose snake-cased column names match ``schema`` in order.

    A mismatch raises ``ValueError``. A malformed row, or a CSV file whose header differs from the
    first file's, fails the query that reads it, regardless of the selected columns. To validate
    heterogeneous uploads file by file, see :mod:`gradeloom.operators.uploads`.
    """
    headers = _build_reader(spark, fmt).load(path).columns
    headers_df = create_local_df(
        spark, ([header] for header in headers), "heading string"
    )
    normalized_names = [
        row[0] for row in headers_df.select(snake_case(col("heading"))).collect()
    ]
    if normalized_names != schema.names:
        raise ValueError(
            f"{path} has the columns {normalized_names}, expected {schema.names}"
        )
    source_schema = StructType(
        [StructField(header, field.dataType) for header, field in zip(headers, schema)]
    )
    df = (
        _build_reader(spark, fmt)
        .schema(source_schema)
        .load(path)
        .toDF(*normalized_names)
    )
    # CSV column pruning skips unused fields. This no-op filter forces Spark to parse all of them.
    return df.dropna(thresh=0) if fmt == "csv" else df


def read_report(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a report written by :func:`write_report`, with columns in ``schema`` order."""
    return (
        _build_reader(spark, fmt)
        .schema(schema)
        .load(path)
        .select(*map(_quote_identifier, schema.names))
    )


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
    stamp: str | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` via :func:`publish` and return a DataFrame over the written files."""
    writer = df.write.format(_validate_format(fmt)).partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_CSV_ROWS_PER_FILE
        )
    publish(Folder(df.sparkSession, path), writer.save, overwrite, stamp)
    df.sparkSession.catalog.refreshByPath(path)
    return read_report(df.sparkSession, path, df.schema, fmt)


def write_partitioned_by_label(
    df: DataFrame, path: str, label_col: str, overwrite: bool = False
) -> DataFrame:
    """Write a Parquet report partitioned by a free-text column and return a DataFrame over the written files.

    The original label is stored in the ``full_label`` data column, which readers should rely on. Labels
    that are not valid in a partition directory name, such as the empty string, use their hash instead.
    """
    label = col(label_col)
    name_bytes = (
        len(f"{label_col}=".encode())
        + octet_length(label)
        + 2 * regexp_count(label, lit(_ESCAPED_CHARS_PATTERN))
    )
    needs_hash = (
        (name_bytes > _MAX_NAME_BYTES)
        | label.contains("\0")
        | label.isin("", _NULL_PARTITION)
    )
    sanitized_df = df.withColumns(
        {label_col: when(needs_hash, md5(label)).otherwise(label), "full_label": label}
    )
    written_df = write_report(
        sanitized_df, path, partition_by=[label_col], overwrite=overwrite
    )
    return written_df.withColumn(label_col, col("full_label")).drop("full_label")


def publish(
    target: Folder,
    save: Callable[[str], None],
    overwrite: bool = False,
    stamp: str | None = None,
) -> None:
    """Call ``save`` on a hidden staging directory, then rename it to ``target`` once complete.

    A failed write leaves the target unchanged and is safe to retry. An existing target is an error unless
    ``overwrite`` is set, in which case it is kept as a backup named ``.<name>.replaced-<id>``.

    ``stamp`` is a fingerprint of the inputs; see :func:`has_fingerprint`. If an interrupted run left a
    complete staging directory with the same fingerprint, it is published without rewriting the data.
    """
    require_writable(target, overwrite)
    attempt_id = uuid.uuid4().hex
    prefix = f".{target.name}.staged-{stamp or ''}-"
    sibling_names = target.sibling(".").child_names() if stamp else []
    previous_attempts = (
        target.sibling(name) for name in sibling_names if name.startswith(prefix)
    )
    staging_dir = next(filter(Folder.is_complete, previous_attempts), None)
    if staging_dir is None:
        staging_dir = target.sibling(prefix + attempt_id)
        save(staging_dir.path)
        staging_dir.mark_complete()
    if stamp:
        staging_dir.mark_complete(_FINGERPRINT_PREFIX + stamp)
    if target.exists():
        target.rename(target.sibling(f".{target.name}.replaced-{attempt_id}"))
    staging_dir.rename(target)


def has_fingerprint(target: Folder, stamp: str) -> bool:
    """Return whether ``target`` was published with the given fingerprint."""
    return target.is_complete(_FINGERPRINT_PREFIX + stamp)


def require_writable(target: Folder, overwrite: bool) -> None:
    """Raise ``FileExistsError`` if ``target`` exists and ``overwrite`` is not set."""
    if not overwrite and target.exists():
        raise FileExistsError(
            f"{target.path} already exists; ask for overwriting to replace it"
        )


def _build_reader(spark: SparkSession, fmt: str) -> DataFrameReader:
    reader = spark.read.format(_validate_format(fmt))
    if fmt == "csv":
        reader = reader.options(
            **_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            unescapedQuoteHandling="RAISE_ERROR",
            enforceSchema=False,
            # With a sentinel that matches no field, unquoted empty fields are null and "" stays an empty string.
            nullValue=uuid.uuid4().hex,
            # The default is the NUL character, which the parser would strip from quoted fields.
            charToEscapeQuoteEscaping='"',
        )
    return reader


def _validate_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"Unknown format {fmt!r}; choose one of {FORMATS}")
    return fmt


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
