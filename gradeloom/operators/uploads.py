"""Parse, validate and load CSV uploads stored as one row per line: ``file_id``, ``line_no`` and ``line_text``.

Lines are parsed within their partitions and only per-file statuses are shuffled, so one large file
is processed with the same parallelism as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from gradeloom.functions.arithmetic import all_of
from gradeloom.functions.csv_text import (
    INTEGER_FIELD_PATTERN,
    matches_fields,
    split_raw_fields,
    text_field_pattern,
    unquote,
)
from gradeloom.functions.text import snake_case
from gradeloom.operators.joins import join_aggregate
from gradeloom.sources.schemas import STUDENT_SCHEMA
from gradeloom.sources.scratch import materialize
from gradeloom.sources.versioned import KeyedTable

HEADER_LINE = 1


def _is_record() -> Column:
    return (col("line_no") > HEADER_LINE) & (col("line_text") != "")


def _is_valid_header(schema: StructType) -> Column:
    """Check that a row is its file's first line and its snake-cased fields match the schema's columns in order."""
    line = col("line_text")
    names_match = transform(split_raw_fields(line), snake_case) == lit(schema.names)
    return (
        (col("line_no") == HEADER_LINE)
        & matches_fields(line, [text_field_pattern()] * len(schema))
        & names_match
    )


def parse_lines(lines: DataFrame, schema: StructType = STUDENT_SCHEMA) -> DataFrame:
    """Replace ``line_text`` with a ``malformed`` flag and the schema's columns, which are null for malformed lines.

    A line is malformed unless it is valid CSV with one field per column, and every field is empty
    or can be cast to its column's type. Integers must be plain digits with an optional minus sign.
    """
    line = col("line_text")
    field_patterns = [
        (
            INTEGER_FIELD_PATTERN
            if isinstance(field.dataType, IntegralType)
            else text_field_pattern()
        )
        for field in schema
    ]
    string_values = {
        field.name: unquote(get("_fields", index)) for index, field in enumerate(schema)
    }
    typed_values = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    all_casts_valid = all_of(
        col(name).isNull() | value.isNotNull() for name, value in typed_values.items()
    )
    return (
        lines.withColumn(
            "_fields",
            when(matches_fields(line, field_patterns), split_raw_fields(line)),
        )
        .withColumns(string_values)
        .withColumn("malformed", col("_fields").isNull() | ~all_casts_valid)
        .select(
            *(name for name in lines.columns if name != "line_text"),
            "malformed",
            *(
                when(~col("malformed"), value).alias(name)
                for name, value in typed_values.items()
            ),
        )
    )


def parse_files(lines: DataFrame, schema: StructType = STUDENT_SCHEMA) -> DataFrame:
    """Parse every non-empty line after the header, and add a file-level ``bad_header`` flag.

    Values from a file with a bad header are unreliable, as its columns may be in a different order.
    """
    headers = lines.filter(col("line_no") == HEADER_LINE).select(
        "file_id", _is_valid_header(schema).alias("usable")
    )
    default_flags = lines.select("file_id", lit(False))
    header_statuses = (
        headers.union(default_flags)
        .groupBy("file_id")
        .agg((~bool_or("usable")).alias("bad_header"))
    )
    # Bad headers are rare, so their list can be broadcast even when the full file list is too large.
    records = join_aggregate(
        lines.filter(_is_record()), header_statuses.filter("bad_header"), ["file_id"]
    )
    return parse_lines(records.fillna(False, ["bad_header"]), schema)


def validate_files(lines: DataFrame, schema: StructType = STUDENT_SCHEMA) -> DataFrame:
    """Return one row per file with its ``status``, ``n_records`` and, if malformed, ``first_bad_line``.

    The status is ``bad_header``, ``malformed`` if any record is malformed, or otherwise ``loaded``.
    ``fingerprint`` is a content hash used to detect changes to any of the file's lines.
    """
    helper_cols = {
        "_record": _is_record(),
        "_header": _is_valid_header(schema),
        "_hash": xxhash64("line_no", "line_text"),
    }
    parsed = parse_lines(lines.withColumns(helper_cols), schema)
    has_valid_header = bool_or("_header")
    first_bad_line = F.min(when(col("_record") & col("malformed"), col("line_no")))
    status = (
        when(~has_valid_header, "bad_header")
        .when(first_bad_line.isNotNull(), "malformed")
        .otherwise("loaded")
    )
    return parsed.groupBy("file_id").agg(
        status.alias("status"),
        count_if("_record").alias("n_records"),
        when(has_valid_header, first_bad_line).alias("first_bad_line"),
        bit_xor("_hash").alias("fingerprint"),
    )


def load_files(
    lines: DataFrame, path: str, schema: StructType = STUDENT_SCHEMA
) -> DataFrame:
    """Incrementally load files into the keyed table at ``path`` in one atomic write.

    A valid file's records are inserted unless already loaded. If a file has changed since it was
    loaded, its rows are replaced, or deleted if it is now invalid. Rows from other files are unchanged.
    Returns the :func:`validate_files` statuses with ``n_loaded``, the table's row count for each file.
    """
    statuses = materialize(validate_files(lines, schema))
    line_key = ["file_id", "line_no"]
    file_version_key = ["file_id", "fingerprint"]
    table_schema = StructType(
        [*lines.select(*line_key).schema, *schema, statuses.schema["fingerprint"]]
    )
    table = KeyedTable(lines.sparkSession, path, table_schema, line_key)

    def parse_valid_files(file_statuses: DataFrame) -> DataFrame:
        valid_files = file_statuses.filter(col("status") == "loaded").select(
            *file_version_key
        )
        return parse_lines(
            join_aggregate(
                lines.filter(_is_record()), valid_files, ["file_id"], "inner"
            ),
            schema,
        )

    if table.exists():
        changed_files = materialize(
            statuses.join(
                table.read().select(*file_version_key).distinct(),
                file_version_key,
                "left_anti",
            )
        )
        table.revise(
            table.look_up(changed_files.select("file_id")),
            parse_valid_files(changed_files),
        )
    else:
        table.replace(parse_valid_files(statuses))
    counts = table.read().groupBy("file_id").agg(count("*").alias("n_loaded"))
    return (
        statuses.drop("fingerprint")
        .join(counts, "file_id", "left")
        .fillna(0, ["n_loaded"])
    )
