"""Build an exam table from CSV uploads with varying separators and column orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from gradeloom.functions.arithmetic import any_of
from gradeloom.functions.csv_text import (
    matches_fields,
    split_raw_fields,
    text_field_pattern,
    unquote,
)
from gradeloom.functions.scores import any_out_of_range
from gradeloom.functions.text import snake_case
from gradeloom.operators.joins import join_aggregate
from gradeloom.operators.uploads import HEADER_LINE
from gradeloom.sources.schemas import SCORES, STUDENT_SCHEMA

SEPARATORS = ",;"
KEY = "student_id"


def parse_records(lines: DataFrame, schema: StructType = STUDENT_SCHEMA) -> DataFrame:
    """Parse lines from :func:`gradeloom.sources.lines.read_lines` into typed records using each file's header.

    The result has ``file_path``, ``line_no``, the schema's columns, and a rejection ``reason``: ``malformed``,
    ``missing_key``, ``out_of_range``, or null for a valid row. If a header does not list exactly the schema's
    columns, its file yields only the header row, with the reason ``bad_header``. Empty lines are skipped.
    """
    line = col("line_text")
    is_header = col("line_no") == HEADER_LINE

    def split_line(separator: str) -> Column:
        return when(
            matches_fields(
                line, [text_field_pattern(separator)] * len(schema), separator
            ),
            split_raw_fields(line, separator),
        )

    def parse_header(separator: str) -> Column:
        def build_layout(header_names: Column) -> Column:
            indices = transform(
                lit(schema.names),
                lambda name: array_position(header_names, name).cast("int") - 1,
            )
            matches_schema = sort_array(header_names) == lit(sorted(schema.names))
            return when(
                matches_schema,
                struct(lit(separator).alias("separator"), indices.alias("places")),
            )

        # Bind the header names to a lambda argument so they are evaluated once, not once per column lookup.
        return transform(
            array(transform(split(line, separator), snake_case)), build_layout
        )[0]

    layouts = lines.filter(is_header).select(
        "file_path", coalesce(*map(parse_header, SEPARATORS)).alias("layout")
    )
    raw_fields = coalesce(
        *(
            when(col("layout.separator") == separator, split_line(separator))
            for separator in SEPARATORS
        )
    )
    string_cols = {
        name: unquote(get("fields", col("layout.places")[i]))
        for i, name in enumerate(schema.names)
    }
    integer_cols = {
        field.name: when(
            col(field.name).rlike(r"\A-?[0-9]+\z"),
            col(field.name).try_cast(field.dataType),
        )
        for field in schema
        if isinstance(field.dataType, IntegralType)
    }
    is_malformed = isnull("fields") | any_of(
        isnotnull(name) & parsed.isNull() for name, parsed in integer_cols.items()
    )
    parse_error = when(isnull("layout"), "bad_header").when(is_malformed, "malformed")
    validation_error = when(isnull(KEY), "missing_key").when(
        any_out_of_range(SCORES), "out_of_range"
    )
    return (
        join_aggregate(lines, layouts, ["file_path"])
        .filter(when(isnull("layout"), is_header).otherwise(~is_header & (line != "")))
        .withColumn("fields", raw_fields)
        .withColumns(string_cols)
        .withColumns({"reason": parse_error, **integer_cols})
        .select(
            "file_path",
            "line_no",
            *schema.names,
            coalesce("reason", validation_error).alias("reason"),
        )
    )


def get_latest_records(
    valid_records: DataFrame, file_id: Column, schema: StructType = STUDENT_SCHEMA
) -> DataFrame:
    """Return each student's latest record, with its ``file_id`` and the student's line count, ``n_lines``.

    Records are ordered by file ID (nulls first), then by file path and line number.
    """
    latest = max_by(
        struct(*schema.names, "file_id"), struct("file_id", "file_path", "line_no")
    )
    by_student = valid_records.withColumn("file_id", file_id).groupBy(KEY)
    return by_student.agg(latest.alias("last"), count("*").alias("n_lines")).select(
        "last.*", "n_lines"
    )
