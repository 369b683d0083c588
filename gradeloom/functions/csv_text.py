"""Strict validation and field extraction for a single CSV line.

``from_csv`` tolerates malformed input, such as an unclosed quote or ``+5`` for an integer. Uploaded
results must be rejected in those cases, so lines are validated against RFC 4180 instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

INTEGER_FIELD_PATTERN = r'(?:"(?:-?[0-9]++)?+"|(?:-?[0-9]++)?+)'


def text_field_pattern(separator: str = ",") -> str:
    """Return a regex for any CSV field. Possessive quantifiers never backtrack, so matching takes linear time."""
    return rf'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{separator}]*+)'


def matches_fields(
    line: Column, patterns: Sequence[str], separator: str = ","
) -> Column:
    """Check whether the entire line matches the given field patterns, in order."""
    return line.rlike(r"\A" + separator.join(patterns) + r"\z")


def split_raw_fields(line: Column, separator: str = ",") -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    regex_fields = regexp_extract_all(
        concat(line, lit(separator)),
        lit(f"({text_field_pattern(separator)}){separator}"),
        1,
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, separator))


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
