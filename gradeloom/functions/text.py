"""Normalization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
)


def lower_case(text: Column) -> Column:
    """Convert text to lowercase using locale-independent Unicode rules.

    Plain ``lower`` uses the JVM's locale, so a Turkish locale would turn ``I`` into a dotless i (U+0131).
    """
    return lower(collate(text, "UNICODE")).cast("string")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace into one space and trim. Blank text becomes null."""
    return nullif(trim(regexp_replace(text, r"\p{IsWhite_Space}+", " ")), lit(""))


def snake_case(name: Column) -> Column:
    """Convert a column header to snake case, e.g. ``" Math-Score"`` to ``math_score``."""
    words = trim(regexp_replace(lower_case(name), r"[^\p{L}\p{N}]+", " "))
    return translate(words, " ", "_")
