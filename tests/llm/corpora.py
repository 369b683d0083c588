"""Small test corpora covering edge cases. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from gradeloom.sources.local import create_local_df

Document = tuple[int | None, str | None]

# Names of the operators' intermediate columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row node root bucket block key line lines line_no kept first text_hash ids spans counted rank url_no usable "
    "redacted _salt _slice a.b"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    long_text = "\n".join(random_text(100 + line_no, 60) for line_no in range(400))
    return [
        (1, random_text(1, 80)),
        (1, random_text(1, 80)),
        (1, random_text(2, 40)),
        (2, random_text(1, 80)),
        (None, random_text(3, 30)),
        (None, None),
        (3, None),
        (4, ""),
        (5, " \t\r\n\x0b\x0c "),
        (6, "One"),
        (7, "  Two   WORDS "),
        (8, "Ünï ÇÖDÉ İß no-break em \x1c\x85 日本語の文 😀👍🏽 é ́ ΟΔΟΣ"),
        (9, "marker▁inside ▁▁ and\x00null <s> <|endoftext|> it's\r\nnext\n\nlast\n"),
        (10, long_text),
        (11, "ab" * 5000),
        (-(2**63), "a" + " " * 40 + "b"),
        (2**63 - 1, "over and over and over again " * 30),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a three-partition documents DataFrame with ``n_chars`` and extra columns with conflicting names."""
    docs = create_local_df(spark, rows, "doc_id LONG, text STRING").repartition(3)
    return with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic row order."""
    table = df.toArrow()
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def to_document_rows(rows: Iterable[Document]) -> list[tuple]:
    """Return the expected :func:`collect` output for a :func:`documents` DataFrame built from ``rows``."""
    return sort_rows(
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in rows
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return component_by_node
