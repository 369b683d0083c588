from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb

from gradeloom.llm import jobs
from gradeloom.llm.url_filter import apply_url_rules
from gradeloom.sources.local import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect,
    sort_rows,
    lower_ascii,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id LONG, url STRING"
RULES_SCHEMA = "verdict STRING, host STRING, path STRING"

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://",
        "http://org",
        "http://org/",
        "http://example.org?x=/es/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/A#b",
        "http://example.org/ES/",
        "http://badexample.org/es/",
    ),
    *("http://example.org/en/1", "http://example.org/en/"),
    *(
        "http://example.org:80/es/",
        "http://É.com/de/ü",
        "a?b=http://x.com/fr/://y",
        "http://a\n.com/de/\n😀",
    ),
    "http://" + "a." * 5000 + "com/de/" + "b" * 50_000,
]


def brute_force_match_rules(url: str | None, rules: list[tuple], default: str) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host = lower_ascii(re.split("[/?#]", without_scheme)[0])
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            verdict,
            lower_ascii(domain) + (prefix or ""),
        )
        for verdict, domain, prefix in rules
        if verdict
        and domain
        and f".{host}".endswith(f".{lower_ascii(domain)}")
        and path.startswith(prefix or "")
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, default, None))
    return host, path, rule, verdict


def test_nested_rules_and_edge_cases_across_partitions(spark, as_if_large):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(120)
    ] + jobs.URL_RULES
    rules += [
        ("block", "B.A", None),
        ("allow", "b.a", ""),
        ("block", None, "/"),
        (None, "a", "/"),
        ("block", "", ""),
    ]
    urls = (
        [f"https://{generate_host()}{generate_path()}" for _ in range(300)]
        + ["http://hot.example.org/es/1"] * 150
        + EDGE_CASE_URLS
    )
    pages = [(index % 400 or None, url) for index, url in enumerate(urls)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, PAGES_SCHEMA).repartition(3)
    )
    verdicts_df = apply_url_rules(
        pages_df, create_local_df(spark, rules, RULES_SCHEMA), default="review"
    )
    assert collect(verdicts_df) == sort_rows(
        (
            *page,
            *CONFLICTING_COLUMNS,
            *brute_force_match_rules(page[1], rules, "review"),
        )
        for page in pages
    )


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_local_df(
        spark, [(1, "http://a.org/b", "stale")], f"{PAGES_SCHEMA}, verdict STRING"
    )
    verdicts_df = apply_url_rules(pages_df, create_local_df(spark, [], RULES_SCHEMA))
    assert collect(verdicts_df, "host", "rule", "verdict") == [("a.org", None, "allow")]
    assert (
        apply_url_rules(
            pages_df.limit(0), create_local_df(spark, jobs.URL_RULES, RULES_SCHEMA)
        ).count()
        == 0
    )


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{Path(small_dir, 'pages.parquet')}'"
        )
        expected = connection.sql(jobs.URL_VERDICTS_SQL).fetchall()
    assert collect(jobs.url_verdicts(spark, small_dir)) == sort_rows(expected)
