"""Match URLs against allow and block rules using a sort-merge range join built from DataFrame operations.

A reversed host has its parent domains as prefixes, and all keys with a given prefix form a contiguous
interval in sort order. These intervals nest. When their boundaries are sorted together with the URLs, each
start pushes its rule onto a stack and each end pops it, so the stack at a URL holds exactly the matching rules.

Each rule has two prefixes, so matching takes two sweeps: one over hosts to find each URL's listed domains,
then one over paths within those domains. The rules table can be any size and is never broadcast. Each sweep is
split into balanced partitions that pass on only their stack state, so a hot host's URLs are spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    size,
    struct,
    when,
    zeroifnull,
)

from gradeloom.llm.corpus import lower_ascii
from gradeloom.operators.ordering import Ordering, last_non_null, running_sum
from gradeloom.sources.scratch import Workspace

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_END_OF_PREFIX = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Set ``host``, ``path``, ``rule`` and ``verdict`` on every row of ``pages`` based on its ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The
    path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties going to the longer
    host and then to a block rule. ``rule`` is the selected rule's host and path, concatenated. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rules without a host or verdict are ignored, and
    a null path matches every path.

    URLs can be any length, duplicate rows are preserved, and either table can be empty. The other columns of
    ``pages`` go through one shuffle, so drop any large ones that are not needed.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("row"), lower_ascii(host).alias("host"), path.alias("path")
    )
    with Workspace() as workspace:
        urls = workspace.keep(
            workspace.table(parsed.withColumn("url_no", monotonically_increasing_id()))
        )
        best_matches = workspace.keep(
            workspace.table(
                _match_longest_rules(
                    urls, workspace.table(_deduplicate_rules(rules)), workspace
                )
            )
        )
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("rule"))
        .withField("verdict", coalesce("verdict", lit(default)))
    )
    return (
        urls.join(best_matches, "url_no", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    verdict = max_by("verdict", struct(col("verdict") == BLOCK, "verdict"))
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    return valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        verdict.alias("verdict")
    )


def _match_longest_rules(
    urls: DataFrame, rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``url_no`` with the longest matching ``rule`` and its ``verdict``, omitting unmatched URLs."""
    # The leading dot prevents "example.org" from matching "badexample.org".
    host_key = reverse(concat(lit("."), "host"))
    domain_prefixes = rules.select(
        host_key.alias("prefix"), col("host").alias("value")
    ).distinct()
    host_matches = _match_prefixes(
        urls.select(host_key.alias("key"), "url_no", "path"), domain_prefixes, workspace
    )
    url_domains = workspace.table(
        host_matches.select("url_no", "path", explode("stack").alias("host"))
    )

    # A URL's host never contains "#", so keys from different domains never interleave.
    path_key = concat("host", lit("#"), "path")
    rule_name = concat("host", "path")
    ranked_rule = struct(
        length(rule_name).alias("length"),
        length("host").alias("depth"),
        rule_name.alias("rule"),
        "verdict",
    )
    path_prefixes = rules.select(path_key.alias("prefix"), ranked_rule.alias("value"))
    path_matches = _match_prefixes(
        url_domains.select(path_key.alias("key"), "url_no"), path_prefixes, workspace
    ).filter(size("stack") > 0)
    best_matches = path_matches.groupBy("url_no").agg(
        F.max(element_at("stack", -1)).alias("best")
    )
    return best_matches.select("url_no", "best.rule", "best.verdict")


def _match_prefixes(
    url_keys: DataFrame, prefixes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add a ``stack`` column with the ``value`` of every ``prefix`` matching the row's ``key``, shortest first."""
    start = col("prefix").cast("binary")
    end = concat(start, lit(_END_OF_PREFIX))
    push_event = struct(
        start.alias("key"), lit(1).alias("step"), col("value").alias("pushed")
    )
    pop_event = struct(
        end.alias("key"), lit(-1).alias("step"), lit(None).alias("pushed")
    )
    bounds = workspace.table(prefixes.select(inline(array(push_event, pop_event))))
    bounds = workspace.table(
        Ordering(bounds, [], ["key"])
        .scan(bounds, height=running_sum(col("step")))
        .drop("step")
    )
    max_height = bounds.agg(F.max("height")).first()[0] or 1

    def get_pushed_value(height: int) -> Column:
        return when(col("height") == height, col("pushed"))

    # Each stack level holds the last value pushed at that height. Only levels up to the current height are active.
    levels = {
        f"level_{height}": last_non_null(get_pushed_value(height))
        for height in range(1, max_height + 1)
    }
    events = url_keys.withColumn("key", col("key").cast("binary")).unionByName(
        bounds, allowMissingColumns=True
    )
    # Boundary rows have a null url_no, so they sort before URLs whose key equals the prefix.
    scanned = Ordering(events, [], ["key", "url_no"]).scan(
        events, active=last_non_null(col("height")), **levels
    )
    stack = F.slice(array(*levels), 1, zeroifnull("active").cast("int"))
    return scanned.filter(isnotnull("url_no")).select(
        *url_keys.columns, stack.alias("stack")
    )
