"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

1. Deduplicate identical lines, so boilerplate takes one row regardless of how often it occurs.
2. Compute a MinHash signature of each distinct line's character shingles and split it into LSH bands.
   Lines that match on a full band share a bucket and become candidates.
3. Link candidates whose exact Jaccard similarity meets the threshold. Each line (a follower) is first
   compared only with its bucket's representative (the leader), which connects a cluster of near duplicates
   in linear time. Only unmatched followers, those left outside their leader's component, are compared with
   the rest of the bucket, block by block. Their shingle differences from the leader prune most of these
   pairs before any text is reread. The components are the same as if all candidates had been compared.
4. Find the connected components with union-find, and keep the earliest line of each in corpus order.

Lines and shingles are identified by 64-bit hashes. With 10^12 distinct lines, one in 10^7 has a hash collision.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    ltrim,
    make_valid_utf8,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gradeloom.llm.components import find_connected_components, with_roots
from gradeloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    join_decisions,
    unpack_with_text,
)
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    apply_per_group,
    repartition_for_parallelism,
)
from gradeloom.session import overridden
from gradeloom.sources.scratch import Workspace

# Number of shingles hashed per exploded row, to amortise the cost of updating the signature.
_SHINGLES_PER_ROW = 32

# A tile pairs a block of a leader's unmatched followers with a block of all its followers.
_TILE_JOIN_KEYS = ["leader", "stray_block", "line_block"]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for detecting near-duplicate lines.

    Lines with similarity s become candidates with a probability of about ``1 - (1 - s**band_rows)**bands``:
    by default 0.995 at the threshold and 0.99998 at 0.9. ``block_lines`` only affects partitioning.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4
    block_lines: int = 256


@dataclass(frozen=True)
class _Shingler:
    """Extracts shingles of ``n_chars`` characters, using a fixed-width encoding for constant-time random access."""

    n_chars: int
    encoding: str
    char_bytes: int

    def encode(self, line_col: str) -> Column:
        return F.encode(make_valid_utf8(line_col), self.encoding)

    def last_start(self, chars: Column) -> Column:
        """Return the 1-based byte position of the last shingle. A line shorter than ``n_chars`` is one shingle."""
        return (
            greatest(octet_length(chars) - self.char_bytes * self.n_chars, lit(0)) + 1
        )

    def hash_at(self, chars: Column, start: Column) -> Column:
        return xxhash64(substring(chars, start, self.char_bytes * self.n_chars))


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return every row of ``docs``, keeping only the first line of each near-duplicate cluster in ``text``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position in the text. Texts
    that share an id are ordered by their hash. Rows with the same id and text count as one document and get
    the same result. Blank lines are always kept, and lines shorter than a shingle only match exact duplicates.
    Long lines are not truncated for comparison. Null text stays null, and text with all lines removed becomes
    empty. ``n_chars`` is recomputed, other columns pass through unchanged, and empty input returns an empty
    result.
    """
    with Workspace() as workspace:
        lines = workspace.table(_distinct_lines(docs), clustered_by="node")
        duplicates = _find_near_duplicate_lines(lines, similarity, workspace).hint(
            "shuffle_hash"
        )
        # A document's lines are spread across partitions, so map-side aggregation would barely reduce the shuffle.
        first_occurrences = (
            lines.join(duplicates, "node", "left_anti")
            .select("first.*")
            .repartition(*DOCUMENT_KEY)
        )
        retained_lines = workspace.keep(
            workspace.table(
                first_occurrences.groupBy(*DOCUMENT_KEY).agg(
                    collect_list("line_no").alias("kept")
                )
            )
        )
    joined = join_decisions(
        docs, retained_lines.hint("shuffle_hash"), "left"
    ).withColumn("lines", split("row.text", "\n"))
    blank_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(_is_blank(line), line_no))
    )
    output_line_nos = sort_array(concat(blank_line_nos, coalesce("kept", array())))
    return unpack_with_text(
        joined,
        array_join(
            transform(output_line_nos, lambda line_no: get("lines", line_no)), "\n"
        ),
    )


def _find_near_duplicate_lines(
    lines: DataFrame, similarity: LineSimilarity, workspace: Workspace
) -> DataFrame:
    """Return the ``node`` of each distinct line whose connected component contains an earlier line."""
    line_buckets = workspace.table(_compute_lsh_buckets(lines, similarity))
    members = workspace.table(_find_candidate_buckets(line_buckets))
    workspace.release(line_buckets)
    buckets = (
        members.repartition("node")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"))
    )
    candidates = workspace.table(
        lines.join(buckets.hint("shuffle_hash"), "node"), clustered_by="node"
    )

    follower_groups = (
        members.filter(col("node") != col("leader"))
        .repartition("node")
        .groupBy("node", "leader")
    )
    followers = workspace.table(
        follower_groups.agg(collect_list("bucket").alias("led_buckets"))
    )
    hot = find_hot_keys(followers, ["leader"])
    comparisons = workspace.table(
        _compare_with_leaders(followers, hot, candidates, similarity)
    )
    roots = find_connected_components(
        comparisons.filter("linked").select("node", "leader"), workspace
    )
    unresolved = _find_unresolved_followers(followers, hot, roots).join(
        candidates.select("node", "buckets"), "node"
    )
    unresolved = workspace.table(
        unresolved.join(comparisons.drop("linked"), ["node", "leader"])
    )
    workspace.release(comparisons)
    candidate_followers = workspace.table(
        _filter_candidate_followers(unresolved, similarity)
    )
    workspace.release(unresolved)
    roots = find_connected_components(
        roots.union(_links_of_strays(candidate_followers, candidates, similarity)),
        workspace,
    )

    components = with_roots(candidates.select("node", "first"), roots)
    earliest = components.groupBy("root").agg(min_by("node", "first").alias("node"))
    return candidates.join(earliest, "node", "left_anti").select("node")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(string.whitespace)) == ""


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line``, its 64-bit hash (``node``), ``first`` position and ``copies`` count."""
    return (
        docs.select(*document_key(), split("text", "\n").alias("lines"))
        .select(*DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line"))
        .filter(~_is_blank(col("line")))
        .groupBy(xxhash64("line").alias("node"))
        .agg(
            first("line").alias("line"),
            F.min(struct(*DOCUMENT_KEY, "line_no")).alias("first"),
            F.count("*").alias("copies"),
        )
    )


def _minhash_multipliers(similarity: LineSimilarity) -> list[list[int]]:
    """Return an odd multiplier for each band and row, used to permute the shingle hashes modulo 2^32.

    The hashes are already well mixed, and every input bit affects the product's high bits. Each multiplier therefore
    orders the shingles independently, which avoids correlated band misses on lines with few shingles.
    """
    rng = random.Random(0)
    rows = range(similarity.band_rows)
    return [
        [rng.randrange(1 - 2**31, 2**31, 2) for _ in rows]
        for _ in range(similarity.bands)
    ]


def _compute_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's ``buckets``, one per band. Shingling and aggregation use codegen and need no shuffle."""
    # UTF-16 is cheaper. Surrogate pairs count as two characters, but that only slightly affects candidate selection.
    shingler = _Shingler(similarity.shingle_chars, "UTF-16BE", 2)
    chars = col("chars")
    offsets = range(0, _SHINGLES_PER_ROW * shingler.char_bytes, shingler.char_bytes)

    def hash_shingle(offset: int) -> Column:
        # 32-bit hashes are cheaper to permute. They only select candidates; verification uses all 64 bits.
        return shiftright(
            shingler.hash_at(chars, least(col("start") + offset, "last_start")), 32
        ).cast("int")

    hashes = {f"hash_{offset}": hash_shingle(offset) for offset in offsets}

    def min_hash(multiplier: int) -> Column:
        return expr(
            f"min(least({', '.join(f'{name} * {multiplier}' for name in hashes)}))"
        )

    buckets = (
        xxhash64(*map(min_hash, band)) for band in _minhash_multipliers(similarity)
    )
    shingles = (
        lines.select("node", "copies", shingler.encode("line").alias("chars"))
        .withColumn("last_start", shingler.last_start(chars))
        .withColumn("start", explode(sequence(lit(1), "last_start", lit(offsets.stop))))
        .withColumns(hashes)
    )
    # Disable ANSI mode so the products wrap on overflow. Expressions keep the mode they were built under.
    with overridden(lines.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return shingles.groupBy("node", "copies").agg(array(*buckets).alias("buckets"))


def _find_candidate_buckets(line_buckets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for buckets that contain more than one line.

    The leader is the most frequent line, since it is most likely the original and so the most similar to the rest.
    """
    leader = max_by("node", struct("copies", "node"))
    bucket_window = Window.partitionBy("bucket")

    def assign_leaders_by_window(members: DataFrame) -> DataFrame:
        shared_buckets = members.withColumn(
            "n_lines", F.count("*").over(bucket_window)
        ).filter(col("n_lines") > 1)
        return shared_buckets.select(
            "bucket", "node", leader.over(bucket_window).alias("leader")
        )

    def assign_leaders_by_broadcast(members: DataFrame) -> DataFrame:
        # Safe to broadcast: the number of hot buckets is bounded by the table's slice count, not its row count.
        leaders = members.groupBy("bucket").agg(leader.alias("leader"))
        return members.join(broadcast(leaders), "bucket").drop("copies")

    entries = line_buckets.select(
        "node", "copies", explode_outer("buckets").alias("bucket")
    )
    return apply_per_group(
        entries,
        ["bucket"],
        ordinary=assign_leaders_by_window,
        hot=assign_leaders_by_broadcast,
    )


def _shingle_hashes(line_col: str, similarity: LineSimilarity) -> Column:
    """Return the distinct 64-bit hashes of a line's shingles."""
    shingler = _Shingler(similarity.shingle_chars, "UTF-32", 4)

    def hash_shingles(chars: Column) -> Column:
        starts = sequence(lit(1), shingler.last_start(chars), lit(shingler.char_bytes))
        return transform(starts, lambda start: shingler.hash_at(chars, start))

    # Bind the encoded line to a lambda argument so it is evaluated once. A column would be copied for every shingle.
    return array_distinct(transform(array(shingler.encode(line_col)), hash_shingles)[0])


def _min_overlap(
    left_size: Column, right_size: Column, similarity: LineSimilarity
) -> Column:
    """Return the minimum intersection size for two shingle sets of these sizes to meet the Jaccard threshold."""
    return (left_size + right_size) * (
        similarity.threshold / (1 + similarity.threshold)
    ) - 1e-9


def _n_blocks(count: str, similarity: LineSimilarity) -> Column:
    return ceil(col(count) / similarity.block_lines)


def _assign_block(count: str, similarity: LineSimilarity) -> Column:
    return pmod(xxhash64("node"), _n_blocks(count, similarity))


def _explode_blocks(count: str, similarity: LineSimilarity) -> Column:
    return explode(sequence(lit(0).cast("long"), _n_blocks(count, similarity) - 1))


def _compare_with_leaders(
    followers: DataFrame,
    hot: HotKeys,
    candidates: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Flag whether each line is ``linked`` to each of its distinct leaders, shingling each leader once per block.

    ``n_added`` of the line's ``n_shingles`` are missing from the leader. To bound storage, ``added`` lists them only
    if they make up at most a third of the line's shingles. Without the list, fewer pairs can be pruned later.
    """
    texts = candidates.select("node", "line")
    join_keys = ["leader", "block"]
    counts = followers.groupBy("leader").agg(F.count("*").alias("n_lines"))
    leaders = counts.join(texts.toDF("leader", "line"), "leader")
    # Sort for the merge join before computing shingles, which are eight times the size of the text.
    leaders = repartition_for_parallelism(
        leaders.withColumn("block", _explode_blocks("n_lines", similarity)), join_keys
    ).sortWithinPartitions(*join_keys)
    leaders = leaders.select(
        *join_keys, _shingle_hashes("line", similarity).alias("leading")
    )
    lines = join_lookup(
        followers.select("node", "leader"),
        counts,
        ["leader"],
        "inner",
        hot,
        match_nulls=False,
    )
    lines = repartition_for_parallelism(
        lines.join(texts, "node").withColumn(
            "block", _assign_block("n_lines", similarity)
        ),
        join_keys,
    )
    pairs = (
        lines.hint("merge")
        .join(leaders, join_keys)
        .withColumn("shingles", _shingle_hashes("line", similarity))
    )
    n_shingles = size("shingles")
    n_added = size("added")
    return pairs.withColumn("added", array_except("shingles", "leading")).select(
        "node",
        "leader",
        (
            n_shingles - n_added
            >= _min_overlap(n_shingles, size("leading"), similarity)
        ).alias("linked"),
        n_shingles.alias("n_shingles"),
        n_added.alias("n_added"),
        when(n_added <= n_shingles / 3, col("added")).otherwise(array()).alias("added"),
    )


def _find_unresolved_followers(
    followers: DataFrame, hot: HotKeys, roots: DataFrame
) -> DataFrame:
    """Return each leader's followers if they span multiple components. ``stray`` flags those outside the leader's."""
    components = join_lookup(
        with_roots(followers, roots),
        roots.toDF("leader", "main"),
        ["leader"],
        hot=hot,
        match_nulls=False,
    )
    components = components.withColumn(
        "stray", col("root") != coalesce("main", "leader")
    )
    counts = F.count("*").alias("n_lines"), count_if("stray").alias("n_strays")
    has_multiple_roots = F.min("root") < F.max("root")
    unresolved_leaders = (
        components.groupBy("leader")
        .agg(*counts, has_multiple_roots.alias("mixed"))
        .filter("mixed")
    )
    return join_lookup(
        components, unresolved_leaders, ["leader"], "inner", hot, match_nulls=False
    ).drop("main", "mixed")


def _assign_tiles(
    unresolved: DataFrame, similarity: LineSimilarity, *extra_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Tile unmatched followers (``one``) and all followers (``other``) so each same-leader pair shares exactly one tile.

    ``extra_cols`` are evaluated after the shuffle, once per line and block it is paired with.
    """
    columns = [
        *_TILE_JOIN_KEYS,
        "node",
        "root",
        "stray",
        "buckets",
        "led_buckets",
        "n_shingles",
        "n_added",
        "added",
    ]

    def build_join_side(
        alias: str, lines: DataFrame, unmatched_block: Column, line_block: Column
    ) -> DataFrame:
        partitioned = repartition_for_parallelism(
            lines.withColumns(
                {"stray_block": unmatched_block, "line_block": line_block}
            ),
            _TILE_JOIN_KEYS,
        )
        return partitioned.select(*columns, *extra_cols).alias(alias).hint("merge")

    unmatched = unresolved.filter("stray")
    unmatched = build_join_side(
        "one",
        unmatched,
        _assign_block("n_strays", similarity),
        _explode_blocks("n_lines", similarity),
    )
    followers = build_join_side(
        "other",
        unresolved,
        _explode_blocks("n_strays", similarity),
        _assign_block("n_lines", similarity),
    )
    return unmatched, followers


def _is_candidate_pair(similarity: LineSimilarity) -> Column:
    """Check whether two lines from :func:`_assign_tiles` could link two components, without reading their text."""

    def for_both_sides(template: str) -> list[Column]:
        return [expr(template.format(alias)) for alias in ("one", "other")]

    different_components = col("one.root") != col("other.root")
    # Compare each pair only once: in canonical order, and under the leader of its lowest shared bucket.
    is_canonical_order = ~col("other.stray") | (col("one.node") < col("other.node"))
    in_lowest_bucket = array_contains(
        "one.led_buckets", array_min(array_intersect("one.buckets", "other.buckets"))
    )
    # Two lines share no more of the leader's shingles than either has. The rest must be in both ``added`` sets.
    min_added = _min_overlap(*for_both_sides("{0}.n_shingles"), similarity) - least(
        *for_both_sides("{0}.n_shingles - {0}.n_added")
    )
    meets_size_bound = least(*for_both_sides("{0}.n_added")) >= min_added
    n_unlisted = sum(for_both_sides("{0}.n_added - size({0}.added)"))
    meets_overlap_bound = (n_unlisted >= min_added) | (
        size(array_intersect(*for_both_sides("{0}.added"))) + n_unlisted >= min_added
    )
    return (
        different_components
        & is_canonical_order
        & meets_size_bound
        & in_lowest_bucket
        & meets_overlap_bound
    )


def _filter_candidate_followers(
    unresolved: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the rows of ``unresolved`` that belong to a candidate pair. Only their shingles need recomputing."""
    left, right = _assign_tiles(unresolved, similarity)
    conditions = [
        *(col(f"one.{name}") == col(f"other.{name}") for name in _TILE_JOIN_KEYS),
        _is_candidate_pair(similarity),
    ]
    # A semi join stops at each line's first match, which avoids enumerating all pairs in a large group.
    endpoints = left.join(right, conditions, "left_semi").union(
        right.join(left, conditions, "left_semi")
    )
    return unresolved.join(
        endpoints.select("node", "leader").distinct(), ["node", "leader"]
    )


def _links_of_strays(
    in_doubt: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return the resulting edges between components.

    Near duplicates share a leader in most bands, so a line's shingles are computed once for all those buckets.
    """
    lines = in_doubt.join(candidates.select("node", "line"), "node")
    left, right = _assign_tiles(
        lines, similarity, _shingle_hashes("line", similarity).alias("shingles")
    )
    overlap = col("one.n_shingles") - size(
        array_except("one.shingles", "other.shingles")
    )
    min_overlap = _min_overlap(
        col("one.n_shingles"), col("other.n_shingles"), similarity
    )
    # Use a single filter so the cheap predicates are evaluated before the expensive overlap check.
    matches = left.join(right, _TILE_JOIN_KEYS).filter(
        _is_candidate_pair(similarity) & (overlap >= min_overlap)
    )
    return matches.select("one.root", "other.root")
