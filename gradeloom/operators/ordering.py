"""Window functions over groups of any size.

A plain window sorts each group in one task. :class:`Ordering` splits the few oversized groups into
consecutive slices and evaluates the window within each slice. State shared between slices, such as a
running total or the previous slice's last value, takes one row per slice. There are at most
``MAX_SLICES`` slice boundaries regardless of table size, so those rows are broadcast.

The input rows are shuffled once, as with a plain window.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    last,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    find_hot_keys,
    group_hash,
    in_groups,
    target_slice_rows,
)

SLICE = "_slice"
_GROUP, _KEY = "_group", "_sort_key"
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so it can be evaluated across slice boundaries.

    ``within`` computes the value inside a slice. ``summary`` aggregates a slice, given the sort key.
    ``across`` derives a carry-over value from the other slices' summaries, and ``combine`` merges
    that value, which may be null, into the within-slice result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_aggregate(
    value: Column, aggregate: Callable[[Column], Column], combine: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: aggregate(value).over(so_far(window)),
        summary=lambda _: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(preceding_rows(window)),
        combine=combine,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum, treating nulls as zero."""
    return _running_aggregate(
        zeroifnull(value), F.sum, lambda local, carry: local + zeroifnull(carry)
    )


def running_count(condition: Column) -> SlicedWindowFunction:
    """Return the cumulative count of rows that satisfy ``condition``."""
    return running_sum(condition.cast("long"))


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> SlicedWindowFunction:
    """Return the number of rows in the whole group."""
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return SlicedWindowFunction(
        within=lambda window: count("*").over(window.rowsBetween(*full_frame)),
        summary=lambda _: count("*"),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*full_frame)
        ),
        combine=lambda local, total: coalesce(total, local),
    )


def group_count(condition: Column) -> SlicedWindowFunction:
    """Return the number of rows in the whole group that satisfy ``condition``."""
    value = zeroifnull(condition.cast("long"))
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return replace(
        group_size(),
        within=lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        summary=lambda _: F.sum(value),
    )


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the cumulative minimum."""
    return _running_aggregate(value, F.min, least)


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value at or before the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(so_far(window)),
        summary=lambda key: max_by(value, when(value.isNotNull(), key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            preceding_rows(window)
        ),
        combine=coalesce,
    )


def _offset_value(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[..., Column],
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    wrapped = struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda key: boundary_agg(wrapped, key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a group's first row."""
    return _offset_value(value, F.lag, max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for a group's last row."""
    return _offset_value(value, F.lead, min_by)


class Ordering:
    """A skew-aware window that groups rows by the ``by`` columns and sorts each group by ``order``.

    The sort is ascending with nulls first, and must have no ties. Slice boundaries are sampled
    eagerly from ``reference_df``. They do not affect the results, so ``reference_df`` may be a
    cheaper approximation of the rows to be ordered, such as a feed before deduplication.
    Disable ``split`` when the data is known to have no hot keys.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        split: bool = True,
    ) -> None:
        self.by, self.order = list(by), list(order)
        key_cols = [group_hash(self.by).alias(_GROUP), *self.order]
        key_type = reference_df.select(*key_cols).schema.toNullable()
        self._key = struct(*key_cols).cast(key_type)
        boundaries = self._choose_cuts(reference_df) if split else []
        self.is_split = bool(boundaries)
        self._in_split_group = in_groups(
            self.by, (json.loads(boundary)[_GROUP] for boundary in boundaries)
        )
        self._search_steps = _binary_search(boundaries, key_type)

    @property
    def partition(self) -> WindowSpec:
        """The unordered window over one slice, for use on the result of :meth:`sliced`."""
        return Window.partitionBy(*self.by, *([SLICE] if self.is_split else []))

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice."""
        return self.partition.orderBy(*self.order)

    def group(self, *extra_cols: str) -> WindowSpec:
        """Return a window over one group's slices, for use on the result of :meth:`per_slice`."""
        return Window.partitionBy(_GROUP, *self.by, *extra_cols)

    def scan(
        self,
        df: DataFrame,
        keep_slice: bool = False,
        **window_fns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function, evaluated as if each group were a single partition.

        With ``keep_slice``, :attr:`window` can be used on the result without another shuffle.
        """
        result = self.sliced(df).withColumns(
            {name: fn.within(self.window) for name, fn in window_fns.items()}
        )
        carry_fns = {f"_carried_{name}": fn for name, fn in window_fns.items()}
        if self.is_split:
            summaries = (
                fn.summary(struct(*self.order)).alias(name)
                for name, fn in carry_fns.items()
            )
            slice_summaries = self.per_slice(
                self.split_rows(df), *summaries
            ).withColumns(
                {
                    name: fn.across(col(name), self.group().orderBy(SLICE))
                    for name, fn in carry_fns.items()
                }
            )
            result = self.with_slice_facts(result, slice_summaries)
        else:
            result = result.withColumns(dict.fromkeys(carry_fns, lit(None)))
        combined_cols = {
            name: fn.combine(col(name), col(f"_carried_{name}"))
            for name, fn in window_fns.items()
        }
        return result.withColumns(combined_cols).drop(
            *carry_fns, *([] if keep_slice else [SLICE])
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, which is non-decreasing in the group's sort order."""
        df = df.withColumns(
            {SLICE: lit(0), _KEY: when(self._in_split_group, self._key)}
        )
        for step in self._search_steps:
            df = df.withColumn(SLICE, step)
        return df.drop(_KEY)

    def split_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to split groups, with their slice numbers."""
        return self.sliced(df.filter(self._in_split_group))

    def per_slice(self, split_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the result of :meth:`split_rows` to one row per slice."""
        return split_df.groupBy(*self.by, SLICE).agg(
            F.max(group_hash(self.by)).alias(_GROUP), *aggregates
        )

    def with_slice_facts(
        self, sliced_df: DataFrame, slice_summaries: DataFrame
    ) -> DataFrame:
        """Broadcast join the per-slice columns to each row; they are null for unsplit groups."""
        return join_lookup(
            sliced_df, broadcast(slice_summaries.drop(_GROUP)), [*self.by, SLICE]
        )

    def _choose_cuts(self, reference_df: DataFrame) -> list[str]:
        """Return the sort keys at which slices begin, in order, as JSON strings."""
        if self.by:
            hot = find_hot_keys(reference_df, self.by)
            return (
                self._sample_cuts(reference_df.filter(hot.is_hot()), hot.task_rows)
                if hot
                else []
            )
        # The whole table is one group, so it must be split at least once to avoid an unpartitioned window.
        n_rows = reference_df.count()
        slice_size = min(
            target_slice_rows(reference_df.sparkSession, n_rows), math.ceil(n_rows / 2)
        )
        return self._sample_cuts(reference_df, slice_size) if n_rows > 1 else []

    def _sample_cuts(self, reference_df: DataFrame, slice_size: int) -> list[str]:
        """Sample slice boundaries roughly ``slice_size`` rows apart."""
        stride = max(1, slice_size // SAMPLES_PER_SLICE)
        boundaries = (
            reference_df.filter(xxhash64(self._key) % stride == 0)
            .select(self._key.alias(_KEY))
            .distinct()
            .withColumn(
                "position",
                F.row_number().over(
                    Window.partitionBy(f"{_KEY}.{_GROUP}").orderBy(_KEY)
                ),
            )
            .filter(col("position") % (slice_size // stride) == 0)
            .limit(MAX_SLICES)
        )
        sorted_keys = sort_array(collect_list(_KEY))
        return boundaries.agg(
            transform(sorted_keys, lambda key: to_json(key, _JSON_OPTIONS))
        ).first()[0]


def _binary_search(boundaries: Sequence[str], key_type: DataType) -> list[Column]:
    """Build an unrolled binary search for a row's slice number, the count of boundaries at or below its sort key.

    Each step adds one bit. Applied as separate projections, the steps support codegen, unlike a higher-order function.
    """
    steps = []
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        pivot = get(
            from_json(lit(f"[{pivots}]"), ArrayType(key_type), _JSON_OPTIONS),
            col(SLICE),
        )
        steps.append(2 * col(SLICE) + when(col(_KEY) >= pivot, 1).otherwise(0))
    return steps
