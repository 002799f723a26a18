"""Exact order statistics, computed without sorting or shuffling the input rows.

Spark's ``percentile`` collects all distinct values of a column in one task. This module refines histograms instead:
each pass scans the columns, splits every unresolved range into about ``CELLS`` buckets, and keeps those that contain
a requested rank. Only bucket aggregates are shuffled, and a trillion uniformly distributed values need four passes.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.functions.sql_text import literal, quoted
from holdfast.operators.reshape import (
    cast_columns,
    non_finite_as_null,
    aggregate_columns,
)

CELLS = 1024

Number = int | float


class OrderStatistics(NamedTuple):
    """A column's non-null count and its values at the requested ranks, in request order."""

    size: int
    values: list[Number]


class _ValueRange(NamedTuple):
    """A column's inclusive range ``[low, high]``, with ``size`` values in it and ``before`` values below it."""

    column: str
    size: int
    low: Number
    high: Number
    before: int = 0

    def holds(self, rank: int) -> bool:
        return self.before < rank <= self.before + self.size

    def value_at(self, rank: int) -> Number | None:
        """Return the value at a rank within this range, or ``None`` if the bounds don't determine it."""
        if self.low == self.high or rank == self.before + 1:
            return self.low
        return self.high if rank == self.before + self.size else None

    def cell_branch(self, number: int) -> str:
        """Build the ``CASE`` branch that maps this range's values to bucket IDs starting at ``number * (CELLS + 1)``.

        Distances are measured from the midpoint to avoid overflow.
        """
        value = quoted(self.column)
        midpoint = (
            (self.low + self.high + 1) // 2
            if isinstance(self.low, int)
            else self.low / 2 + self.high / 2
        )
        half_width = float(max(self.high - midpoint, midpoint - self.low))
        offset = f"floor(({value} - {literal(midpoint)}) / {literal(half_width)} * {CELLS // 2})"
        in_range = f"{value} >= {literal(self.low)} AND {value} <= {literal(self.high)}"
        return f"WHEN {in_range} THEN {number * (CELLS + 1) + CELLS // 2} + {offset}"


def _split_ranges(
    df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each range into its non-empty buckets, in ascending order, using one scan."""
    branches = defaultdict(list)
    for index, span in enumerate(ranges):
        branches[span.column].append(span.cell_branch(index))
    stack_args = [
        f"CASE {' '.join(when_clauses)} END, {quoted(column)}"
        for column, when_clauses in branches.items()
    ]
    histogram = (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (cell, value)"
        )
        .filter("cell IS NOT NULL")
        .groupBy("cell")
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    subranges = {span: [] for span in ranges}
    for bucket_id, size, low, high in sorted(histogram.collect()):
        span = ranges[bucket_id // (CELLS + 1)]
        rank_offset = (
            subranges[span][-1].before + subranges[span][-1].size
            if subranges[span]
            else span.before
        )
        subranges[span].append(_ValueRange(span.column, size, low, high, rank_offset))
    return subranges


def values_at_ranks(
    df: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> dict[str, OrderStatistics]:
    """Return each column's values at the requested ranks.

    Columns must be all integers or all doubles, with finite or null values. ``get_ranks`` maps a column's non-null
    count to 1-based ranks. Out-of-range ranks are skipped.
    """
    extents = aggregate_columns(
        df, df.columns, {"size": "count({0})", "low": "min({0})", "high": "max({0})"}
    )
    column_ranges = [_ValueRange(*row) for row in extents.collect()]
    searches = [
        (rank, span)
        for span in column_ranges
        for rank in get_ranks(span.size)
        if span.holds(rank)
    ]
    while unresolved := sorted(
        {span for rank, span in searches if span.value_at(rank) is None}
    ):
        subranges = _split_ranges(df, unresolved)
        searches = [
            (rank, sub)
            for rank, span in searches
            for sub in subranges.get(span, [span])
            if sub.holds(rank)
        ]
    results = {span.column: OrderStatistics(span.size, []) for span in column_ranges}
    for rank, span in searches:
        results[span.column].values.append(span.value_at(rank))
    return results


def _finite_values_at_ranks(
    df: DataFrame, columns: Sequence[str], get_ranks: Callable[[int], Sequence[int]]
) -> dict[str, OrderStatistics]:
    return values_at_ranks(
        cast_columns(non_finite_as_null(df), columns, "double"), get_ranks
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of each column's finite values, or an empty list if it has none."""

    def get_ranks(size: int) -> list[int]:
        return [
            round_fn((size - 1) * q) + 1
            for q in quantiles
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(size: int, values: list[float]) -> list[float]:
        weights = [(size - 1) * q % 1 for q in quantiles] if size else []
        intervals = zip(values[::2], values[1::2], weights, strict=True)
        return [
            low if low == high else low * (1 - weight) + high * weight
            for low, high, weight in intervals
        ]

    return {
        name: interpolate(*stats)
        for name, stats in _finite_values_at_ranks(df, columns, get_ranks).items()
    }


def quantile_boundaries(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return the ``bins - 1`` equal-frequency bin boundaries of each column.

    Boundary ``i`` is the smallest value with at least ``i / bins`` of the finite values at or below it.
    """
    results = _finite_values_at_ranks(
        df, columns, lambda size: [-(-size * i // bins) for i in range(1, bins)]
    )
    return {name: stats.values for name, stats in results.items()}


def first_n_distinct_by_key(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return one row for each of the ``count`` smallest values of a non-null ``key``, in key order.

    Deduplicating first would shuffle every key. Instead, the smallest keys are taken directly from a scan, which is
    repeated past the last key found only if duplicates left too few distinct keys.
    """
    keys, remaining = [], df
    while len(keys) < count and (
        batch := remaining.select(key).orderBy(key).take(4 * count)
    ):
        keys += sorted({row[key] for row in batch})
        remaining = df.filter(col(key) > keys[-1])
    return (
        df.filter(col(key).isin(keys[:count]))
        .dropDuplicates([key])
        .orderBy(key)
        .limit(count)
    )
