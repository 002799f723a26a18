"""Exact running totals, ranks and lags within groups of any size.

A window partitioned by group sorts each group in one task. This module first splits the rows into range partitions of
roughly equal size, then applies a window per group and partition. Only groups that span multiple partitions need
values from other partitions. There are fewer such groups than partitions, so those values are broadcast.

The ``by`` columns must be non-null. The ``order_by`` columns sort ascending and, together with ``by``, must uniquely
identify a row. The input is read twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    isnull,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from holdfast.runtime import checkpointed

# Predicate on ``(start, end, total)``: whether any rank in ``(start, end]`` is needed from a group of ``total`` ranks.
RankFilter = Callable[[Column, Column, Column], Column]

_RANGE_PARTITION_COLUMN = "_slice"


def _range_partition(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` range-partitioned with a partition ID column, and the partition count.

    The count is at most the number of shuffle partitions. Spark samples the range boundaries nondeterministically,
    so the result is checkpointed to keep them stable downstream.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*keys).withColumn(
            _RANGE_PARTITION_COLUMN, spark_partition_id()
        )
    )
    return partitioned, partitioned.rdd.getNumPartitions()


def _compute_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the ``_before``, ``_inside`` and ``_overall`` sums per partition for groups that span partitions."""
    group_window = Window.partitionBy(*by).orderBy(_RANGE_PARTITION_COLUMN)
    prior_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = partitioned.groupBy(*by, _RANGE_PARTITION_COLUMN).agg(
        *[F.sum(col).alias(col) for col in measures]
    )
    return sums.select(
        *by,
        _RANGE_PARTITION_COLUMN,
        struct(
            *[
                coalesce(F.sum(col).over(prior_frame), lit(0)).alias(col)
                for col in measures
            ]
        ).alias("_before"),
        struct(*measures).alias("_inside"),
        struct(*[F.sum(col).over(full_frame).alias(col) for col in measures]).alias(
            "_overall"
        ),
        count("*").over(full_frame).alias("_slices"),
    ).filter("_slices > 1")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    wanted: RankFilter | None = None,
) -> DataFrame:
    """Add ``running_<measure>``, the cumulative sum including the current row, and the group's ``total_<measure>``.

    The first measure is the row's weight: the number of ranks it covers. If ``wanted`` is given, only rows covering a
    matching rank are returned, and partitions without one are pruned before sorting.
    """
    rows, num_partitions = _range_partition(df, [*by, *order_by])
    partition_window = Window.partitionBy(*by, _RANGE_PARTITION_COLUMN).orderBy(
        *order_by
    )
    running_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {col: F.sum(col).over(running_frame) for col in measures}
    totals = {col: F.sum(col).over(full_frame) for col in measures}
    weight = measures[0]
    if num_partitions > 1:
        # Safe to broadcast: at most two rows per partition.
        rows = rows.join(
            broadcast(_compute_partition_offsets(rows, by, measures)),
            [*by, _RANGE_PARTITION_COLUMN],
            "left",
        )
        running_sums = {
            col: coalesce(f"_before.{col}", lit(0)) + running_sums[col]
            for col in measures
        }
        totals = {col: coalesce(f"_overall.{col}", totals[col]) for col in measures}
        if wanted:
            offset, partition_total, group_total = (
                F.col(col)[weight] for col in ("_before", "_inside", "_overall")
            )
            rows = rows.filter(
                group_total.isNull()
                | wanted(offset, offset + partition_total, group_total)
            )
        rows = rows.repartitionById(num_partitions, _RANGE_PARTITION_COLUMN)
    with_totals = rows.select(
        *df.columns,
        *[expr.alias(f"running_{col}") for col, expr in running_sums.items()],
        *[expr.alias(f"total_{col}") for col, expr in totals.items()],
    )
    if not wanted:
        return with_totals
    end_rank = F.col(f"running_{weight}")
    return with_totals.filter(
        wanted(end_rank - F.col(weight), end_rank, F.col(f"total_{weight}"))
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    wanted: RankFilter | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered = with_running_totals(
        df.withColumn("row", lit(1)), by, order_by, ["row"], wanted
    )
    return numbered.select(*df.columns, F.col("running_row").alias("position"))


def with_rank(
    df: DataFrame,
    rank_column: str,
    score_column: str,
    tiebreakers: Sequence[str],
    by: Sequence[str] = (),
    wanted: RankFilter | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_column``, ordered by ``score_column`` descending (nulls last), then by ``tiebreakers``."""
    sortable = df.withColumns(
        {"_unscored": isnull(score_column), "_descending": -F.col(score_column)}
    )
    ranked = with_row_number(
        sortable, by, ["_unscored", "_descending", *tiebreakers], wanted
    )
    return ranked.select(*df.columns, F.col("position").alias(rank_column))


def with_lag(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous_<column>``, the lag of a non-null column. It is null for the first row of each group."""
    rows, num_partitions = _range_partition(df, [*by, *order_by])
    previous = lag(column).over(
        Window.partitionBy(*by, _RANGE_PARTITION_COLUMN).orderBy(*order_by)
    )
    if num_partitions > 1:
        # Each range boundary is a sampled row, so only the last partition can be empty.
        last_rows = (
            rows.groupBy(_RANGE_PARTITION_COLUMN)
            .agg(F.max(struct(*by, *order_by, column)).alias("_end"))
            .select(_RANGE_PARTITION_COLUMN, "_end.*")
        )
        boundary_values = last_rows.select(
            *by,
            (F.col(_RANGE_PARTITION_COLUMN) + 1).alias(_RANGE_PARTITION_COLUMN),
            F.col(column).alias("_handed_on"),
        )
        rows = rows.join(
            broadcast(boundary_values), [*by, _RANGE_PARTITION_COLUMN], "left"
        ).repartitionById(num_partitions, _RANGE_PARTITION_COLUMN)
        previous = coalesce(previous, "_handed_on")
    return rows.select(*df.columns, previous.alias(f"previous_{column}"))
