"""Exact stratified splits and folds, and class weights.

Ranking each class with a window would sort it in a single task, so only the per-class cutoffs are computed.
Rows are then assigned by a comparison that needs no shuffle, and the cutoffs can be saved to reproduce a split.

Input rows must have a label of 0 or 1 and a unique integer key.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, when, xxhash64

from holdfast.errors import HoldfastError
from holdfast.functions.numeric import sum_columns, any_of, flag
from holdfast.functions.sql_text import literal
from holdfast.operators.order_statistics import OrderStatistics, values_at_ranks
from holdfast.operators.reshape import inline_rows
from holdfast.runtime import cached
from holdfast.schema import CLASS_NAMES, LABEL, SEED

TEST_FRACTION = 0.2
NUM_FOLDS = 3


def draw(key: str, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the key. The hash is one-to-one on integer keys, so there are no ties."""
    return xxhash64(lit(seed), col(key).cast("bigint"))


def _class_order_statistics(
    df: DataFrame, sort_key: Column, ranks_fn: Callable[[int], Sequence[int]]
) -> dict[int, OrderStatistics]:
    """Return each class's size and the exact values of the integer ``sort_key`` at the requested ranks.

    ``ranks_fn`` maps a class size to 1-based ranks; a rank of 0 is ignored.
    """
    class_columns = [
        when(col(LABEL) == label, sort_key).alias(name)
        for label, name in CLASS_NAMES.items()
    ]
    with cached(df.select(*class_columns)) as values_df:
        stats = values_at_ranks(values_df, ranks_fn)
    return {label: stats[name] for label, name in CLASS_NAMES.items()}


def _class_cutoffs(class_stats: Mapping[int, OrderStatistics]) -> list[tuple[int, int]]:
    return [
        (label, value) for label, stats in class_stats.items() for value in stats.values
    ]


def _is_within_cutoff(sort_key: Column, cutoffs: Sequence[tuple[int, int]]) -> Column:
    return any_of(
        (col(LABEL) == label) & (sort_key <= cutoff) for label, cutoff in cutoffs
    )


def stratified_sample(
    df: DataFrame, key: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each class (rounded down, at least one row), independently of splits and folds."""
    sort_key = xxhash64(draw(key, seed))
    return df.filter(
        _is_within_cutoff(
            sort_key,
            _class_cutoffs(
                _class_order_statistics(
                    df, sort_key, lambda n: [max(1, math.floor(n * fraction))]
                )
            ),
        )
    )


@dataclass(frozen=True)
class Holdout:
    """A stratified train/test split. A row is in the test set if its key hash is at most its class's cutoff."""

    key: str
    seed: int
    cutoffs: Sequence[tuple[int, int]]
    train_sizes: Sequence[tuple[int, int]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> "Holdout":
        """Hold out ``test_share`` of each class, rounded to the nearest row."""
        if not 0 <= test_share <= 1:
            raise HoldfastError(f"test_share must be from 0 to 1, got {test_share}")

        def n_test(size: int) -> int:
            return math.floor(size * test_share + 0.5)

        class_stats = _class_order_statistics(
            df, draw(key, seed), lambda size: [n_test(size)]
        )
        return cls(
            key,
            seed,
            _class_cutoffs(class_stats),
            [(label, size - n_test(size)) for label, (size, _) in class_stats.items()],
        )

    def is_test(self) -> Column:
        return _is_within_cutoff(draw(self.key, self.seed), self.cutoffs)

    def side(self) -> Column:
        return when(self.is_test(), "test").otherwise("train")

    def train(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.is_test())

    def test(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_test())


def with_folds(df: DataFrame, sort_key: Column, folds: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fold`` column that splits each class into contiguous ranges of ``sort_key``, larger folds first."""
    if folds < 2:
        raise HoldfastError(f"folds must be at least 2, got {folds}")
    boundaries = range(1, folds)
    cutoffs = _class_cutoffs(
        _class_order_statistics(
            df,
            sort_key,
            lambda n: [n // folds * i + min(i, n % folds) for i in boundaries],
        )
    )
    return df.withColumn(
        "fold",
        sum_columns(
            flag((col(LABEL) == label) & (sort_key > cutoff))
            for label, cutoff in cutoffs
        ),
    )


def check_split_balance(split_df: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return the size and churn rate per ``split``, and whether the two rates differ by less than ``tolerance``."""
    labels = {
        split: f"if(split = {literal(split)}, {LABEL}, NULL)"
        for split in ("train", "test")
    }
    is_balanced = f"coalesce(abs(avg({labels['train']}) - avg({labels['test']})) < {literal(tolerance)}, false)"
    summary_rows = [
        {
            "split": literal(split),
            "n_rows": f"count({label})",
            "n_churned": f"count_if({label} = 1)",
            "churn_rate": f"avg({label})",
            "row_share": f"try_divide(count({label}), count(*))",
            "balanced": is_balanced,
        }
        for split, label in labels.items()
    ]
    return split_df.select(inline_rows(summary_rows))


def find_mismatched_keys(
    source_df: DataFrame, assigned_df: DataFrame, key: str
) -> DataFrame:
    """Return source keys that are missing or duplicated in ``assigned_df``, and assigned keys not in ``source_df``."""
    keys_df = source_df.select(key, lit(False).alias("is_placed")).union(
        assigned_df.select(key, lit(True))
    )
    counts = keys_df.groupBy(key).agg(
        count_if("is_placed").alias("places"), bool_and("is_placed").alias("foreign")
    )
    return counts.filter((col("places") != 1) | col("foreign")).select(key)


def class_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty class."""
    counts = df.agg(*[count_if(col(LABEL) == label) for label in CLASS_NAMES]).first()
    return {label: n for label, n in zip(CLASS_NAMES, counts, strict=True) if n}


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return inverse-frequency class weights, normalized so that the total weight equals the row count."""
    return {
        label: sum(counts.values()) / (len(counts) * n) for label, n in counts.items()
    }


def boosting_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that give non-churners a weight of 1 and both classes the same total weight."""
    return {label: counts.get(0, 0) / n for label, n in counts.items()}


def class_weight_column(weights: Mapping[int, float]) -> Column:
    return when(col(LABEL) == 1, weights.get(1, 0.0)).otherwise(weights.get(0, 0.0))
