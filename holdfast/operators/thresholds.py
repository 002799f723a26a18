"""Decision threshold analysis: curves, sweeps, costs and campaign budgets."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from holdfast.errors import HoldfastError
from holdfast.functions.risk import predicts_churn
from holdfast.functions.sql_text import ratio_or_zero
from holdfast.operators.metrics import CELLS, RATES, class_sizes
from holdfast.operators.ordering import with_running_totals, with_rank
from holdfast.operators.reshape import with_expressions
from holdfast.schema import LABEL

SWEEP_PERCENTS = tuple(range(5, 100, 5))
BUDGET_STEP_PCT = 10
MISS_COSTS = (1, 2, 5, 10, 20)


def _cumulative_class_counts(
    scored_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute running and total counts of both classes at each distinct probability, in descending order."""
    counts_df = scored_df.groupBy(
        *group_by, (-col("probability")).alias("descending")
    ).agg(*class_sizes())
    return with_running_totals(
        counts_df, group_by, ["descending"], ["churned", "stayed"]
    )


def roc_points(scored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct probability as an inclusive threshold."""
    tp = col("running_churned")
    fp = col("running_stayed")
    return _cumulative_class_counts(scored_df, group_by).select(
        *group_by,
        F.abs("descending").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "total_churned").alias("tpr"),
        try_divide(fp, "total_stayed").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def min_cost_thresholds(
    scored_df: DataFrame,
    group_by: Sequence[str],
    miss_costs: Sequence[int] = MISS_COSTS,
) -> DataFrame:
    """Find the lowest-cost offer threshold when a false positive costs 1 and a false negative costs ``miss_cost``.

    Every distinct probability is tried as an exclusive threshold, so the maximum means no offers, and -1 means an
    offer to everyone. Ties go to the highest threshold. ``saving`` is relative to making no offers, and is never
    negative.
    """

    def build_candidate(descending: str, tp: str, fp: str) -> str:
        fn = f"total_churned - ({tp})"
        return f"struct({fp} + miss_cost * ({fn}) AS cost, {descending} AS descending, {tp} tp, {fp} fp, {fn} fn)"

    offer_above_threshold = build_candidate(
        "descending", "running_churned - churned", "running_stayed - stayed"
    )
    offer_to_all = build_candidate("1D", "total_churned", "total_stayed")
    return (
        _cumulative_class_counts(scored_df, group_by)
        .withColumn("miss_cost", explode(lit(list(miss_costs))))
        .groupBy(*group_by, "miss_cost")
        .agg(
            expr(f"inline(array(min(least({offer_above_threshold}, {offer_to_all}))))")
        )
        .selectExpr(
            *group_by,
            "miss_cost",
            "0 - descending AS threshold",
            "tp",
            "fp",
            "fn",
            "cost",
        )
        .withColumn("saving", col("miss_cost") * col("tp") - col("fp"))
    )


def sweep_thresholds(
    scored_df: DataFrame,
    group_by: Sequence[str],
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at each threshold.

    ``is_best`` marks the lowest threshold with the best F1. Rows are first bucketed by the highest threshold they
    exceed, so each is processed once rather than once per threshold.
    """
    bucket_exprs = [
        when(predicts_churn(col("probability"), pct / 100), pct)
        for pct in sorted(percents, reverse=True)
    ]
    buckets_df = scored_df.groupBy(
        *group_by, coalesce(*bucket_exprs, lit(-1)).alias("exceeded")
    ).agg(*class_sizes())
    is_flagged = col("exceeded") >= col("threshold_pct")
    confusion_counts = [
        F.sum(
            when(
                is_flagged == bool(predicted), col("churned" if actual else "stayed")
            ).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CELLS.items()
    ]
    f1_window = Window.partitionBy(*group_by).orderBy(desc("f1"), "threshold_pct")
    return (
        buckets_df.withColumn("threshold_pct", explode(lit(list(percents))))
        .groupBy(*group_by, "threshold_pct")
        .agg(*confusion_counts)
        .transform(with_expressions, RATES)
        .drop("accuracy")
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def budget_thresholds(
    scored_df: DataFrame,
    group_by: Sequence[str],
    key: str,
    step_pct: int = BUDGET_STEP_PCT,
) -> DataFrame:
    """Compute the threshold, precision, recall and lift for campaign budgets at each multiple of ``step_pct``.

    Customers are contacted in descending order of risk, with ties broken by ``key``.
    """

    def count_budget_steps(n_contacted: Column, total: Column) -> Column:
        return call_function("div", n_contacted * 100, total * step_pct)

    def crosses_budget_boundary(
        start_count: Column, end_count: Column, total: Column
    ) -> Column:
        return count_budget_steps(start_count, total) < count_budget_steps(
            end_count, total
        )

    rank_input_df = scored_df.selectExpr(
        *group_by,
        "-probability AS descending",
        key,
        "1 AS cases",
        f"{LABEL} AS churners",
    )
    boundaries_df = with_running_totals(
        rank_input_df,
        group_by,
        ["descending", key],
        ["cases", "churners"],
        crosses_budget_boundary,
    )
    rank = col("running_cases")
    total = col("total_cases")
    budget_numbers = sequence(
        count_budget_steps(rank - 1, total) + 1, count_budget_steps(rank, total)
    )
    precision = "running_churners / running_cases"
    return boundaries_df.withColumn("budget_no", explode(budget_numbers)).selectExpr(
        *group_by,
        f"int(budget_no * {step_pct}) AS budget_pct",
        "running_cases AS n_contacted",
        "abs(descending) AS threshold",
        "running_churners AS n_reached",
        f"{precision} AS precision",
        f"{ratio_or_zero('running_churners', 'total_churners')} AS recall",
        f"try_divide({precision}, total_churners / total_cases) AS lift",
    )


def select_top_fraction(df: DataFrame, score: str, key: str, share: float) -> DataFrame:
    """Select the top ``share`` of rows (rounded up) by score, ranked as ``priority`` with ties broken by ``key``."""
    if not 0 <= share <= 1:
        raise HoldfastError(f"share must be from 0 to 1, got {share}")
    # Use integer arithmetic because a product such as 0.07 * 100 is slightly above 7 in floating point.
    fraction = Fraction(share).limit_denominator(1_000_000)

    def is_within_quota(start_count: Column, _: Column, total: Column) -> Column:
        return start_count * fraction.denominator < total * fraction.numerator

    return with_rank(df, "priority", score, [key], wanted=is_within_quota)
