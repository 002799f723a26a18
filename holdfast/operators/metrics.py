"""Binary classification metrics, with churn as the positive class.

Each prediction has a label of 0 or 1 and a ``probability``. Metrics are grouped by the ``by`` columns, such as model
or model and month, and are exact for groups of any size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from holdfast.functions.features import is_labelled
from holdfast.functions.risk import RISK_TIERS, predicts_churn, risk_tier
from holdfast.functions.sql_text import as_columns, is_finite, literal, ratio_or_zero
from holdfast.operators.ordering import with_running_totals, with_rank
from holdfast.operators.reshape import (
    inline_rows,
    add_missing_rows,
    unpivot_columns,
    with_expressions,
)
from holdfast.schema import CLASS_NAMES, LABEL


def _class_rates(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


# Confusion matrix cells as (actual, predicted), and the metrics derived from them.
CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
SUPPORTS = {
    "n_cases": "(tp + fp + fn + tn)",
    "n_stayed": "(fp + tn)",
    "n_churned": "(tp + fn)",
}
RATES = {
    "accuracy": ratio_or_zero("tp + tn", SUPPORTS["n_cases"]),
    **_class_rates("tp", "fp", "fn"),
}
METRICS = (*RATES, "roc_auc")


def has_probability() -> Column:
    return col("probability").between(0, 1)


def filter_evaluable(scores: DataFrame) -> DataFrame:
    """Filter a score log to labelled rows with a probability between 0 and 1."""
    return scores.filter(is_labelled() & has_probability())


def confusion_aggregates(predicted: Column | None = None) -> list[Column]:
    """Return the four confusion matrix aggregates. By default, churn is predicted above the decision threshold."""
    predicted_churn = (
        predicts_churn(col("probability")) if predicted is None else predicted
    )
    return [
        count_if(
            (col(LABEL) == label)
            & (predicted_churn if prediction else ~predicted_churn)
        ).alias(name)
        for name, (label, prediction) in CELLS.items()
    ]


def class_sizes() -> list[Column]:
    return as_columns(
        {"stayed": f"count_if({LABEL} = 0)", "churned": f"count_if({LABEL} = 1)"}
    )


def report_entries() -> list[dict[str, str]]:
    """Build SQL over confusion counts for per-class precision, recall, F1 and support, plus accuracy and averages."""
    stayed = _class_rates("tn", "fn", "fp")
    churned = _class_rates("tp", "fp", "fn")
    n, n_stayed, n_churned = SUPPORTS.values()
    macro_avg = {name: f"({stayed[name]} + {churned[name]}) / 2" for name in stayed}
    weighted_avg = {
        name: ratio_or_zero(
            f"{stayed[name]} * {n_stayed} + {churned[name]} * {n_churned}", n
        )
        for name in stayed
    }
    entries = {
        CLASS_NAMES[0]: {**stayed, "support": n_stayed},
        CLASS_NAMES[1]: {**churned, "support": n_churned},
        "accuracy": {
            "precision": "double(NULL)",
            "recall": "double(NULL)",
            "f1": RATES["accuracy"],
            "support": n,
        },
        "macro avg": {**macro_avg, "support": n},
        "weighted avg": {**weighted_avg, "support": n},
    }
    return [{"entry": literal(entry), **metrics} for entry, metrics in entries.items()]


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return predictions.groupBy(*by).agg(*confusion_aggregates())


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the four confusion count columns into rows of ``actual``, ``predicted`` and ``n_cases``."""
    cells = [
        {
            "actual": literal(CLASS_NAMES[label]),
            "predicted": literal(CLASS_NAMES[prediction]),
            "n_cases": name,
        }
        for name, (label, prediction) in CELLS.items()
    ]
    return counts.select(*by, inline_rows(cells))


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert confusion counts into the five-row classification report defined by ``report_entries``."""
    return counts.select(*by, inline_rows(report_entries()))


def area_under_roc(concordant_in_bin: str = "double(churned) * stayed / 2") -> Column:
    """Return a ROC-AUC aggregate over ascending score bins with ``churned``, ``stayed`` and ``running_stayed``.

    Each positive forms a concordant pair with every negative in a lower bin. ``concordant_in_bin`` counts the
    concordant pairs within a bin; the default assumes one score per bin and counts each tied pair as half.
    """
    concordant_pairs = (
        f"sum(double(churned) * (running_stayed - stayed) + {concordant_in_bin})"
    )
    return expr(
        f"try_divide({concordant_pairs}, double(sum(churned)) * sum(stayed)) AS roc_auc"
    )


def binary_metrics(
    predictions: DataFrame, by: Sequence[str] = (), predicted: Column | None = None
) -> DataFrame:
    """Compute class sizes, confusion counts, accuracy, precision, recall, F1 and exact ROC-AUC in one scan."""
    counts_by_score = predictions.groupBy(*by, "probability").agg(
        *confusion_aggregates(predicted)
    )
    score_bins = with_expressions(
        counts_by_score,
        {"stayed": SUPPORTS["n_stayed"], "churned": SUPPORTS["n_churned"]},
    )
    totals = (
        with_running_totals(score_bins, by, ["probability"], ["stayed"])
        .groupBy(*by)
        .agg(
            *as_columns({name: f"coalesce(sum({name}), 0)" for name in CELLS}),
            area_under_roc(),
        )
    )
    return with_expressions(totals, {**SUPPORTS, **RATES})


def metrics_by_model(
    predictions: DataFrame, model_names: Sequence[str], predicted: Column | None = None
) -> DataFrame:
    """Compute ``binary_metrics`` for each of ``model_names``, including models with no predictions."""
    metrics = binary_metrics(predictions, ["model_name"], predicted)
    return add_missing_rows(metrics, "model_name", model_names).fillna(
        0, [*CELLS, *SUPPORTS, *RATES]
    )


def union_cases(
    scores_by_key: Mapping[object, DataFrame], key_column: str
) -> DataFrame:
    """Union the labels and probabilities of several DataFrames, tagging each with its key in ``key_column``."""
    tagged_dfs = [
        df.select(lit(key).alias(key_column), LABEL, "probability")
        for key, df in scores_by_key.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def with_auc_rank(summary: DataFrame) -> DataFrame:
    """Add ``auc_rank`` to a summary with exactly one row per ``model_name``, breaking ties by name."""
    return summary.withColumn(
        "auc_rank", row_number().over(Window.orderBy(desc("roc_auc"), "model_name"))
    )


def top_feature_importances(
    importances: DataFrame, top_n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` most important features with their ``importance_rank``, breaking ties by name."""
    ranked = with_rank(
        importances,
        "rank",
        "importance",
        ["feature"],
        by,
        wanted=lambda offset, *_: offset < top_n,
    )
    return ranked.selectExpr(
        *by, "int(rank) AS importance_rank", "feature", "importance"
    )


def compute_feature_aucs(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute class sizes, class means and univariate ROC-AUC for each feature, using its value as the score."""
    counts_by_value = (
        unpivot_columns(labelled, features, "double", keep=[LABEL])
        .filter(is_finite("value"))
        .groupBy(col("column_name").alias("feature"), "value")
        .agg(*class_sizes())
    )
    classes = ("stayed", "churned")
    sizes = {f"n_{name}": f"sum({name})" for name in classes}
    means = {
        f"mean_{name}": f"try_divide(sum({name} * value), sum({name}))"
        for name in classes
    }
    metrics = (
        with_running_totals(counts_by_value, ["feature"], ["value"], ["stayed"])
        .groupBy("feature")
        .agg(*as_columns({**sizes, **means}), area_under_roc())
    )
    return add_missing_rows(metrics, "feature", features).fillna(0, list(sizes))


def summarize_risk_tiers(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the size, mean probability and observed churn rate of each risk tier, including empty tiers."""

    def build_tier_aggregates(tier: str) -> dict[str, str]:
        in_tier = f"risk_tier = {literal(tier)}"
        n_labelled = f"count_if({in_tier} AND {LABEL} IN (0, 1))"
        n_churned = f"count_if({in_tier} AND {LABEL} = 1)"
        return {
            "risk_tier": literal(tier),
            "n_scores": f"count_if({in_tier})",
            "share": f"count_if({in_tier}) / count(*)",
            "mean_probability": f"avg(if({in_tier}, probability, NULL))",
            "n_labelled": n_labelled,
            "n_churned": n_churned,
            "churn_rate": f"try_divide({n_churned}, {n_labelled})",
        }

    tiered = scores.filter(has_probability()).withColumn(
        "risk_tier", risk_tier(col("probability"))
    )
    return tiered.groupBy(*by).agg(inline_rows(map(build_tier_aggregates, RISK_TIERS)))


def with_previous_month_auc(
    monthly_metrics: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Add the prior calendar month's ROC-AUC as ``previous_auc`` and flag drops over ``tolerance`` as ``regressed``."""
    window = Window.partitionBy(*by).orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    has_regressed = col("previous_auc") - col("roc_auc") > tolerance
    with_previous = monthly_metrics.withColumn(
        "previous_auc", when(is_consecutive, lag("roc_auc").over(window))
    )
    return with_previous.withColumn("regressed", coalesce(has_regressed, lit(False)))
