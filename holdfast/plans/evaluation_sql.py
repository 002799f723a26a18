"""DuckDB reference queries for the exact jobs in ``evaluation``."""

from holdfast.plans.common_sql import (
    EVALUATION_CASES,
    F1,
    LATEST_RECORDS,
    PRECISION_RECALL,
    TEXT_INPUTS,
    confusion_counts_sql,
    each,
    metrics,
    safe_divide,
    tier,
    union_each,
    to_utc,
)

_CLASS_METRICS = ["precision", "recall", "f1"]
_CLASSES = "(VALUES ('Stayed', 0), ('Churned', 1))"


def _format_decimal(expr: str, decimals: int) -> str:
    return f"round({expr}::DECIMAL(15, 14), {decimals})::VARCHAR"


RISK_TIER_SUMMARY = f"""
WITH scores AS (
    SELECT *, {tier("probability")} = risk_tier AS inside
    FROM past_scores, (VALUES ('low'), ('medium'), ('high')) tiers(risk_tier) WHERE probability BETWEEN 0 AND 1)
SELECT model_name, risk_tier, count(*) FILTER (inside) AS n_scores, n_scores / count(*) AS share,
    avg(probability) FILTER (inside) AS mean_probability, count(*) FILTER (inside AND exited IN (0, 1)) AS n_labelled,
    count(*) FILTER (inside AND exited = 1) AS n_churned, n_churned / nullif(n_labelled, 0) AS churn_rate
FROM scores GROUP BY model_name, risk_tier
"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual, predicted,
    count(*) FILTER (exited = truth AND (probability > 0.5)::INTEGER = guess) AS n_cases
FROM {EVALUATION_CASES}, {_CLASSES} truths(actual, truth), {_CLASSES} guesses(predicted, guess) GROUP BY ALL
"""

MODEL_METRICS = f"""
SELECT model_name, n_cases, accuracy, precision, recall, f1, roc_auc,
    row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name)::INTEGER AS auc_rank
FROM {metrics(EVALUATION_CASES, "model_name")}
"""

CLASSIFICATION_REPORT = f"""
WITH one_against_other AS (
    SELECT model_name, entry, (cases.exited = positive)::INTEGER AS exited,
        (probability > 0.5)::INTEGER = positive AS chosen
    FROM {EVALUATION_CASES} cases, {_CLASSES} classes(entry, positive)),
per_class AS (
    SELECT model_name, entry, {PRECISION_RECALL}, {F1}, tp + fn AS support
    FROM (SELECT model_name, entry, {confusion_counts_sql("chosen")} FROM one_against_other GROUP BY ALL))
SELECT * FROM per_class
UNION ALL SELECT model_name, 'macro avg', {each("avg($)", _CLASS_METRICS)}, sum(support)::BIGINT
    FROM per_class GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', {each("sum($ * support) / sum(support)", _CLASS_METRICS)},
    sum(support)::BIGINT FROM per_class GROUP BY model_name
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, avg(((probability > 0.5) = (exited = 1))::INTEGER), count(*)
    FROM {EVALUATION_CASES} GROUP BY model_name
"""

MODEL_REPORT_TEXT = f"""
SELECT model_name, unnest(range(1, 8))::INTEGER AS line_no, unnest([
    'Model Evaluation Report',
    {each("'$: ' || " + _format_decimal("$", 4), ["Accuracy", "Precision", "Recall", "F1"])},
    'ROC-AUC: ' || coalesce({_format_decimal("roc_auc", 4)}, 'nan'),
    'Classification Report']) AS line_text
FROM ({MODEL_METRICS})
UNION ALL
SELECT model_name, 7 + list_position(['Stayed', 'Churned', 'accuracy', 'macro avg', 'weighted avg'], entry),
    concat_ws(' ', entry, {each(_format_decimal("$", 2), _CLASS_METRICS)}, support)
FROM ({CLASSIFICATION_REPORT})
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT DISTINCT model_name, abs(probability) AS threshold,
        count(*) FILTER (exited = 1) OVER at_or_above AS tp, count(*) FILTER (exited = 0) OVER at_or_above AS fp
    FROM {EVALUATION_CASES} WINDOW at_or_above AS (PARTITION BY model_name ORDER BY probability DESC))
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr, tp / (tp + fp) AS precision
FROM points
"""

THRESHOLD_SWEEP = f"""
WITH swept AS (
    SELECT model_name, pct::INTEGER AS threshold_pct, {confusion_counts_sql("probability > pct / 100")}, {PRECISION_RECALL}, {F1}
    FROM {EVALUATION_CASES}, range(5, 100, 5) thresholds(pct) GROUP BY model_name, pct)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM swept
"""

RETENTION_COST_THRESHOLDS = f"""
WITH points AS (FROM ({ROC_CURVE})),
offers AS (
    SELECT model_name, lead(threshold, 1, -1) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS threshold,
        tp, fp
    FROM points
    UNION ALL SELECT model_name, max(threshold), 0, 0 FROM points GROUP BY model_name),
options AS (SELECT *, max(tp) OVER (PARTITION BY model_name) - tp AS fn FROM offers)
SELECT model_name, miss_cost, threshold, tp, fp, fn, fp + miss_cost * fn AS cost,
    miss_cost * (tp + fn) - cost AS saving
FROM options, (VALUES (1), (2), (5), (10), (20)) costs(miss_cost)
QUALIFY row_number() OVER (PARTITION BY model_name, miss_cost ORDER BY cost, threshold DESC) = 1
"""

CAMPAIGN_BUDGET_THRESHOLDS = f"""
WITH queue AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, score_id) AS place,
        count(*) OVER (PARTITION BY model_name) AS n, sum(exited) OVER (PARTITION BY model_name) AS churners
    FROM {EVALUATION_CASES})
SELECT model_name, pct::INTEGER AS budget_pct, count(*) AS n_contacted, min(probability) AS threshold,
    sum(exited)::BIGINT AS n_reached, n_reached / n_contacted AS precision, {safe_divide("n_reached", "churners")} AS recall,
    (n_reached / n_contacted) / nullif(churners / n, 0) AS lift
FROM queue, range(10, 101, 10) budgets(pct) WHERE place <= (pct * n + 99) // 100 GROUP BY model_name, pct, n, churners
"""

_SEGMENT_CASES = union_each(
    "SELECT model_name, '$' AS column_name, coalesce($, '(unknown)') AS segment, exited, probability FROM joined",
    TEXT_INPUTS,
)

SEGMENT_MODEL_METRICS = f"""
WITH joined AS (SELECT cases.*, {each("$", TEXT_INPUTS)} FROM {EVALUATION_CASES} cases LEFT JOIN {LATEST_RECORDS} USING (customer_id))
SELECT model_name, column_name, segment, n_cases, precision, recall, roc_auc
FROM {metrics(_SEGMENT_CASES, "model_name, column_name, segment")}
"""

MONTHLY_METRIC_REGRESSIONS = f"""
WITH dated AS (SELECT *, date_trunc('month', {to_utc("scored_at")})::DATE AS month_start FROM {EVALUATION_CASES}),
monthly AS {metrics("dated", "model_name, month_start")}
SELECT now.model_name, now.month_start, now.n_cases, (now.tp + now.fn) / now.n_cases AS churn_rate, now.roc_auc,
    earlier.roc_auc AS previous_auc, coalesce(earlier.roc_auc - now.roc_auc > 0.02, false) AS regressed
FROM monthly now LEFT JOIN monthly earlier
    ON earlier.model_name = now.model_name AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
"""
