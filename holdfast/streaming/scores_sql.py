"""DuckDB SQL equivalents of the streaming jobs in ``scores``, giving their output after all input is processed."""

from holdfast.plans.common_sql import (
    EVALUATION_CASES,
    PRECISION_RECALL,
    confusion_counts_sql,
    to_utc,
)

STREAM_HIGH_RISK_ALERTS = """
SELECT score_id, model_name, customer_id, scored_at, probability,
    lag(probability) OVER (PARTITION BY model_name, customer_id ORDER BY scored_at, score_id) AS previous_probability
FROM past_scores WHERE customer_id IS NOT NULL AND probability BETWEEN 0 AND 1
QUALIFY probability >= 0.6 AND coalesce(previous_probability < 0.6, true)
"""

STREAM_ROLLING_CONFUSION = f"""
SELECT model_name, {to_utc("scored_at")}::DATE - back::INTEGER AS window_start, {confusion_counts_sql()}, {PRECISION_RECALL}
FROM {EVALUATION_CASES}, range(7) offsets(back) GROUP BY model_name, window_start
"""
