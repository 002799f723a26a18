"""DuckDB SQL equivalents of the streaming jobs in ``requests``, giving their output after all input is processed."""

from holdfast.plans.common_sql import (
    REQUEST_FEATURES,
    REQUEST_RULE_CHECKS,
    linear_scores,
    tier,
    to_utc,
)

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, customer_id, submitted_at, round(probability, 4) AS churn_probability,
    (probability > 0.5)::INTEGER AS churn_prediction, {tier("churn_probability")} AS risk_tier
FROM {linear_scores(REQUEST_FEATURES, "request_id")}
"""

STREAM_LATEST_CUSTOMER_RISK = f"""
SELECT customer_id, request_id, submitted_at, churn_probability, risk_tier,
    count(*) OVER (PARTITION BY customer_id) AS n_requests
FROM ({STREAM_SCORE_REQUESTS}) WHERE customer_id IS NOT NULL AND churn_probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY submitted_at DESC, request_id DESC) = 1
"""

STREAM_HOURLY_RISK_TIERS = f"""
SELECT to_timestamp(epoch(date_trunc('hour', {to_utc("submitted_at")}))) AS hour_start, risk_tier,
    count(*) AS n_requests, avg(churn_probability) AS mean_probability
FROM ({STREAM_SCORE_REQUESTS}) GROUP BY ALL
"""

STREAM_REQUEST_VIOLATIONS = f"""
SELECT {to_utc("received_at")}::DATE AS received_day, rule_name, count(*) AS n_requests,
    count(*) FILTER (is_missing) AS n_missing, count(*) FILTER (is_below OR is_above OR is_not_allowed) AS n_invalid
FROM {REQUEST_RULE_CHECKS} GROUP BY ALL
"""
