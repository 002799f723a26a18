"""DuckDB reference queries for the jobs in ``scoring``, excluding Shapley values."""

from holdfast.plans.common_sql import (
    HAS_COMPLETE_FEATURES,
    FEATURE_VECTOR,
    FOREST_NODES,
    LATEST_RECORDS,
    LINEAR_TERMS,
    NUMERIC_INPUTS,
    PAYLOAD_INPUTS,
    REQUEST_FEATURES,
    USABLE_RECORDS,
    each,
    features,
    forest_scores,
    linear_scores,
    metrics,
    tier,
)

_CUSTOMERS = features(LATEST_RECORDS, "customer_id, row_no, surname, geography, exited")

PREDICT_FROM_PAYLOADS = f"""
WITH checked AS (
    SELECT CASE WHEN NOT (age_sent AND balance_sent AND estimated_salary_sent) THEN 'missing_key'
            WHEN {each("($_sent AND $ IS NULL)", NUMERIC_INPUTS, " OR ")} OR estimated_salary = -1 THEN 'bad_value'
            ELSE 'scored' END AS finding,
        * REPLACE ({each("coalesce($, 0) AS $", NUMERIC_INPUTS)})
    FROM {PAYLOAD_INPUTS}),
accepted AS (SELECT * FROM checked WHERE finding = 'scored')
SELECT payload_id, customer_id, coalesce(finding, 'malformed') AS status, round(probability, 4) AS churn_probability,
    (probability > 0.5)::INTEGER AS churn_prediction
FROM score_payloads LEFT JOIN checked USING (payload_id)
LEFT JOIN {forest_scores(features("accepted", "payload_id"), "payload_id")} USING (payload_id)
"""

ASSESS_FORM_REQUESTS = f"""
SELECT request_id, customer_id, round(probability, 4) AS churn_probability, {tier("churn_probability")} AS risk_tier,
    CASE WHEN probability > 0.5 THEN 'Likely to churn' WHEN probability <= 0.5 THEN 'Likely to stay' END AS outcome
FROM {forest_scores(REQUEST_FEATURES, "request_id")}
"""

SCORE_CUSTOMER_BOOK = f"""
SELECT customer_id, row_no, round(probability, 4) AS churn_probability, (z > 0)::INTEGER AS churn_prediction,
    {tier("churn_probability")} AS risk_tier
FROM {linear_scores(_CUSTOMERS, "customer_id")}
"""

BACKTEST_SAVED_MODELS = f"""
WITH cases AS (
    SELECT 'linear' AS model_name, exited, probability FROM {linear_scores(USABLE_RECORDS, "row_no")}
    UNION ALL SELECT 'forest', exited, probability FROM {forest_scores(USABLE_RECORDS, "row_no")})
SELECT model_name, {each("coalesce($, 0) AS $", ["tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"])},
    roc_auc
FROM (VALUES ('linear'), ('forest')) models(model_name)
LEFT JOIN {metrics("cases", "model_name", "round(probability, 4)")} USING (model_name)
"""

RETENTION_OUTREACH_LIST = f"""
WITH eligible AS (
    SELECT *, round(probability, 4) AS churn_probability
    FROM {forest_scores(_CUSTOMERS, "customer_id")} WHERE exited = 0 AND probability IS NOT NULL)
SELECT customer_id, row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS priority,
    surname, geography, balance, churn_probability, {tier("churn_probability")} AS risk_tier
FROM eligible QUALIFY priority <= (count(*) OVER () + 9) // 10
"""

SAVED_MODEL_IMPORTANCE = f"""
WITH RECURSIVE nodes AS (SELECT *, node_weight * 2 * churn_share * (1 - churn_share) AS impurity FROM {FOREST_NODES}),
splits AS (
    SELECT * FROM nodes WHERE node_path = 'T' AND is_split
    UNION ALL
    SELECT child.* FROM splits parent JOIN nodes child USING (tree_name)
    WHERE child.is_split AND child.node_path IN (parent.node_path || 'L', parent.node_path || 'R')),
gains AS (
    SELECT s.tree_name, s.feature, sum(s.impurity - l.impurity - r.impurity) AS gain
    FROM splits s JOIN nodes l ON l.tree_name = s.tree_name AND l.node_path = s.node_path || 'L'
    JOIN nodes r ON r.tree_name = s.tree_name AND r.node_path = s.node_path || 'R' GROUP BY ALL),
counted AS (SELECT *, sum(gain) OVER (PARTITION BY tree_name) AS total FROM gains QUALIFY total > 0),
importances AS (
    SELECT 'forest' AS model_name, feature,
        sum(gain / total) / (SELECT count(DISTINCT tree_name) FROM counted) AS importance
    FROM counted GROUP BY feature
    UNION ALL SELECT 'linear', feature, abs(weight) FROM {LINEAR_TERMS} WHERE feature <> 'intercept')
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature)::INTEGER AS importance_rank,
    feature, importance
FROM importances QUALIFY importance_rank <= 10
"""

LINEAR_RISK_DRIVERS = f"""
WITH contributions AS (
    SELECT customer_id, feature, {FEATURE_VECTOR}[place] AS feature_value,
        weight * (feature_value - center) / spread AS contribution
    FROM {_CUSTOMERS}, {LINEAR_TERMS} WHERE {HAS_COMPLETE_FEATURES} AND place IS NOT NULL)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY contribution DESC, feature)::INTEGER AS driver_rank,
    feature, feature_value, contribution
FROM contributions WHERE contribution > 0 QUALIFY driver_rank <= 3
"""
