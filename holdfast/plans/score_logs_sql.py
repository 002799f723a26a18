"""DuckDB reference query for the labelled score log."""

from holdfast.plans.common_sql import REQUEST_FEATURES, forest_scores

LABEL_SERVED_SCORES = f"""
SELECT request_id, scores.customer_id, submitted_at AS scored_at, round(probability, 4) AS probability,
    update_id, changed_at AS observed_at, exited
FROM {forest_scores(REQUEST_FEATURES, "request_id")} scores
LEFT JOIN (FROM record_updates WHERE exited IN (0, 1) AND NOT is_deleted) seen
    ON scores.customer_id = seen.customer_id AND changed_at > submitted_at
WHERE probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, update_id DESC) = 1
"""
