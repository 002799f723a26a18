"""DuckDB reference queries for the jobs in ``updates``."""

from holdfast.plans.common_sql import (
    LATEST_RECORDS,
    LATEST_UPDATES,
    STATE_COLUMNS,
    each,
    features,
    linear_scores,
    tier,
)


def _scores_sql(states_sql: str) -> str:
    return f"""(SELECT customer_id, round(probability, 4) AS shown, {tier("shown")} AS risk_tier
        FROM {linear_scores(features(states_sql, "customer_id"), "customer_id")})"""


MERGE_RECORD_UPDATES = f"""
SELECT customer_id, if(customer_id IN (SELECT customer_id FROM churn_records), 'updated', 'inserted') AS origin,
    changed_at, {each("$", STATE_COLUMNS)}
FROM {LATEST_UPDATES} WHERE NOT is_deleted
UNION ALL
SELECT customer_id, 'kept', NULL, {each("$", STATE_COLUMNS)} FROM {LATEST_RECORDS} ANTI JOIN record_updates USING (customer_id)
"""

RESCORE_CHANGED_CUSTOMERS = f"""
SELECT customer_id, earlier.shown AS old_probability, later.shown AS new_probability,
    coalesce(earlier.risk_tier, 'absent') AS old_tier, coalesce(later.risk_tier, 'absent') AS new_tier,
    old_tier <> new_tier AS tier_changed
FROM (SELECT DISTINCT customer_id FROM record_updates)
LEFT JOIN {_scores_sql(LATEST_RECORDS)} earlier USING (customer_id)
LEFT JOIN {_scores_sql(f"(SELECT * FROM {LATEST_UPDATES} WHERE NOT is_deleted)")} later USING (customer_id)
"""
