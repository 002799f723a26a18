"""DuckDB reference queries for the jobs in ``quality``."""

from holdfast.plans.common_sql import (
    HAS_COMPLETE_FEATURES,
    DISTINCT_RECORDS,
    INPUTS,
    PAYLOAD_ENTRIES,
    PAYLOAD_OBJECTS,
    RECORD_COLUMNS,
    REQUEST_RULE_CHECKS,
    DISTINCT_REQUESTS,
    STATE_COLUMNS,
    TEXT_INPUTS,
    each,
    features,
    rule_checks,
    union_each,
)

_NAN_AS_NULL = """(SELECT * REPLACE (nullif(balance, 'NaN'::DOUBLE) AS balance,
    nullif(estimated_salary, 'NaN'::DOUBLE) AS estimated_salary) FROM churn_records)"""
_RECORD_TEXT_COLUMNS = ["surname", *TEXT_INPUTS]
_RECORD_NUMERIC_COLUMNS = [
    name for name in RECORD_COLUMNS if name not in _RECORD_TEXT_COLUMNS
]
_EXPECTED_KEYS = ", ".join(
    f"('{RECORD_COLUMNS[name][1]}', {name in TEXT_INPUTS})" for name in INPUTS
)

VALIDATE_RAW_RECORDS = f"""
WITH records AS {_NAN_AS_NULL}
SELECT 'row_count' AS check_name, 'all' AS subject, count(*) AS n, NULL::DOUBLE AS share FROM records
UNION ALL SELECT 'column_count', 'all', 18, NULL
UNION ALL SELECT 'kept_column_count', 'all', 14, NULL
UNION ALL {union_each("SELECT 'missing_values', '$', count(*) - count($), NULL FROM records", RECORD_COLUMNS)}
UNION ALL SELECT 'full_row_duplicates', 'all', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM records)), NULL
    FROM records
UNION ALL SELECT 'duplicate_customer_ids', 'all', count(*) - count(DISTINCT [customer_id]), NULL FROM records
UNION ALL SELECT 'target_distribution', exited::VARCHAR, count(*), count(*) / sum(count(*)) OVER ()
    FROM records WHERE exited IS NOT NULL GROUP BY exited
"""

PREVIEW_FIRST_RECORDS = f"SELECT * FROM {DISTINCT_RECORDS} ORDER BY row_no LIMIT 5"

REPEATED_CUSTOMER_IDS = f"""
SELECT customer_id, count(*) AS n_rows, count(DISTINCT row_no) AS n_records,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    concat_ws(',', {each("CASE WHEN count(DISTINCT [$]) > 1 THEN '$' END", STATE_COLUMNS)}) AS differing_columns,
    count(DISTINCT exited) FILTER (exited IN (0, 1)) = 2 AS label_conflict
FROM {_NAN_AS_NULL} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""

TRAINING_READINESS_CHECK = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM churn_records) AS n_rows,
        (SELECT count(*) FROM churn_records) - count(*) AS n_repeats,
        count(*) FILTER (exited IS NULL) AS n_null_label,
        count(*) FILTER (exited NOT IN (0, 1)) AS n_other_label,
        count(*) FILTER (exited IN (0, 1) AND NOT {HAS_COMPLETE_FEATURES}) AS n_incomplete,
        count(*) FILTER (exited = 0 AND {HAS_COMPLETE_FEATURES}) AS n_stayed,
        count(*) FILTER (exited = 1 AND {HAS_COMPLETE_FEATURES}) AS n_churned,
        list_sort(list(DISTINCT exited)) IS NOT DISTINCT FROM [0, 1] AS label_valid
    FROM {features(DISTINCT_RECORDS, "exited")})
SELECT *, n_stayed > 0 AND n_churned > 0 AS can_train FROM counts
"""

RECORD_DOMAIN_VIOLATIONS = f"""
SELECT rule_name, field_name, count(row_no) AS n_rows,
    {each("count(*) FILTER (is_$) AS n_$", ["missing", "below", "above", "not_allowed"])}
FROM field_rules
LEFT JOIN {rule_checks("churn_records", "churn_records", "row_no", _RECORD_TEXT_COLUMNS, _RECORD_NUMERIC_COLUMNS)} USING (rule_name)
WHERE applies_to = 'churn_records' AND field_name IN ({each("'$'", RECORD_COLUMNS)})
GROUP BY rule_name, field_name
"""

QUARANTINE_FORM_REQUESTS = f"""
SELECT request_id, customer_id, string_agg(rule_name, ',' ORDER BY rule_name) AS failed_rules,
    count(*)::INTEGER AS n_failed
FROM {REQUEST_RULE_CHECKS} WHERE is_missing OR is_below OR is_above OR is_not_allowed GROUP BY request_id, customer_id
"""

PAYLOAD_KEY_AUDIT = f"""
SELECT key_name, wants_text IS NOT NULL AS expected, count(payload_id) AS n_present,
    (SELECT count(*) FROM {PAYLOAD_OBJECTS}) - count(payload_id) AS n_absent,
    count(*) FILTER (is_null) AS n_null,
    count(*) FILTER (NOT is_null AND NOT CASE wants_text WHEN true THEN is_text WHEN false THEN is_number END)
        AS n_wrong_type
FROM {PAYLOAD_ENTRIES} FULL JOIN (VALUES {_EXPECTED_KEYS}) known(key_name, wants_text) USING (key_name)
GROUP BY key_name, wants_text
"""

UNSEEN_CATEGORY_LEVELS = union_each(
    f"""
    SELECT '$' AS column_name, $ AS level, count(*) AS n_requests, count(DISTINCT customer_id) AS n_customers,
        min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
    FROM {DISTINCT_REQUESTS} ANTI JOIN churn_records USING ($) WHERE $ IS NOT NULL GROUP BY $
    """,
    TEXT_INPUTS,
)
