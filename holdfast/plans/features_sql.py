"""DuckDB reference queries for the jobs in ``features``."""

from holdfast.plans.common_sql import (
    AGE_GROUP,
    HAS_COMPLETE_FEATURES,
    CONTINUOUS_INPUTS,
    DISTINCT_RECORDS,
    FEATURE_VECTOR,
    FEATURES,
    INPUTS,
    LINEAR_TERMS,
    NUMERIC_INPUTS,
    PAYLOAD_INPUTS,
    REQUEST_FEATURES,
    DISTINCT_REQUESTS,
    TEXT_INPUTS,
    USABLE_RECORDS,
    each,
    features,
    finite_or_null,
    union_each,
    to_utc,
)

BUILD_FEATURE_TABLE = f"SELECT * EXCLUDE (exited), exited FROM {features('churn_records', 'row_no, exited')}"

EXPORT_FEATURE_CSV = BUILD_FEATURE_TABLE

_TEXT_LEVELS = union_each(
    """SELECT '$' AS column_name, $ AS level, row_number() OVER (ORDER BY $)::INTEGER AS level_no, count(*) AS n_rows
    FROM churn_records WHERE $ IS NOT NULL GROUP BY $""",
    TEXT_INPUTS,
)

FIT_CATEGORY_LEVELS = f"""
WITH levels AS (
    {_TEXT_LEVELS} UNION ALL
    SELECT 'age_group', level, level_no, (SELECT count(*) FROM churn_records WHERE {AGE_GROUP} = level)
    FROM (VALUES ('18-30', 1), ('31-45', 2), ('46-60', 3), ('60+', 4)) age_groups(level, level_no))
SELECT *, CASE WHEN level_no > 1 THEN column_name || '_' || level END AS feature_name,
    CASE WHEN level_no > 1 THEN 12 + row_number() OVER (PARTITION BY level_no > 1
        ORDER BY list_position(['geography', 'gender', 'card_type', 'age_group'], column_name), level_no)
    END::INTEGER AS feature_no
FROM levels
"""

ENCODE_WITH_FITTED_LEVELS = f"""
WITH requests AS (SELECT *, {AGE_GROUP} AS age_group FROM {DISTINCT_REQUESTS})
SELECT request_id, coalesce(string_agg(feature_name, '|' ORDER BY feature_no), '') AS active_indicators,
    count(*) FILTER (level IS NOT NULL AND level_no IS NULL)::INTEGER AS n_unseen
FROM {union_each("SELECT request_id, '$' AS column_name, $ AS level FROM requests", [*TEXT_INPUTS, "age_group"])}
LEFT JOIN ({FIT_CATEGORY_LEVELS}) USING (column_name, level)
GROUP BY request_id
"""

ALIGN_PAYLOAD_FEATURES = f"""
WITH aligned AS (
    SELECT *, place IS NULL OR NOT CASE
        {each("WHEN feature = '$' THEN $_sent", NUMERIC_INPUTS, " ")}
        WHEN feature = 'has_zero_balance' THEN balance_sent
        WHEN feature = 'balance_salary_ratio' THEN balance_sent AND estimated_salary_sent
        {each("WHEN starts_with(feature, '$') THEN $_sent", [*TEXT_INPUTS, "age"], " ")} END AS was_filled
    FROM {features(PAYLOAD_INPUTS, "payload_id, " + each("$_sent", INPUTS))}, {LINEAR_TERMS}
    WHERE feature <> 'intercept')
SELECT payload_id, feature, if(was_filled, 0, {FEATURE_VECTOR}[place]) AS feature_value, was_filled,
    (feature_value - center) / spread AS scaled_value
FROM aligned
"""

_NUMERIC_DRIFT_VALUES = union_each(
    f"SELECT month_start, '$' AS column_name, ({finite_or_null('$')})::DOUBLE AS value FROM everyone",
    CONTINUOUS_INPUTS,
)

INPUT_DRIFT_BY_MONTH = f"""
WITH everyone AS (
    SELECT NULL::DATE AS month_start, {each("$", CONTINUOUS_INPUTS + TEXT_INPUTS)} FROM {DISTINCT_RECORDS} UNION ALL
    SELECT date_trunc('month', {to_utc("submitted_at")})::DATE, {each("$", CONTINUOUS_INPUTS + TEXT_INPUTS)} FROM {DISTINCT_REQUESTS}),
numbers AS {_NUMERIC_DRIFT_VALUES},
ranked AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name ORDER BY value) AS at_or_below,
        count(*) OVER (PARTITION BY column_name) AS n
    FROM numbers WHERE month_start IS NULL AND value IS NOT NULL),
cuts AS (
    SELECT column_name, min(value) AS cut FROM ranked, range(1, 10) tenths(k)
    WHERE 10 * at_or_below >= k * n GROUP BY column_name, k),
binned AS (
    SELECT month_start, column_name, CASE WHEN value IS NOT NULL THEN
        (SELECT count(*) FROM cuts WHERE cuts.column_name = numbers.column_name AND cut < value)::VARCHAR END AS bin
    FROM numbers UNION ALL {union_each("SELECT month_start, '$', $ FROM everyone", TEXT_INPUTS)}),
counts AS (
    SELECT months.month_start, column_name, bin, count(*) FILTER (binned.month_start IS NULL) AS records,
        count(*) FILTER (binned.month_start = months.month_start) AS requests
    FROM binned, (SELECT DISTINCT month_start FROM everyone WHERE month_start IS NOT NULL) months GROUP BY ALL),
shares AS (
    SELECT *, greatest(records / sum(records) OVER whole, 0.0001) AS p,
        greatest(requests / sum(requests) OVER whole, 0.0001) AS q
    FROM counts WINDOW whole AS (PARTITION BY month_start, column_name))
SELECT month_start, column_name, sum(requests)::BIGINT AS n_requests,
    CASE WHEN sum(records) > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM shares GROUP BY month_start, column_name
"""

_FEATURE_SHIFTS = union_each(
    """SELECT '$' AS feature, avg($) AS train_mean, stddev_pop($) AS train_std,
        (SELECT avg($) FROM served) AS serve_mean FROM trained""",
    FEATURES,
)

TRAIN_SERVE_FEATURE_SHIFT = f"""
WITH trained AS {USABLE_RECORDS}, served AS (SELECT * FROM {REQUEST_FEATURES} WHERE {HAS_COMPLETE_FEATURES})
SELECT *, (serve_mean - train_mean) / if(train_std = 0, 1, train_std) AS shift FROM {_FEATURE_SHIFTS}
"""
