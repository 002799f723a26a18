"""DuckDB reference queries for the exact jobs in ``exploration``."""

from holdfast.plans.common_sql import (
    AGE_GROUP,
    CONTINUOUS_INPUTS,
    FEATURES,
    LABELLED_RECORDS,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
    each,
    features,
    finite_or_null,
    metrics,
    pearson,
    union_each,
)

_MAIN_SEGMENTS = [*TEXT_INPUTS, "is_active_member", "num_of_products"]
_CUBE_DIMENSIONS = ["geography", "gender", "age_group", "is_active_member"]
_CHURN_AGGREGATES = "count(*) AS n_rows, count(*) FILTER (exited = 1) AS n_churned, 100 * n_churned / n_rows AS churn_rate_pct"
_WITH_AGE_GROUP = f"(SELECT *, {AGE_GROUP} AS age_group FROM {LABELLED_RECORDS})"


def _segment_churn_sql(columns: list[str]) -> str:
    return union_each(
        f"""SELECT '$' AS column_name, $::VARCHAR AS segment, {_CHURN_AGGREGATES}
        FROM {_WITH_AGE_GROUP} WHERE $ IS NOT NULL GROUP BY $""",
        columns,
    )


def _column_names_sql(columns: list[str]) -> str:
    return "(SELECT unnest([" + each("'$'", columns) + "]) AS name)"


def _unpivot_sql(source: str, columns: list[str]) -> str:
    """Build SQL that unpivots ``columns`` to one row per finite value, with its column ``name`` and source row ID."""
    unpivoted = union_each(
        "SELECT row_id, exited, '$' AS name, $::DOUBLE AS value FROM numbered", columns
    )
    return f"""(WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {source})
        SELECT * FROM {unpivoted} WHERE isfinite(value))"""


def _correlations_sql(source: str, columns: list[str]) -> str:
    return f"""(
        WITH cells AS MATERIALIZED {_unpivot_sql(source, columns)},
        pairs AS (
            SELECT a.name AS feature_a, b.name AS feature_b, count(*) AS n,
                {pearson("a.value", "b.value")} AS correlation
            FROM cells a JOIN cells b USING (row_id) GROUP BY ALL)
        SELECT feature_a, feature_b, coalesce(n, 0) AS n_pairs, correlation
        FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM {_column_names_sql(columns)} a, {_column_names_sql(columns)} b)
        LEFT JOIN pairs USING (feature_a, feature_b))"""


EXPLORE_CHURN_REPORT = f"""
WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY name) AS lo, max(value) OVER (PARTITION BY name) AS hi,
        count(*) OVER (PARTITION BY name, exited) AS total
    FROM {_unpivot_sql(LABELLED_RECORDS, CONTINUOUS_INPUTS)}),
binned AS (
    SELECT *, if(hi = lo, 0, least(29, floor((30 * (value - lo)) / (hi - lo))))::INTEGER AS bin,
        if(hi = lo, 1, (hi - lo) / 30) AS width
    FROM ranged)
SELECT 'rate' AS chart, column_name AS series, segment AS item, n_rows AS n, churn_rate_pct AS amount
FROM {_segment_churn_sql(_MAIN_SEGMENTS)}
UNION ALL SELECT 'correlation', * FROM {_correlations_sql(LABELLED_RECORDS, [*NUMERIC_INPUTS, "complain", "exited"])}
UNION ALL
SELECT 'complain', complain::VARCHAR, outcome::VARCHAR, count(*) FILTER (exited = outcome),
    100 * count(*) FILTER (exited = outcome) / count(*)
FROM {LABELLED_RECORDS}, range(2) outcomes(outcome) WHERE complain IS NOT NULL GROUP BY complain, outcome
UNION ALL
SELECT 'histogram_' || exited, name, bin::VARCHAR, count(*), count(*) / (total * width)
FROM binned GROUP BY exited, name, bin, total, width
"""

SEGMENT_CHURN_RATES = f"""
SELECT *, churn_rate_pct / (SELECT nullif(100 * avg(exited), 0) FROM {LABELLED_RECORDS}) AS lift,
    row_number() OVER (PARTITION BY column_name ORDER BY churn_rate_pct DESC, segment)::INTEGER AS rate_rank
FROM {_segment_churn_sql([*_MAIN_SEGMENTS, "has_cr_card", "tenure", "satisfaction_score", "age_group"])}
"""

ENGINEERED_SEGMENT_COUNTS = f"""
WITH listed AS (
    SELECT 'has_zero_balance' AS column_name, unnest(['0', '1']) AS segment
    UNION ALL SELECT 'age_group', unnest(['18-30', '31-45', '46-60', '60+', 'none'])),
members AS (
    SELECT 'has_zero_balance' AS column_name, if(balance = 0, '1', '0') AS segment, row_no FROM churn_records
    UNION ALL SELECT 'age_group', coalesce({AGE_GROUP}, 'none'), row_no FROM churn_records)
SELECT column_name, segment, count(row_no) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(row_no) DESC, segment)::INTEGER AS count_rank
FROM listed LEFT JOIN members USING (column_name, segment) GROUP BY column_name, segment
"""

SEGMENT_CHURN_CUBE = f"""
SELECT coalesce(nullif(concat_ws(',', {each("CASE WHEN grouping($) = 0 THEN '$' END", _CUBE_DIMENSIONS)}), ''), 'total')
        AS grouped_by,
    {each("coalesce($::VARCHAR, '(all)') AS $", _CUBE_DIMENSIONS)}, {_CHURN_AGGREGATES}
FROM {_WITH_AGE_GROUP} WHERE {each("$ IS NOT NULL", _CUBE_DIMENSIONS, " AND ")}
GROUP BY CUBE ({each("$", _CUBE_DIMENSIONS)}) HAVING count(*) > 0
"""

FEATURE_CORRELATION_MATRIX = f"SELECT * FROM {_correlations_sql(features(LABELLED_RECORDS, 'exited'), [*FEATURES, 'exited'])}"

LEAKAGE_SCAN = union_each(
    f"""
    SELECT '$' AS column_name, count(value) AS n_pairs, avg((value = exited)::INTEGER) AS agreement,
        abs({pearson("value", "exited")}) AS abs_correlation,
        coalesce(agreement >= 0.99 OR abs_correlation >= 0.99, false) AS flagged
    FROM (SELECT exited, {finite_or_null("$")} AS value FROM {LABELLED_RECORDS})
    """,
    [*NUMERIC_INPUTS, "complain"],
)

SINGLE_FEATURE_AUC = f"""
WITH cases AS (
    SELECT name, exited, value AS probability
    FROM {_unpivot_sql(features(LABELLED_RECORDS, "exited, complain"), [*FEATURES, "complain"])})
SELECT name AS feature, count(*) FILTER (exited = 0) AS n_stayed, count(*) FILTER (exited = 1) AS n_churned,
    avg(probability) FILTER (exited = 0) AS mean_stayed, avg(probability) FILTER (exited = 1) AS mean_churned, roc_auc
FROM {_column_names_sql([*FEATURES, "complain"])} LEFT JOIN cases USING (name) LEFT JOIN {metrics("cases", "name")} USING (name)
GROUP BY name, roc_auc
"""
