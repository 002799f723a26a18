"""DuckDB reference queries for the jobs in ``splitting`` whose results do not depend on random sampling."""

from holdfast.plans.common_sql import LABELLED_RECORDS

_RECORDS = f"(SELECT DISTINCT row_no, exited FROM {LABELLED_RECORDS})"
_CLASS_COUNTS = f"(SELECT exited, count(*) AS n_rows FROM {_RECORDS} GROUP BY exited)"

SPLIT_BALANCE_REPORT = f"""
WITH parts AS (
    SELECT split, exited, if(split = 'test', round(0.2 * n_rows), n_rows - round(0.2 * n_rows)) AS n
    FROM (VALUES ('train'), ('test')) sides(split) LEFT JOIN {_CLASS_COUNTS} ON true),
sizes AS (
    SELECT split, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n * exited), 0)::BIGINT AS n_churned,
        n_churned / nullif(n_rows, 0) AS churn_rate
    FROM parts GROUP BY split)
SELECT *, n_rows / nullif(sum(n_rows) OVER (), 0) AS row_share,
    count(churn_rate) OVER () = 2 AND max(churn_rate) OVER () - min(churn_rate) OVER () < 0.02 AS balanced
FROM sizes
"""

STRATIFIED_FOLDS = f"""
SELECT row_no, exited, (ntile(3) OVER (PARTITION BY exited ORDER BY row_no) - 1)::INTEGER AS fold FROM {_RECORDS}
"""

CLASS_WEIGHTS = f"""
SELECT *, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS balanced_weight,
    if(exited = 0, 1, sum(n_rows * (1 - exited)) OVER () / n_rows) AS boosting_weight
FROM {_CLASS_COUNTS}
"""
