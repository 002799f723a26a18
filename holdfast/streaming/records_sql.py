"""DuckDB SQL equivalents of the streaming jobs in ``records``, giving their output after all input is processed."""

from holdfast.plans.common_sql import TEXT_INPUTS, union_each
from holdfast.plans.ingest_sql import INGEST_RAW_CSV
from holdfast.plans.updates_sql import MERGE_RECORD_UPDATES

STREAM_INGEST_EXPORTS = f"""
SELECT file_name, count(status) AS n_lines, count(*) FILTER (status = 'ok') AS n_accepted,
    count(*) FILTER (status <> 'ok') AS n_rejected,
    n_accepted - count(DISTINCT [customer_id]) FILTER (status = 'ok') AS n_duplicate_ids,
    avg(exited) FILTER (exited IN (0, 1)) AS churn_rate
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN ({INGEST_RAW_CSV}) USING (file_name) GROUP BY file_name
"""

_SEGMENTS = union_each(
    """SELECT '$' AS column_name, $::VARCHAR AS segment, count(*) AS n_customers, sum(exited)::BIGINT AS n_churned
    FROM customers WHERE $ IS NOT NULL AND exited IN (0, 1) GROUP BY $""",
    [*TEXT_INPUTS, "is_active_member", "num_of_products"],
)

STREAM_SEGMENT_CHURN_RATES = f"""
WITH customers AS ({MERGE_RECORD_UPDATES})
SELECT *, 100 * n_churned / n_customers AS churn_rate_pct FROM {_SEGMENTS}
"""
