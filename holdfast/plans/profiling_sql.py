"""DuckDB reference query for the exact job in ``profiling``."""

from holdfast.plans.common_sql import RECORD_COLUMNS, finite_or_null


def _column_profile_sql(position: int, name: str) -> str:
    common_exprs = f"""'{name}' AS column_name, {position} AS column_no,
        count(value) AS n_present, count(*) - count(value) AS n_missing"""
    if RECORD_COLUMNS[name][0] == "VARCHAR":
        return f"""
            SELECT {common_exprs}, 'text' AS kind, count(DISTINCT value) AS n_unique,
                first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
            FROM (SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS n FROM churn_records)"""
    return f"""
        SELECT {common_exprs}, 'number' AS kind, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
            quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
            max(value) AS max_value
        FROM (SELECT ({finite_or_null(name)})::DOUBLE AS value FROM churn_records)"""


PROFILE_RAW_RECORDS = f"""
SELECT column_name, column_no, kind, n_present, n_missing, mean, std, min_value, p25, p50, p75, max_value,
    n_unique, top_value, top_count
FROM ({" UNION ALL BY NAME ".join(_column_profile_sql(position, name) for position, name in enumerate(RECORD_COLUMNS, 1))})
"""
