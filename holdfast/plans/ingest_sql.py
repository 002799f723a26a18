"""DuckDB reference queries for the jobs in ``ingest``."""

from holdfast.plans.common_sql import INPUTS, RECORD_COLUMNS, each, finite_or_null

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_CSV_FIELDS_EXPR = f"""CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN
    [if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[1:-2])
        FOR field IN regexp_extract_all(line_text || ',', '(?:{_CSV_FIELD_PATTERN}),')] END"""
_HEADERS = f"(SELECT file_name, coalesce({_CSV_FIELDS_EXPR}, []) AS header FROM export_lines WHERE line_no = 1)"


def _cast_field_sql(name: str) -> str:
    sql_type = RECORD_COLUMNS[name][0]
    if sql_type == "VARCHAR":
        return f"{name}_text AS {name}"
    pattern = (
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if sql_type == "DOUBLE"
        else "[+-]?[0-9]+"
    )
    cast_expr = finite_or_null(f"try_cast({name}_text AS {sql_type})")
    return f"CASE WHEN regexp_full_match({name}_text, '{pattern}') THEN {cast_expr} END AS {name}"


def _source_names(columns: list[str]) -> str:
    return "[" + each("'$'", [RECORD_COLUMNS[name][1] for name in columns]) + "]"


_RAW_FIELD_EXPRS = ", ".join(
    f"present[list_position(header, '{source_name}')] AS {name}_text"
    for name, (_, source_name) in RECORD_COLUMNS.items()
)
_EXPECTED_HEADER = _source_names(list(RECORD_COLUMNS))

INGEST_RAW_CSV = f"""
WITH lines AS (
    SELECT file_name, line_no, header, {_CSV_FIELDS_EXPR} AS fields
    FROM export_lines LEFT JOIN {_HEADERS} USING (file_name) WHERE line_no <> 1 AND line_text <> ''),
blanked AS (
    SELECT *, [if(field IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, field) FOR field IN fields] AS present
    FROM lines),
typed AS (SELECT *, {", ".join(map(_cast_field_sql, RECORD_COLUMNS))} FROM (SELECT *, {_RAW_FIELD_EXPRS} FROM blanked))
SELECT file_name, line_no,
    CASE WHEN header IS NULL THEN 'no_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN {each("($_text IS NOT NULL AND $ IS NULL)", RECORD_COLUMNS, " OR ")} THEN 'bad_number'
        ELSE 'ok' END AS status,
    {each("CASE WHEN status = 'ok' THEN $ END AS $", RECORD_COLUMNS)}
FROM typed
"""

EXPORT_HEADER_CHECK = f"""
WITH files AS (
    SELECT file_name, coalesce(any_value(header), []) AS header,
        count(*) FILTER (line_no <> 1 AND line_text <> '') AS n_data_lines
    FROM export_lines LEFT JOIN {_HEADERS} USING (file_name) GROUP BY file_name)
SELECT file_name, len(header)::INTEGER AS n_columns,
    coalesce(array_to_string([title FOR title IN {_EXPECTED_HEADER} IF title NOT IN header], ','), '') AS missing_columns,
    coalesce(array_to_string([title FOR title IN header IF title NOT IN {_EXPECTED_HEADER}], ','), '') AS extra_columns,
    header = {_EXPECTED_HEADER} AS exact_match,
    list_has_all(header, {_source_names([*INPUTS, "exited"])}) AS can_train,
    n_data_lines
FROM files
"""
