"""Test helpers for writing input tables, querying DuckDB and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import TABLE_SCHEMAS, ddl
from holdfast.sources.folder import SUCCESS_MARKER, Folder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(table: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns omitted from dict rows are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), ddl(table))


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for table, rows in tables.items():
        table_path = Path(data_dir) / f"{table}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table, rows),
            table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet",
        )
    return str(data_dir)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{table}.parquet"
            if table_path.exists():
                connection.from_arrow(pq.read_table(table_path)).create(table)
        return connection.sql(query).to_arrow_table()


def read_parquet_output(path: Path) -> pa.Table:
    """Read a job's Parquet output without Spark."""
    return pq.read_table(path)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        ARROW_TYPES["timestamp"] if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute exact ROC-AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def inject_write_failure(monkeypatch: pytest.MonkeyPatch, path_fragment: str) -> None:
    """Fail table writes whose path contains ``path_fragment``, leaving the data written but no success marker."""
    write_table = Folder.write_table

    def write_or_fail(
        folder: Folder, name: str, df: DataFrame, **write_options
    ) -> DataFrame:
        written_df = write_table(folder, name, df, **write_options)
        if path_fragment in folder.path_of(name):
            Path(folder.path_of(name), SUCCESS_MARKER).unlink()
            raise SimulatedCrash(path_fragment)
        return written_df

    monkeypatch.setattr(Folder, "write_table", write_or_fail)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return physical_plan(df)
