"""DataFrame reshaping helpers, mainly for unpivoting columns so they can be processed in a single pass."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, inline

from holdfast.functions.sql_text import (
    aliased,
    as_columns,
    is_finite,
    literal,
    quoted,
    struct_array,
)
from holdfast.sources.tables import create_small_df


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    return df.selectExpr(
        *aliased({**{name: quoted(name) for name in df.columns}, **expressions})
    )


def _transform_float_columns(df: DataFrame, template: str) -> DataFrame:
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return with_expressions(
        df, {name: template.format(quoted(name)) for name in float_columns}
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    return _transform_float_columns(df, "nanvl({0}, NULL)")


def non_finite_as_null(df: DataFrame) -> DataFrame:
    return _transform_float_columns(df, f"if({is_finite('{0}')}, {{0}}, NULL)")


def cast_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by ``columns`` cast to ``dtype``."""
    return df.selectExpr(
        *map(quoted, keep),
        *aliased({name: f"CAST({quoted(name)} AS {dtype})" for name in columns}),
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``column_name`` and a ``value`` cast to ``dtype``."""
    return cast_columns(df, columns, dtype, keep).unpivot(
        list(keep), None, "column_name", "value"
    )


def inline_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator for ``select`` or ``agg`` that emits the given rows, whose values are SQL expressions."""
    return inline(expr(struct_array(rows)))


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all ``columns`` in a single pass, returning one row per group and ``column_name``.

    ``aggregates`` maps output names to SQL templates, where ``{0}`` is the column placeholder.
    """
    rows = [
        {
            "column_name": literal(name),
            **{alias: sql.format(quoted(name)) for alias, sql in aggregates.items()},
        }
        for name in columns
    ]
    return df.groupBy(*by).agg(inline_rows(rows))


def aggregate_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute SQL ``aggregates`` over the finite ``value`` rows of each numeric ``column_name``; null if it has none.

    Spark disables whole-stage codegen for aggregations with over 100 buffer fields. Unlike ``aggregate_columns``, this
    unpivots and groups by column name, so it stays under the limit for any number of columns.
    """
    values = unpivot_columns(df, columns, "double", keep).filter(is_finite("value"))
    return add_missing_rows(
        values.groupBy("column_name").agg(*as_columns(aggregates)),
        "column_name",
        columns,
    )


def add_missing_rows(
    summary: DataFrame, key_column: str, keys: Sequence[str]
) -> DataFrame:
    """Add a null-filled row for each of ``keys`` missing from ``summary``, which has at most one row per key."""
    expected_keys = create_small_df(
        summary.sparkSession, [(key,) for key in keys], f"{key_column} string"
    )
    return expected_keys.join(broadcast(summary), key_column, "left")


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that expensive columns are evaluated only once per row.

    Spark pushes a filter on a derived column below its projection by duplicating the expression. It doesn't push
    filters through a generator, so the columns are passed through one.
    """
    other_columns = [quoted(name) for name in df.columns if name not in columns]
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
