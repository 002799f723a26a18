"""Feature encoding and row key generation for tables with caller-specified columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import IntegralType, NumericType

from holdfast.functions.features import Levels, indicator, normalize_name
from holdfast.functions.sql_text import aliased, quoted
from holdfast.operators.encoding import MAX_LEVELS
from holdfast.operators.reshape import unpivot_columns, nan_as_null
from holdfast.runtime import collect_at_most

ROW_KEY = "_row_key"
COPIES_PER_TASK = 100_000


def learn_levels(table: DataFrame, categories: Sequence[str]) -> Levels:
    """Return each category's sorted distinct non-null values. Numbers sort numerically; missing columns are skipped."""
    dtypes = {
        name: table.schema[name].dataType
        for name in categories
        if name in table.columns
    }
    if not dtypes:
        return {}
    distinct_df = (
        unpivot_columns(nan_as_null(table), list(dtypes), "string").dropna().distinct()
    )
    rows = collect_at_most(distinct_df, MAX_LEVELS, "category levels")

    def get_sorted_levels(name: str) -> list:
        parse = (
            int
            if isinstance(dtypes[name], IntegralType)
            else float if isinstance(dtypes[name], NumericType) else str
        )
        return sorted({parse(row.value) for row in rows if row.column_name == name})

    return {name: get_sorted_levels(name) for name in dtypes}


def _encoding_expressions(numbers: Sequence[str], levels: Levels) -> dict[str, str]:
    """Map feature names to SQL expressions. A position prefix avoids collisions with other features and columns."""
    features = [(name, f"try_cast({quoted(name)} AS double)") for name in numbers]
    for name, values in levels.items():
        for level in values[1:]:
            col_expr = (
                f"string({quoted(name)})" if isinstance(level, str) else quoted(name)
            )
            features.append((f"{name}_{level}", indicator(col_expr, level)))
    return {
        f"x{position}_{normalize_name(name)}": expression
        for position, (name, expression) in enumerate(features, 1)
    }


def encoded_names(numbers: Sequence[str], levels: Levels) -> tuple[str, ...]:
    return tuple(_encoding_expressions(numbers, levels))


def encode_columns(
    table: DataFrame, keep: Sequence[str], numbers: Sequence[str], levels: Levels
) -> DataFrame:
    """Select ``keep``, cast ``numbers`` to double, and one-hot encode each category, dropping its first level."""
    return table.selectExpr(
        *map(quoted, keep), *aliased(_encoding_expressions(numbers, levels))
    )


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add an order-independent surrogate key by hashing each row's non-null values and its index among duplicates.

    Duplicates are counted and then exploded again. Large groups are split into chunks across tasks to avoid skew.
    """
    chunks_df = rows.groupBy(*rows.columns).count()
    chunks_df = chunks_df.selectExpr(
        "*", f"explode(sequence(1L, count, {COPIES_PER_TASK}L)) AS first_copy"
    )
    numbered_df = chunks_df.repartition(*rows.columns, "first_copy").selectExpr(
        *rows.columns,
        f"explode(sequence(first_copy, least(count, first_copy + {COPIES_PER_TASK - 1}))) AS copy",
    )
    return numbered_df.select(
        *rows.columns, xxhash64(*numbered_df.columns).alias(ROW_KEY)
    )
