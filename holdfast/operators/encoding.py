"""One-hot encoding with category levels that are fitted from data and stored as a table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from holdfast.errors import HoldfastError
from holdfast.functions.features import AGE_GROUP, AGE_GROUPS, NUMERIC_FEATURES, Levels
from holdfast.functions.numeric import sum_columns, flag
from holdfast.functions.sql_text import quoted
from holdfast.operators.joins import Lookup, lookup_join
from holdfast.operators.ordering import with_row_number
from holdfast.operators.reshape import cast_columns, unpivot_columns
from holdfast.runtime import collect_at_most
from holdfast.schema import TEXT_INPUTS
from holdfast.sources.tables import create_small_df

CATEGORIES = (*TEXT_INPUTS, "age_group")
# Maximum number of levels that can be expanded into feature table columns.
MAX_LEVELS = 1000


def _with_categories(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add ``age_group`` if ``df`` has ``age``, and return the result with the subset of ``columns`` it contains."""
    df = df.withColumn("age_group", expr(AGE_GROUP)) if "age" in df.columns else df
    if not (present_cols := [name for name in columns if name in df.columns]):
        raise HoldfastError(f"the table has none of the columns {', '.join(columns)}")
    return df, present_cols


def _level_position(values: Sequence[str], column: str) -> Column:
    return array_position(lit(list(values)), col(column)).cast("int")


def fit_levels(records: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Fit the ordered levels of each categorical column and assign their indicator feature names and numbers.

    Levels sort as strings, by code point; all age groups are always included, in age order. The first level of a
    column is the reference level and has no indicator. Missing ``columns`` are skipped.
    """
    records, columns = _with_categories(records, columns)
    combination_counts = (
        cast_columns(records, columns, "string").groupBy(*map(quoted, columns)).count()
    )
    observed_levels = unpivot_columns(
        combination_counts, columns, "string", keep=["count"]
    ).dropna()
    age_groups = [
        (0, "age_group", name) for name in AGE_GROUPS if "age_group" in columns
    ]
    fixed_levels = create_small_df(
        records.sparkSession, age_groups, observed_levels.schema.toDDL()
    )
    counts = (
        observed_levels.union(fixed_levels)
        .groupBy("column_name", col("value").alias("level"))
        .agg(F.sum("count").alias("n_rows"))
        .withColumn(
            "age_order",
            when(
                col("column_name") == "age_group", _level_position(AGE_GROUPS, "level")
            ),
        )
    )
    levels = with_row_number(
        counts, ["column_name"], ["age_order", "level"]
    ).withColumnRenamed("position", "level_no")

    category_no = _level_position(columns, "column_name")
    has_indicator = col("level_no") > 1
    category_offsets = [
        count_if(has_indicator & (category_no <= index))
        for index in range(len(columns))
    ]
    offset = len(NUMERIC_FEATURES) + element_at(
        levels.agg(array(*category_offsets)).scalar(), category_no
    )
    return levels.select(
        "column_name",
        "level",
        col("level_no").cast("int"),
        "n_rows",
        when(has_indicator, concat_ws("_", "column_name", "level")).alias(
            "feature_name"
        ),
        when(has_indicator, offset + col("level_no") - 1)
        .cast("int")
        .alias("feature_no"),
    )


def feature_list(levels: DataFrame) -> DataFrame:
    """Return ``feature_no`` and ``feature_name`` for all numeric features and fitted indicators."""
    numeric = create_small_df(
        levels.sparkSession,
        enumerate(NUMERIC_FEATURES, 1),
        "feature_no int, feature_name string",
    )
    return numeric.union(levels.select(*numeric.columns).dropna())


def collect_levels(levels: DataFrame) -> Levels:
    """Collect the fitted levels to the driver as the mapping that the feature expressions expect."""
    rows = collect_at_most(
        levels.select("column_name", "level_no", "level"), MAX_LEVELS, "category levels"
    )
    return {
        name: [row.level for row in sorted(rows) if row.column_name == name]
        for name in CATEGORIES
    }


def encode(
    df: DataFrame, levels: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add each row's ``indicators``, their names as ``active_indicators``, and its unseen level count ``n_unseen``.

    ``indicators`` is sparse, so the schema doesn't depend on the number of levels: it lists the ``feature_no`` of each
    indicator that is 1, and all others are 0. ``levels`` should be a stored table. Missing ``columns`` are skipped.
    """
    (encoded, columns), vocabulary = _with_categories(df, columns), Lookup.measured(
        levels
    )
    level_aliases = {name: f"_level_{index}" for index, name in enumerate(columns)}
    for name, alias in level_aliases.items():
        column_levels = levels.filter(col("column_name") == name).select(
            col("level").alias("_value"),
            struct("feature_name", "feature_no").alias(alias),
        )
        keyed_df = encoded.withColumn("_value", col(quoted(name)).cast("string"))
        encoded = replace(vocabulary, table=column_levels).join(keyed_df, ["_value"])

    unseen_flags = [
        flag(isnotnull(quoted(name)) & isnull(alias))
        for name, alias in level_aliases.items()
    ]
    return encoded.select(
        *map(quoted, df.columns),
        array_compact(
            array(*[f"{alias}.feature_no" for alias in level_aliases.values()])
        ).alias("indicators"),
        concat_ws(
            "|", *[f"{alias}.feature_name" for alias in level_aliases.values()]
        ).alias("active_indicators"),
        sum_columns(unseen_flags).alias("n_unseen"),
    )


def find_unseen_levels(
    records: DataFrame, requests: DataFrame, columns: Sequence[str] = TEXT_INPUTS
) -> DataFrame:
    """Find levels in ``requests`` but not ``records``, with request and customer counts and first and last seen times.

    The two vocabularies are compared first, so only requests with an unseen level are aggregated.
    """
    level_key = ["column_name", "value"]
    request_values = unpivot_columns(
        requests, columns, "string", keep=["request_id", "customer_id", "submitted_at"]
    )
    known, requested = (
        unpivot_columns(df.select(*columns).distinct(), columns, "string")
        for df in (records, requests)
    )
    unseen = (
        known.withColumn("known", lit(True))
        .union(requested.withColumn("known", lit(False)))
        .groupBy(*level_key)
        .agg(bool_or("known").alias("known"))
        .filter(~col("known"))
    )
    return (
        lookup_join(request_values, unseen, level_key, "inner")
        .distinct()
        .groupBy("column_name", col("value").alias("level"))
        .agg(
            count("*").alias("n_requests"),
            count_distinct("customer_id").alias("n_customers"),
            F.min("submitted_at").alias("first_seen"),
            F.max("submitted_at").alias("last_seen"),
        )
    )
