"""Transform raw customer records into model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.features import (
    STANDARD_LEVELS,
    Levels,
    feature_expressions,
    feature_names,
    indicator,
    is_complete,
    is_labelled,
)
from holdfast.functions.sql_text import aliased, quoted
from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.reshape import non_finite_as_null, with_expressions
from holdfast.schema import FORM_FLAGS, ID_COLUMNS, LABEL, LEAK_COLUMNS


def drop_non_features(records: DataFrame) -> DataFrame:
    """Drop identifier and label leakage columns, if present."""
    return records.drop(*ID_COLUMNS, *LEAK_COLUMNS)


def convert_form_inputs(requests: DataFrame) -> DataFrame:
    """Convert the form's Yes/No answers to the 1/0 flags used in customer records."""
    return with_expressions(
        requests, {name: indicator(name, "Yes") for name in FORM_FLAGS}
    )


def select_features(
    inputs: DataFrame, keep: Sequence[str] = (), levels: Levels = STANDARD_LEVELS
) -> DataFrame:
    """Select the columns in ``keep`` followed by the model features. NaN and infinite values become null."""
    return non_finite_as_null(inputs).selectExpr(
        *map(quoted, keep), *aliased(feature_expressions(levels))
    )


def feature_table(
    records: DataFrame, levels: Levels = STANDARD_LEVELS, key: str = "row_no"
) -> DataFrame:
    """Build one row per record with its ``key`` for lineage, the model features and the label."""
    return select_features(records, [key, LABEL], levels).selectExpr(
        key, *feature_names(levels), LABEL
    )


def select_trainable_rows(features: DataFrame, key: str = "row_no") -> DataFrame:
    """Keep labelled rows with complete features and deduplicate them by ``key``."""
    return deduplicate_by_key(features.filter(is_labelled() & is_complete()), key)


def align_columns(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Align ``df`` to a model's feature list: fill missing features with 0 and drop other columns not in ``keep``."""
    feature_exprs = {
        name: quoted(name) if name in df.columns else "0" for name in features
    }
    return df.selectExpr(*map(quoted, keep), *aliased(feature_exprs))
