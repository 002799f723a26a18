"""Model feature definitions, shared by training and scoring to prevent training-serving skew.

Category levels are passed in, never inferred from the current data, so a customer gets the same features whether
scored individually or in any batch.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from holdfast.functions.sql_text import is_finite, literal, quoted
from holdfast.schema import LABEL, NUMERIC_INPUTS

Levels = Mapping[str, Sequence[str]]

# Bin edges and labels for the age groups. Each bin includes its upper edge and excludes its lower edge.
AGE_EDGES = (18, 30, 45, 60, 100)
AGE_GROUPS = ("18-30", "31-45", "46-60", "60+")

# Levels of each category. The first is the reference level and has no indicator column.
STANDARD_LEVELS = {
    "geography": ("France", "Germany", "Spain"),
    "gender": ("Female", "Male"),
    "card_type": ("DIAMOND", "GOLD", "PLATINUM", "SILVER"),
    "age_group": AGE_GROUPS,
}


def normalize_name(text: str) -> str:
    return re.sub("[^a-z0-9]+", "_", text.lower().replace("+", "_plus"))


def _indicators(levels: Levels) -> dict[str, tuple[str, str]]:
    """Map each indicator's feature name to its category and level.

    Names are normalized, so levels that differ only in case or punctuation get a numeric suffix to avoid collisions.
    """
    indicators = {}
    for category, values in levels.items():
        for position, level in enumerate(values[1:], 2):
            name = normalize_name(f"{category}_{level}")
            indicators[f"{name}__{position}" if name in indicators else name] = (
                category,
                level,
            )
    return indicators


# Numeric features precede the indicators in feature order. Unlike indicators, they can be null.
NUMERIC_FEATURES = (*NUMERIC_INPUTS, "has_zero_balance", "balance_salary_ratio")
# The input columns each feature is derived from, in feature order.
FEATURE_INPUTS = {
    **{name: (name,) for name in NUMERIC_INPUTS},
    "has_zero_balance": ("balance",),
    "balance_salary_ratio": ("balance", "estimated_salary"),
    **{
        name: ("age" if category == "age_group" else category,)
        for name, (category, _) in _indicators(STANDARD_LEVELS).items()
    },
}
MODEL_FEATURES = tuple(FEATURE_INPUTS)


def feature_names(levels: Levels = STANDARD_LEVELS) -> tuple[str, ...]:
    return (*NUMERIC_FEATURES, *_indicators(levels))


def right_closed_bin(value: str, edges: Sequence[float], labels: Sequence[str]) -> str:
    """Return the label of the ``(low, high]`` bin containing the value, or null if it is out of range."""
    bins = [
        f"WHEN {value} <= {high} THEN {literal(label)}"
        for high, label in zip(edges[1:], labels, strict=True)
    ]
    return f"CASE WHEN {value} <= {edges[0]} THEN NULL {' '.join(bins)} END"


def indicator(value: str, level: str | int) -> str:
    """Build an expression that is 1 if the value equals the level and 0 if it differs or is null."""
    return f"if({value} = {literal(level)}, 1, 0)"


AGE_GROUP = right_closed_bin("age", AGE_EDGES, AGE_GROUPS)
HAS_ZERO_BALANCE = indicator("balance", 0)
# Adding 1 avoids division by zero for a salary of 0; a salary of -1 yields null.
BALANCE_SALARY_RATIO = "try_divide(balance, estimated_salary + 1)"


def indicator_expressions(levels: Levels) -> dict[str, str]:
    """Build the indicator expressions, in feature order, from the string input columns and ``age``."""
    return {
        name: indicator(
            AGE_GROUP if category == "age_group" else quoted(category), level
        )
        for name, (category, level) in _indicators(levels).items()
    }


def feature_expressions(levels: Levels = STANDARD_LEVELS) -> dict[str, str]:
    """Build the expressions for all model features, in feature order. Numeric inputs must be finite or null."""
    return {
        **{name: name for name in NUMERIC_INPUTS},
        "has_zero_balance": HAS_ZERO_BALANCE,
        "balance_salary_ratio": BALANCE_SALARY_RATIO,
        **indicator_expressions(levels),
    }


def is_complete(features: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Check whether all features in a row are finite, making it valid model input."""
    return expr(" AND ".join(is_finite(quoted(name)) for name in features))


def is_labelled() -> Column:
    return expr(f"{LABEL} IN (0, 1)")
