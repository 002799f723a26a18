"""What-if scenarios that vary one customer field at a time over its allowed values."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame

from holdfast.functions.features import STANDARD_LEVELS
from holdfast.functions.sql_text import literal, quoted, struct_array
from holdfast.operators.reshape import inline_rows, unique_column_name, with_expressions
from holdfast.schema import TEXT_INPUTS

# Allowed values of the form's low-cardinality fields.
FORM_CHOICES = {
    "age": range(18, 101),
    "tenure": range(16),
    "num_of_products": range(1, 5),
    "satisfaction_score": range(1, 6),
    "has_cr_card": (0, 1),
    "is_active_member": (0, 1),
    **{name: STANDARD_LEVELS[name] for name in TEXT_INPUTS},
}


def _build_scenarios(choices: Mapping[str, Sequence]) -> list[dict[str, str]]:
    return [
        {"column_name": literal(name), "setting": literal(str(value))}
        for name in choices
        for value in choices[name]
    ]


def expand_scenarios(df: DataFrame, choices: Mapping[str, Sequence]) -> DataFrame:
    """Explode each row into one row per ``column_name`` and ``setting``, overriding that column, without a shuffle.

    ``setting_no`` identifies the pair, and is cheaper to carry and to group by.
    """
    dtypes = dict(df.select(*choices).dtypes)
    scenarios = _build_scenarios(choices)
    # Also emit each setting as a constant of its column's type to avoid parsing it for every row.
    typed_columns = {
        dtype: unique_column_name(df, f"setting_{i}")
        for i, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    rows = [
        {
            **scenario,
            "setting_no": str(scenarios.index(scenario)),
            **{
                column: f"try_cast({scenario['setting']} AS {dtype})"
                for dtype, column in typed_columns.items()
            },
        }
        for scenario in scenarios
    ]
    index_ranges = pairwise(accumulate(map(len, choices.values()), initial=0))
    overrides = {
        name: f"if(setting_no >= {start} AND setting_no < {end}, {typed_columns[dtype]}, {quoted(name)})"
        for (name, dtype), (start, end) in zip(
            dtypes.items(), index_ranges, strict=True
        )
    }
    return with_expressions(df.select("*", inline_rows(rows)), overrides).drop(
        *typed_columns.values()
    )


def with_scenario_labels(
    scenarios_df: DataFrame, choices: Mapping[str, Sequence]
) -> DataFrame:
    """Replace ``setting_no`` with ``column_name`` and ``setting`` as the leading columns."""
    labels_expr = (
        f"inline(array({struct_array(_build_scenarios(choices))}[setting_no]))"
    )
    return scenarios_df.selectExpr(labels_expr, "*").drop("setting_no")
