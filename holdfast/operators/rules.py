"""Row-level validation rules: range checks for numeric fields and allowed values for text fields."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, expr, inline

from holdfast.functions.sql_text import literal, literals, quoted, struct_array, sum_of
from holdfast.runtime import collect_at_most
from holdfast.schema import TABLE_SCHEMAS

MAX_RULES = 10_000


@dataclass(frozen=True)
class FieldRule:
    """Inclusive bounds for a numeric field, or the allowed values of a text field. ``None`` means no constraint.

    Each check returns a SQL predicate. Missing values (null or NaN) match only ``missing`` and ``broken``.
    """

    name: str
    field: str
    kind: str
    min_value: float | None = None
    max_value: float | None = None
    allowed: Sequence[str] | None = None

    def missing(self) -> str:
        return f"{self._value} IS NULL"

    def below(self) -> str:
        return self._beyond("<", self.min_value)

    def above(self) -> str:
        return self._beyond(">", self.max_value)

    def not_allowed(self) -> str:
        if self.kind != "string" or self.allowed is None:
            return "false"
        return (
            f"{self._value} NOT IN ({literals(self.allowed)})"
            if self.allowed
            else f"{self._value} IS NOT NULL"
        )

    def invalid(self) -> str:
        return f"({self.below()} OR {self.above()} OR {self.not_allowed()})"

    def broken(self) -> str:
        return f"({self.missing()} OR {self.invalid()})"

    @property
    def _value(self) -> str:
        return (
            f"nanvl({quoted(self.field)}, NULL)"
            if self.kind == "double"
            else quoted(self.field)
        )

    def _beyond(self, operator: str, bound: float | None) -> str:
        if self.kind == "string" or bound is None or math.isnan(bound):
            return "false"
        return f"{self._value} {operator} {literal(bound)}"


RuleCheck = Callable[[FieldRule], str]


def load_rules(rules: DataFrame, table: str, fields: Sequence[str]) -> list[FieldRule]:
    """Load the rules for the given fields of a table, sorted by name."""
    matching_rules = rules.filter(
        f"applies_to = {literal(table)} AND field_name IN ({literals(fields)})"
    )
    rows = collect_at_most(matching_rules, MAX_RULES, f"rules for {table}")
    return [
        FieldRule(
            name=row.rule_name,
            field=row.field_name,
            kind=TABLE_SCHEMAS[table][row.field_name],
            min_value=row.min_value,
            max_value=row.max_value,
            allowed=(
                None
                if row.allowed is None
                else [value for value in row.allowed if value is not None]
            ),
        )
        for row in sorted(rows, key=lambda row: row.rule_name)
    ]


def count_violations(
    df: DataFrame,
    rules: Sequence[FieldRule],
    checks: Mapping[str, RuleCheck],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and a violation count for each of ``checks``, per group and rule, in a single pass."""
    per_rule = struct_array(
        {
            "rule_name": literal(rule.name),
            "field_name": literal(rule.field),
            **{name: f"count_if({check(rule)})" for name, check in checks.items()},
        }
        for rule in rules
    )
    # Cast explicitly so the array has an element type even when there are no rules.
    fields = ", ".join(
        [
            "rule_name string",
            "field_name string",
            *[f"{name} bigint" for name in checks],
        ]
    )
    counts = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        expr(per_rule).cast(f"array<struct<{fields}>>").alias("per_rule"),
    )
    return counts.select(*by, "n_rows", inline("per_rule")).select(
        *by, "rule_name", "field_name", "n_rows", *checks
    )


def failed_rule_columns(rules: Sequence[FieldRule]) -> dict[str, Column]:
    """Build the ``failed_rules`` (comma-separated rule names, in rule order) and ``n_failed`` columns."""
    failed_names = [
        f"if({rule.broken()}, {literal(rule.name)}, NULL)" for rule in rules
    ]
    return {
        "failed_rules": concat_ws(",", *map(expr, failed_names)),
        "n_failed": expr(sum_of([f"int({rule.broken()})" for rule in rules])),
    }
