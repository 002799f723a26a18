"""Helpers for building Spark SQL expression strings.

Every ``Column`` operation is a call into the JVM, and a table with twenty columns can easily require thousands.
Expressions repeated for each column are therefore built as SQL strings, which need only a single call.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a string, bigint or double literal. Strings may come from data and are escaped against SQL injection."""
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"{value}L" if isinstance(value, int) else f"double('{float(value)!r}')"


def literals(values: Iterable[str | int | float]) -> str:
    return ", ".join(map(literal, values))


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """Convert named expressions to aliased SQL strings for ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def as_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased Columns for ``select`` and ``agg``."""
    return [expr(expression) for expression in aliased(expressions)]


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array expression with elements of type ``element_type``, even if the array is empty."""
    return f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)"


def struct_array(rows: Iterable[Mapping[str, str]]) -> str:
    return (
        "array(" + ", ".join(f"struct({', '.join(aliased(row))})" for row in rows) + ")"
    )


def sum_of(terms: Sequence[str]) -> str:
    """Sum terms as a balanced tree. Chaining a few hundred additions would overflow the stack in Spark's analyzer."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    return f"({sum_of(terms[: len(terms) // 2])} + {sum_of(terms[len(terms) // 2 :])})"


def is_finite(value: str) -> str:
    """Build a predicate that is false for +/-infinity and NaN (which Spark sorts above infinity), and null for null."""
    return f"abs(double({value})) < double('inf')"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
