"""Strict parsing of a single CSV line.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``1d`` or ``Infinity``. Ingestion jobs that
must quarantine such lines need these stricter expressions.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from holdfast.functions.sql_text import literal, literals

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_NON_NUMERIC_PATTERN = "[^0-9+.eE-]"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quote is unclosed or text follows a closing quote."""
    terminated = concat(line, lit(","))
    quoted_fields = regexp_extract_all(terminated, lit(rf"\G({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD}),)*+\z"),
        transform(quoted_fields, _unquote),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:(?:{_FIELD}),)*+"(?:[^"]++|"")*+\z')


def strip_zero_fraction(expression: str) -> str:
    """Strip an all-zero fractional part, e.g. ``41.0`` becomes ``41``."""
    return f"regexp_replace({expression}, '(?<=[0-9])[.]0*$', '')"


def null_if_missing(field: str) -> str:
    return f"if({field} IN ({literals(MISSING_TOKENS)}), NULL, {field})"


def has_only_numeric_chars(expressions: Iterable[str]) -> str:
    """Check that values contain only digits, signs, decimal points and exponents, so a cast accepts only numbers."""
    return f"concat_ws('', {', '.join(expressions)}) NOT RLIKE {literal(_NON_NUMERIC_PATTERN)}"
