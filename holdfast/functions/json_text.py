"""Strict parsing of JSON objects with values of any type.

Parsing uses ``from_json``, which cannot distinguish ``42`` from ``"42"`` when reading values as strings. To preserve
the type, a space is inserted before every quote. It is ignored before an opening quote; before a closing quote it
becomes a trailing marker on the string, including keys. This module calls a key or value in that form a token.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    replace,
    size,
    when,
)

from holdfast.functions.sql_text import literal

_STRING_MARKER = " "
# Rewrite escaped backslashes, then escaped quotes, as Unicode escapes so every remaining quote is a string delimiter.
_ESCAPES = {f"\\{character}": f"\\u{ord(character):04x}" for character in ("\\", '"')}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def tokenize_object(text: Column) -> Column:
    """Parse one JSON object into a map of key to value tokens, keeping duplicate keys. Return null for other input.

    The parser stops after the first value, so a sentinel object is appended to detect trailing content: the parser
    only reaches it if nothing follows the input object. Its ``end`` key has no marker, so no key token can match it.
    """
    for old, new in [*_ESCAPES.items(), ('"', _STRING_MARKER + '"')]:
        text = replace(text, lit(old), lit(new))
    parsed = from_json(
        concat(lit("["), text, lit(',{"end":0}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return when(
        (size(parsed) == 2) & map_contains_key(get(parsed, 1), "end"), get(parsed, 0)
    )


def key_token(key: str) -> str:
    return literal(key + _STRING_MARKER)


def is_string(token: str) -> str:
    return f"endswith({token}, '{_STRING_MARKER}')"


def is_number(token: str) -> str:
    """Check whether a token is a JSON number.

    A number starts with a minus sign or a digit, or with a quote if it overflows a double. These characters all sort
    before a colon, while booleans, arrays and objects sort after it.
    """
    return f"({token} < ':' AND NOT {is_string(token)})"


def string_value(token: str) -> str:
    return f"if({is_string(token)}, left({token}, length({token}) - 1), NULL)"


def number_value(token: str) -> str:
    return f"if({is_number(token)}, try_cast({token} AS double), NULL)"
