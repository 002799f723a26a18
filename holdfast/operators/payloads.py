"""Parsing and validation of customer JSON payloads from upstream systems."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit

from holdfast.functions import json_text
from holdfast.functions.features import BALANCE_SALARY_RATIO, FEATURE_INPUTS
from holdfast.functions.sql_text import (
    aliased,
    array_of,
    is_finite,
    literal,
    literals,
    quoted,
)
from holdfast.operators.features import select_features
from holdfast.operators.reshape import with_pushdown_barrier, with_expressions
from holdfast.operators.scaling import Scaler
from holdfast.runtime import checkpointed
from holdfast.schema import INPUTS, NUMERIC_INPUTS, SOURCE_NAMES, TEXT_INPUTS
from holdfast.sources.tables import create_small_df

# The engineered features are built from these, so a payload can't be scored without them.
REQUIRED_INPUTS = ("age", "balance", "estimated_salary")

# Flag columns indicating whether each input's key was present in the payload.
_SENT_FLAG_COLUMNS = {name: f"{name}_sent" for name in INPUTS}


def _any_missing_sql(inputs: Iterable[str]) -> str:
    return f"NOT ({' AND '.join(_SENT_FLAG_COLUMNS[name] for name in inputs)})"


def _parse_json_entries(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``keep`` plus ``keys`` and ``tokens`` arrays in reverse entry order (null for non-object payloads)."""
    entries = payloads.withColumn(
        "object", json_text.tokenize_object(col("payload"))
    ).selectExpr(
        *map(quoted, keep),
        "reverse(map_keys(object)) AS keys",
        "reverse(map_values(object)) AS tokens",
    )
    return with_pushdown_barrier(entries, ["keys", "tokens"])


def parse_payloads(payloads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``keep``, ``is_object``, the parsed inputs (null if absent, mistyped or non-finite) and presence flags."""
    key_indices = [
        f"int(array_position(keys, {json_text.key_token(SOURCE_NAMES[name])})) - 1"
        for name in INPUTS
    ]
    numbers = f"transform(picked, token -> {json_text.number_value('token')})"
    inputs, presence_flags = {}, {}
    for index, name in enumerate(INPUTS):
        inputs[name] = (
            json_text.string_value(f"picked[{index}]")
            if name in TEXT_INPUTS
            else f"numbers[{index}]"
        )
        presence_flags[_SENT_FLAG_COLUMNS[name]] = f"places[{index}] >= 0"
    return (
        _parse_json_entries(payloads, keep)
        .selectExpr("*", f"array({', '.join(key_indices)}) AS places")
        .selectExpr("*", "transform(places, place -> get(tokens, place)) AS picked")
        .selectExpr(
            "*",
            f"transform({numbers}, number -> if({is_finite('number')}, number, NULL)) AS numbers",
        )
        .selectExpr(
            *map(quoted, keep),
            "keys IS NOT NULL AS is_object",
            *aliased(inputs),
            *aliased(presence_flags),
        )
    )


def prepare_scoring_inputs(payloads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``keep``, a validation ``status`` and the inputs, defaulting absent optional numeric inputs to 0.

    The status is ``malformed``, ``missing_key``, ``bad_value`` or ``scored``. Only ``scored`` yields complete features.
    """
    has_invalid_number = " OR ".join(
        f"({_SENT_FLAG_COLUMNS[name]} AND {name} IS NULL)" for name in NUMERIC_INPUTS
    )
    status = f"""CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN {_any_missing_sql(REQUIRED_INPUTS)} THEN 'missing_key'
        WHEN {has_invalid_number} OR ({is_finite(BALANCE_SALARY_RATIO)}) IS NOT TRUE THEN 'bad_value'
        ELSE 'scored' END"""
    filled = {
        name: f"if({_SENT_FLAG_COLUMNS[name]}, {name}, 0)"
        for name in NUMERIC_INPUTS
        if name not in REQUIRED_INPUTS
    }
    return with_expressions(
        parse_payloads(payloads, keep), {**filled, "status": status}
    ).selectExpr(*map(quoted, keep), "status", *INPUTS)


def align_features(
    payloads: DataFrame, keep: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Return one row per JSON object and scaler feature, with its ``feature_value`` and ``scaled_value``.

    Features that have an absent input or aren't model features are set to 0 and flagged ``was_filled``.
    """
    names = list(scaler.centers)
    passthrough_columns = [*keep, *_SENT_FLAG_COLUMNS.values()]
    features = select_features(
        parse_payloads(payloads, keep).filter("is_object"), passthrough_columns
    )
    fill_flags = [
        _any_missing_sql(FEATURE_INPUTS[name]) if name in FEATURE_INPUTS else "true"
        for name in names
    ]
    values = [name if name in FEATURE_INPUTS else "0" for name in names]
    centers = array_of([literal(scaler.centers[name]) for name in names], "double")
    scales = array_of([literal(scaler.spreads[name]) for name in names], "double")
    return (
        features.selectExpr("*", f"{array_of(values, 'double')} AS values")
        .selectExpr(
            "*", f"posexplode({array_of(fill_flags, 'boolean')}) AS (place, was_filled)"
        )
        .selectExpr("*", "if(was_filled, 0, values[place]) AS feature_value")
        .selectExpr(
            *map(quoted, keep),
            f"{array_of(map(literal, names), 'string')}[place] AS feature",
            "feature_value",
            "was_filled",
            f"(feature_value - {centers}[place]) / {scales}[place] AS scaled_value",
        )
    )


def _last_entry_per_key(payloads: DataFrame) -> DataFrame:
    """Explode each object into one row per key with its last ``token``, plus a null-key row for counting objects."""
    return (
        _parse_json_entries(payloads)
        .selectExpr("*", "posexplode(array_append(keys, string(NULL))) AS (place, key)")
        .filter("key IS NULL OR array_position(keys, key) = place + 1")
        .selectExpr(
            f"{json_text.string_value('key')} AS key_name",
            "get(tokens, place) AS token",
        )
    )


def audit_payload_keys(payloads: DataFrame) -> DataFrame:
    """Count how often each expected or observed top-level key is present, absent, null or of the wrong type."""
    numeric_keys = [SOURCE_NAMES[name] for name in NUMERIC_INPUTS]
    text_keys = [SOURCE_NAMES[name] for name in TEXT_INPUTS]
    has_valid_type = f"""CASE
        WHEN key_name IN ({literals(numeric_keys)}) THEN {json_text.is_number("token")}
        WHEN key_name IN ({literals(text_keys)}) THEN {json_text.is_string("token")} END"""
    observed = _last_entry_per_key(payloads).withColumn("sent", lit(True))
    expected = create_small_df(
        payloads.sparkSession,
        [(name, None, False) for name in numeric_keys + text_keys],
        "key_name string, token string, sent boolean",
    )
    counts = checkpointed(
        observed.unionByName(expected)
        .groupBy("key_name")
        .agg(
            count_if("sent").alias("n_present"),
            count_if(col("sent") & isnull("token")).alias("n_null"),
            count_if(~expr(has_valid_type)).alias("n_wrong_type"),
        )
    )
    n_objects = (
        counts.filter("key_name IS NULL")
        .agg(coalesce(F.sum("n_present"), lit(0)))
        .scalar()
    )
    return counts.filter("key_name IS NOT NULL").select(
        "key_name",
        col("key_name").isin(numeric_keys + text_keys).alias("expected"),
        "n_present",
        (n_objects - col("n_present")).alias("n_absent"),
        "n_null",
        "n_wrong_type",
    )
