"""Tests for row-level expressions. All input strings, including malformed ones, are synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, unix_seconds

from holdfast.functions.csv_text import split_fields
from holdfast.functions.numeric import floor_div
from holdfast.functions.risk import assessment_columns, display_columns
from holdfast.functions.sql_text import literal, quoted
from holdfast.functions.utc import utc_day, utc_hour, utc_month
from holdfast.operators.payloads import parse_payloads
from holdfast.sources.tables import create_small_df


def evaluate(spark, expression, values, dtype):
    df = create_small_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "\\",
        "\\u0041",
        "' OR 1=1 --",
        "${spark.app.name}",
        "%_\n\t",
        "\U0001f30d",
    ]
    values += [0, -(2**63), 2**63 - 1, 0.1, 5e-324, -1.7e308, math.inf]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_support_special_characters(spark):
    name = "a `b`.c+"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [0, 6, 7, -1, -7, -8, 2**62 + 1]
    assert evaluate(spark, lambda value: floor_div(value, 7), values, "bigint") == [
        value // 7 for value in values
    ]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    rows = [
        [
            "".join(rng.choices('a," é', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, split_fields, buffer.getvalue().splitlines(), "string") == rows
    )


def test_split_fields_rejects_only_malformed_quoting(spark):
    expected = {
        '"open,1': None,
        '"a"b,1': None,
        '1,"a" ': None,
        '"""': None,
        'a"b, "c': ['a"b', ' "c'],
    }
    assert evaluate(spark, split_fields, expected, "string") == list(expected.values())


def test_payload_is_object_flag_matches_strict_json_parser(spark):
    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    valid = (
        '{"Age": -4.5e1, "a\\"b": [null, {"c": "\\\\"}], "Gender": "Male", "x": true}'
    )
    mutated = [
        valid[:pos]
        + rng.choice(["", *"\"\\,:{}[] 0~'"])
        + valid[pos + rng.randint(0, 1) :]
        for pos in range(len(valid) + 1)
        for _ in range(12)
    ]
    texts = [
        *mutated,
        '{"Age": NaN}',
        '{"Age": 01}',
        '{"a": "\n"}',
        '{}, {"end": 0}]',
        "{} // note",
    ]
    parsed_df = parse_payloads(
        create_small_df(spark, [(text,) for text in texts], "payload string"),
        ["payload"],
    )
    assert {row.payload: row.is_object for row in parsed_df.collect()} == {
        text: is_object(text) for text in texts
    }


@pytest.mark.parametrize(
    ("value", "age"),
    [
        ("41", 41.0),
        ("4.15e1", 41.5),
        ("1" + "0" * 30, 1e30),
        ("1e999", None),
        ('"41"', None),
        ("true", None),
    ],
)
def test_numeric_fields_accept_only_finite_json_numbers(spark, value, age):
    row = parse_payloads(
        create_small_df(spark, [(f'{{"Age": 1, "Age": {value}}}',)], "payload string"),
        [],
    ).first()
    assert (row.age, row.age_sent, row.tenure_sent) == (age, True, False)


def test_risk_tier_uses_rounded_probability_and_prediction_uses_unrounded(spark):
    expected = {
        None: (None, None, "unscored", None, None, None),
        0.29994: (0.2999, 0, "low", "Likely to stay", 30.0, None),
        0.29996: (0.3, 0, "medium", "Likely to stay", 30.0, "worth monitoring"),
        0.5: (0.5, 0, "medium", "Likely to stay", 50.0, "worth monitoring"),
        0.50001: (0.5, 1, "medium", "Likely to churn", 50.0, "worth monitoring"),
        0.6: (0.6, 1, "high", "Likely to churn", 60.0, "recommend proactive outreach"),
    }
    scores_df = create_small_df(
        spark, [(probability,) for probability in expected], "probability double"
    )
    assessed_df = scores_df.withColumns(
        assessment_columns(col("probability"))
    ).withColumns(display_columns())
    assert {row[0]: row[1:] for row in assessed_df.collect()} == expected


def test_timestamps_truncate_in_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    hours = [
        ts.replace(minute=0, second=0, microsecond=0).timestamp() for ts in timestamps
    ]
    assert (
        evaluate(spark, lambda ts: unix_seconds(utc_hour(ts)), timestamps, "timestamp")
        == hours
    )
    assert evaluate(spark, utc_day, timestamps, "timestamp") == [
        date(2025, 1, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, utc_month, timestamps, "timestamp") == [
        date(2025, 1, 1),
        date(1969, 12, 1),
    ]
