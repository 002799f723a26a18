"""Tests for the ordering operators that avoid sorting whole groups, using a plain sort as the reference."""

import math
import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from holdfast.operators import order_statistics
from holdfast.operators.order_statistics import (
    exact_quantiles,
    first_n_distinct_by_key,
    values_at_ranks,
)
from holdfast.operators.ordering import with_running_totals, with_row_number, with_lag
from holdfast.operators.thresholds import select_top_fraction
from holdfast.sources.tables import create_small_df

_rng = random.Random(0)
ROWS = [
    (
        _rng.choice(["hot", "warm", f"rare {_rng.randint(1, 150)}"]),
        _rng.choice([0.5, _rng.random()]),
        key,
        key % 4,
    )
    for key in range(900)
]
GROUPS = [list(rows) for _, rows in groupby(sorted(ROWS), key=lambda row: row[0])]


@pytest.fixture(params=[1, 3, 40], ids="{}_slices".format)
def table(spark, request, session_setting, uncoalesced):
    session_setting("spark.sql.shuffle.partitions", str(request.param))
    return create_small_df(
        spark, ROWS, "name string, score double, key int, amount int"
    )


def test_running_totals(table):
    expected = [
        (*row, running_total, sum(group_row[3] for group_row in rows))
        for rows in GROUPS
        for row, running_total in zip(
            rows, accumulate(row[3] for row in rows), strict=True
        )
    ]
    assert (
        sorted(
            with_running_totals(table, ["name"], ["score", "key"], ["amount"]).collect()
        )
        == expected
    )


def test_row_number_filters_by_position_predicate(table):
    first_half_df = with_row_number(
        table, ["name"], ["score", "key"], lambda offset, _, size: offset * 2 < size
    )
    expected = [
        (*row, rank)
        for rows in GROUPS
        for rank, row in enumerate(rows[: math.ceil(len(rows) / 2)], 1)
    ]
    assert sorted(first_half_df.collect()) == expected


def test_lag_returns_previous_value_in_group(table):
    expected = [
        (*row, rows[index - 1][3] if index else None)
        for rows in GROUPS
        for index, row in enumerate(rows)
    ]
    assert (
        sorted(with_lag(table, ["name"], ["score", "key"], "amount").collect())
        == expected
    )


def test_top_fraction_row_count_avoids_floating_point_error(table):
    top_rows = sorted(ROWS, key=lambda row: (-row[1], row[2]))[:63]
    actual = (
        select_top_fraction(table, "score", "key", 0.07).orderBy("priority").collect()
    )
    assert actual == [(*row, rank) for rank, row in enumerate(top_rows, 1)]


def test_skewed_group_is_spread_across_partitions(spark, uncoalesced):
    ranked_df = with_row_number(
        spark.range(20_000).withColumn("name", lit("hot")), ["name"], ["id"]
    )
    partition_counts = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count_if(col("position") == col("id") + 1))
        .collect()
    )
    assert sum(row[1] for row in partition_counts) == 20_000
    assert max(row[1] for row in partition_counts) < 5_000


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [-(2**63), 2**63 - 1, *range(2**62, 2**62 + 40), *[7] * 40]),
        (
            "double",
            [
                -1.7e308,
                1.7e308,
                5e-324,
                1e-323,
                *[0.0] * 9,
                *[1 + step * 2**-52 for step in range(60)],
            ],
        ),
    ],
)
def test_values_at_ranks_handles_extreme_ranges(spark, monkeypatch, kind, values):
    monkeypatch.setattr(order_statistics, "CELLS", 8)
    df = create_small_df(
        spark, [(value, None) for value in values], f"filled {kind}, blank {kind}"
    )
    actual = values_at_ranks(
        df, lambda size: [0, *range(1, size + 1, 11), size, size + 1]
    )
    assert actual["filled"] == (len(values), [*sorted(values)[::11], max(values)])
    assert actual["blank"] == (0, [])


def test_exact_quantiles_interpolate_and_ignore_non_finite_values(spark):
    values = np.random.default_rng(0).lognormal(0, 4, 3000).round(2)
    quantiles = [0, 0.25, 0.5, 0.999, 1]
    df = create_small_df(
        spark,
        [(value,) for value in [*values, None, math.nan, -math.inf]],
        "value double",
    )
    assert exact_quantiles(df, ["value"], quantiles)["value"] == pytest.approx(
        np.quantile(values, quantiles)
    )


def test_first_n_distinct_handles_heavily_duplicated_keys(spark):
    df = create_small_df(
        spark, [(key,) for key in [9, 4, *[1] * 100, *[2] * 100, 3]], "key int"
    )
    assert [row.key for row in first_n_distinct_by_key(df, "key", 4).collect()] == [
        1,
        2,
        3,
        4,
    ]
