"""Tests for the what-if operations that run once per customer and scenario."""

import math

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.functions.risk import round_probability
from holdfast.operators.what_if import expand_scenarios
from holdfast.plans.scoring import what_if_risk_curves
from holdfast.sources.tables import create_small_df


def test_plan_avoids_string_parsing_interpreted_expressions_and_string_group_keys(
    spark, odd_dir
):
    plan = (
        what_if_risk_curves(spark, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "cast(setting" not in plan and "forall(" not in plan
    assert "hashpartitioning(setting_no" in plan


def test_each_scenario_changes_only_its_column(spark):
    df = create_small_df(spark, [(1, "a", 0.5)], "n int, word string, share double")
    scenarios_df = expand_scenarios(
        df, {"n": (7, "many"), "word": ("7",), "share": (2,)}
    )
    assert sorted(
        scenarios_df.select("column_name", "setting", *df.columns).collect()
    ) == [
        ("n", "7", 7, "a", 0.5),
        ("n", "many", None, "a", 0.5),
        ("share", "2", 1, "a", 2.0),
        ("word", "7", 1, "7", 0.5),
    ]


def test_round_probability_matches_spark_round_at_and_near_ties(spark):
    near_ties_expr = "explode(transform(array(0D, 1e-16, -1e-16, 2e-7, -2e-7, 3e-5), gap -> id / 20000 + gap)) AS p"
    edge_cases_df = create_small_df(
        spark,
        [(p,) for p in (None, math.nan, math.inf, -0.0, -0.00005, 1e305)],
        "p double",
    )
    values_df = spark.range(20_001).selectExpr(near_ties_expr).union(edge_cases_df)
    actual = round_probability(col("p")).cast("string")
    expected = F.round("p", 4).cast("string")
    assert values_df.filter(~actual.eqNullSafe(expected)).isEmpty()
