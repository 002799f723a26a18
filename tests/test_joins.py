import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from holdfast.operators import joins
from holdfast.operators.joins import lookup_join
from tests.support import assert_same_rows, executed_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the join keys are 0 and another third are null."""
    return spark.range(0, 9000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 9000, 2).selectExpr("id AS key", "string(id) AS name")


def test_small_lookup_is_broadcast(rows, lookup):
    plan = executed_plan(lookup_join(rows, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_is_shuffled_and_matches_plain_join(
    rows, lookup, as_if_large, how
):
    joined_df = lookup_join(rows, lookup, ["key"], how)
    plan = executed_plan(joined_df)
    assert "Broadcast" not in plan and "Sort" not in plan
    assert_same_rows(joined_df, rows.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_oversized_lookup_partitions_use_sort_merge_join(
    rows, lookup, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "HASHED_BYTES", 1000)
    joined_df = lookup_join(rows, lookup, ["key"], how)
    plan = executed_plan(joined_df)
    assert "SortMergeJoin" in plan and "HashJoin" not in plan
    assert_same_rows(joined_df, rows.join(lookup, "key", how))


def test_skewed_keys_are_spread_across_partitions(
    rows, lookup, as_if_large, uncoalesced
):
    partition_counts_df = (
        lookup_join(rows, lookup, ["key"])
        .groupBy("key", "name", spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1500
