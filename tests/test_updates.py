"""Tests for keyed table upserts and the customer tables built on them."""

import random

import pytest
from pyspark.sql.functions import isnull

from holdfast.errors import HoldfastError
from holdfast.functions.features import MODEL_FEATURES
from holdfast.plans.common_sql import features, linear_scores
from holdfast.plans.updates import merge_record_updates, rescore_changed_customers
from holdfast.plans.updates_sql import MERGE_RECORD_UPDATES, RESCORE_CHANGED_CUSTOMERS
from holdfast.sources.customer_table import CustomerTable
from holdfast.sources.folder import Folder
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import create_small_df
from tests import odd_data
from tests.support import (
    SimulatedCrash,
    query_duckdb,
    assert_same_rows,
    inject_write_failure,
    read_parquet_output,
    write_tables,
)


def upsert(table: KeyedTable, changes: dict, version: int | None = None) -> None:
    """Upsert key-value pairs into ``table``. A value of ``None`` deletes its key."""
    changes_df = create_small_df(
        table.folder.spark, changes.items(), "key int, value int"
    )
    table.upsert(changes_df, version, remove_if=isnull("value"))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(Folder(spark, str(tmp_path)), ["key"], compact_after=3)


def test_each_version_matches_reference_dict(table, tmp_path):
    rng, history = random.Random(0), [{}]
    for _ in range(6):
        changes = {
            rng.randint(1, 8): rng.choice([None, rng.randint(1, 99)]) for _ in range(6)
        }
        upsert(table, changes)
        history.append(
            {key: value for key, value in {**history[-1], **changes}.items() if value}
        )
    assert [dict(table.read(version).collect()) for version in range(6)] == history[1:]
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_single_key_lookup_and_compaction_touch_only_one_bucket(spark, tmp_path):
    table = KeyedTable(
        Folder(spark, str(tmp_path)), ["key"], buckets=8, compact_after=2
    )
    upsert(table, dict.fromkeys(range(100), 0))
    for value in (1, None, 3):
        upsert(table, {5: value})
    matched_df = KeyedTable(table.folder, ["key"]).find(
        create_small_df(spark, [(5,)], "key int")
    )
    [compacted_dir] = tmp_path.glob("0000000002-snapshot/bucket=*")
    assert matched_df.collect() == [(5, 3)] and {
        path.split("/")[-2] for path in matched_df.inputFiles()
    } == {compacted_dir.name}
    assert dict(table.read().collect()) == dict.fromkeys(range(100), 0) | {5: 3}
    assert dict(table.read(2).collect()) == dict.fromkeys(set(range(100)) - {5}, 0)


def test_ignores_uncommitted_version_and_skips_replayed_version(table, monkeypatch):
    upsert(table, {1: 10})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "-changes")
        upsert(table, {1: 11, 2: 20}, version=1)
    assert table.read().collect() == [(1, 10)]
    upsert(table, {1: 12}, version=1)
    upsert(table, {1: 13}, version=1)
    assert table.read().collect() == [(1, 12)]


@pytest.fixture
def deliveries(tmp_path):
    """Return a data directory with the newer half of the updates, and the older half to use as late data."""
    tables = odd_data.tables()
    updates = sorted(tables["record_updates"], key=lambda update: update["changed_at"])
    older = updates[: len(updates) // 2]
    newer = updates[len(updates) // 2 :]
    return write_tables(tmp_path / "data", **{**tables, "record_updates": newer}), older


def test_late_and_duplicate_updates_preserve_latest_state(spark, deliveries, tmp_path):
    (data_dir, late_updates), out_dir = deliveries, tmp_path / "out"
    merge_record_updates(spark, data_dir, out_dir)
    merged_df = merge_record_updates(
        spark,
        write_tables(tmp_path / "late", churn_records=[], record_updates=late_updates),
        out_dir,
    )
    assert_same_rows(
        merged_df,
        query_duckdb(
            write_tables(data_dir, record_updates=late_updates), MERGE_RECORD_UPDATES
        ),
    )

    files_before = sorted(out_dir.rglob("*"))
    merge_record_updates(spark, data_dir, out_dir)
    assert sorted(out_dir.rglob("*")) == files_before


def test_incremental_rescoring_matches_full_rebuild(
    spark, deliveries, tmp_path, monkeypatch
):
    (data_dir, late_updates), out_dir = deliveries, tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "customer_scores/0000000001")
        rescore_changed_customers(spark, data_dir, out_dir)
    write_tables(data_dir, record_updates=late_updates)
    score_changes = rescore_changed_customers(spark, data_dir, out_dir).toArrow()
    assert_same_rows(score_changes, query_duckdb(data_dir, RESCORE_CHANGED_CUSTOMERS))

    rebuild_sql = linear_scores(
        features(f"({MERGE_RECORD_UPDATES})", "customer_id"), "customer_id"
    )
    expected = query_duckdb(
        data_dir,
        f"SELECT *, round(probability, 4) AS churn_probability FROM {rebuild_sql}",
    )
    for name, columns in {
        "customer_features": MODEL_FEATURES,
        "customer_scores": ["churn_probability"],
    }.items():
        current_df = (
            CustomerTable(Folder(spark, str(out_dir / name)))
            .current()
            .select("customer_id", *columns)
        )
        assert_same_rows(current_df, expected.select(current_df.columns))
    rescored = read_parquet_output(out_dir / "customer_scores/0000000001-changes")
    assert_same_rows(
        rescored.select(["customer_id"]), score_changes.select(["customer_id"])
    )

    files_before = sorted(out_dir.rglob("*"))
    rescore_changed_customers(spark, data_dir, out_dir)
    assert sorted(out_dir.rglob("*")) == files_before
    with pytest.raises(HoldfastError, match="another model"):
        rescore_changed_customers(
            spark,
            write_tables(data_dir, saved_linear_model=[("new", 1.0, 1.0, 1.0)]),
            out_dir,
        )
