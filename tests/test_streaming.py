"""Tests for streaming jobs with incremental, out-of-order and duplicate input, and for crash recovery."""

import pytest
from holdfast.plans.ingest_sql import INGEST_RAW_CSV
from holdfast.plans.scoring import assess_form_requests
from holdfast.sources.tables import read_table
from holdfast.streaming import records, records_sql, scores
from tests import odd_data
from tests.odd_data import at
from tests.support import (
    query_duckdb,
    assert_same_rows,
    read_parquet_output,
    write_tables,
)


def seed_first_third(base_dir, table_name: str) -> tuple[str, list, list]:
    """Write the test data with only a third of one table. Return the data directory and the other two thirds."""
    tables = odd_data.tables()
    first, second, third = (tables[table_name][start::3] for start in range(3))
    return write_tables(base_dir, **{**tables, table_name: first}), second, third


def remove_checkpoint_commit(out_dir, batch_id: int) -> None:
    """Delete a micro-batch's checkpoint commit to simulate a crash between the write and the commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (out_dir / "checkpoint/commits" / name).unlink()


def test_late_score_can_retract_and_restore_alert(spark, tmp_path):
    def process_score(score_id: int, hour: int, probability: float) -> dict:
        data_dir = write_tables(
            tmp_path, past_scores=[(score_id, "model", 1, at(hour), probability, None)]
        )
        alerts_df = scores.stream_high_risk_alerts(spark, data_dir, tmp_path / "out")
        return {row.score_id: row.previous_probability for row in alerts_df.collect()}

    assert process_score(score_id=1, hour=9, probability=0.9) == {1: None}
    assert process_score(score_id=2, hour=1, probability=0.6) == {2: None}
    assert process_score(score_id=3, hour=5, probability=0.2) == {2: None, 1: 0.2}


def test_history_is_read_only_for_late_scores_and_prunes_earlier_partitions(
    spark, tmp_path
):
    def process_scores(*new_scores: tuple) -> dict:
        rows = [
            (day, "model", 1, at(24 * day), probability, None)
            for day, probability in new_scores
        ]
        alerts_df = scores.stream_high_risk_alerts(
            spark, write_tables(tmp_path, past_scores=rows), tmp_path / "out"
        )
        return {row.score_id: row.previous_probability for row in alerts_df.collect()}

    def corrupt_partition(day: int) -> None:
        [file] = tmp_path.glob(f"out/history/*/day={at(24 * day).date()}/*.parquet")
        file.write_text("spoilt on purpose")

    assert process_scores((1, 0.1)) == {}
    corrupt_partition(1)
    assert process_scores((3, 0.2), (9, 0.9)) == {9: 0.2}
    corrupt_partition(3)
    assert process_scores((5, 0.7)) == process_scores((5, 0.7), (9, 0.9)) == {5: 0.2}


def test_exports_are_ingested_exactly_once(spark, tmp_path):
    lines = odd_data.tables()["export_lines"]
    out_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path, export_lines=[line for line in lines if line[0] == "mixed.csv"]
    )
    records.stream_ingest_exports(spark, data_dir, out_dir)
    remove_checkpoint_commit(out_dir, 0)
    write_tables(
        tmp_path, export_lines=[line for line in lines if line[0] != "mixed.csv"]
    )
    reports_df = records.stream_ingest_exports(spark, data_dir, out_dir)
    assert_same_rows(
        reports_df, query_duckdb(data_dir, records_sql.STREAM_INGEST_EXPORTS)
    )

    accepted, rejected = (
        query_duckdb(data_dir, f"FROM ({INGEST_RAW_CSV}) WHERE status {op} 'ok'")
        for op in ("=", "<>")
    )
    loaded_df = read_table(spark, out_dir, "churn_records")
    audit_columns = ["file_name", "line_no", "status"]
    assert_same_rows(loaded_df, accepted.drop_columns(audit_columns))
    assert_same_rows(
        read_parquet_output(out_dir / "rejected_lines").select(audit_columns),
        rejected.select(audit_columns),
    )
