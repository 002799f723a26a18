"""Tests for CSV export ingestion. All input lines, including malformed ones, are synthetic."""

import csv
import gzip
import random

from holdfast.plans.features import read_usable_records
from holdfast.plans.ingest import ingest_csv_files, ingest_raw_csv
from holdfast.plans.quality import preview_first_records, validate_raw_records
from holdfast.sources.csv_files import read_export_lines
from tests.conftest import get_data_dir
from tests.odd_data import VALID_CUSTOMER, HEADER, csv_line
from tests.support import read_parquet_output, write_tables


def test_lines_are_accepted_or_quarantined_with_reason(spark, tmp_path):
    statuses = {
        csv_line(surname='"Quill, ""Q"""', age="NA", balance="1e3"): "ok",
        csv_line(surname='"open'): "bad_shape",
        csv_line() + ",": "bad_shape",
        csv_line(age="41.0"): "bad_number",
        csv_line(age="-"): "bad_number",
        csv_line(balance="1e999"): "bad_number",
        csv_line(balance="1-2"): "bad_number",
        HEADER: "bad_number",
    }
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate([HEADER, *statuses, ""], 1)
    ]
    data_dir = write_tables(tmp_path, export_lines=[*lines, ("b.csv", 2, "1,2")])
    output_dir = tmp_path / "out"
    for _ in range(2):
        ingest_raw_csv(spark, data_dir, output_dir)
        [record] = read_parquet_output(output_dir / "churn_records.parquet").to_pylist()
        assert (record["surname"], record["age"], record["balance"]) == (
            'Quill, "Q"',
            None,
            1000.0,
        )
        rejected = sorted(
            tuple(row.values())
            for row in read_parquet_output(output_dir / "rejected_lines").to_pylist()
        )
        assert rejected == [
            *[(*line, statuses[line[2]]) for line in lines[2:-1]],
            ("b.csv", 2, "1,2", "no_header"),
        ]


def test_ingested_files_are_readable_as_data_dir(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "windows.csv").write_bytes(
        f"{HEADER}\r\n{csv_line(row_no=1)}\r\n".encode("utf-8-sig")
    )
    (exports_dir / "packed.csv.gz").write_bytes(gzip.compress(b"Age,RowNumber\n50,2"))
    ingest_csv_files(spark, exports_dir, tmp_path / "data")
    first, second = preview_first_records(spark, tmp_path / "data").collect()
    assert first.asDict() == {"row_no": 1, "customer_id": 1, **VALID_CUSTOMER}
    assert (second.row_no, second.age, second.surname) == (2, 50, None)


def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, session_setting
):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    session_setting("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_export_lines(spark, tmp_path).select("line_no", "line_text")
    assert sorted(lines_df.collect()) == list(enumerate(lines, 1))


def full_row_duplicates(spark, data_dir) -> int:
    return (
        validate_raw_records(spark, data_dir)
        .filter("check_name = 'full_row_duplicates'")
        .first()
        .n
    )


def test_overlapping_row_numbers_across_files_preserve_all_customers(spark, tmp_path):
    for name, id_offset in (("a", 0), ("b", 100)):
        lines = [
            csv_line(row_no=row_no, customer_id=id_offset + row_no)
            for row_no in range(1, 101)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([HEADER, *lines, lines[0]]))
    ingest_csv_files(spark, tmp_path / "*.csv", tmp_path / "data")
    assert read_usable_records(spark, tmp_path / "data").count() == 200
    assert full_row_duplicates(spark, tmp_path / "data") == 2


def test_file_without_row_numbers_preserves_all_customers(spark, tmp_path):
    lines = [
        HEADER,
        *(csv_line(customer_id=customer_id, age="41.0") for customer_id in range(100)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(line.partition(",")[2] for line in lines))
    ingest_csv_files(spark, tmp_path / "a.csv", tmp_path / "data")
    assert [
        row.age for row in read_usable_records(spark, tmp_path / "data").collect()
    ] == [41] * 100


def test_detects_full_row_duplicates_in_ingested_exports(spark, tmp_path):
    ingest_raw_csv(spark, get_data_dir("sf0.1"), tmp_path)
    assert full_row_duplicates(spark, tmp_path) == 97


def test_multiline_fields_parse_across_splits_and_unclosed_quote_rejects_one_line(
    spark, tmp_path, session_setting, as_if_large
):
    rng = random.Random(0)
    surnames = {
        row_no: "".join(rng.choices('ab,"\n\n', k=rng.randint(1, 6)))
        for row_no in range(300)
    }
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("RowNumber", "Surname", "Age"), *((*row, 41) for row in surnames.items())]
        )
    (tmp_path / "b.csv").write_text(
        'RowNumber,Surname,Age\n300,"open,41\n301,Varn,41\n302,Oske,41.5\n303,"Q",41\n'
    )
    session_setting("spark.sql.files.maxPartitionBytes", "1000")
    ingested = ingest_csv_files(spark, tmp_path / "*.csv", tmp_path / "data").collect()
    assert {
        row.row_no: row.surname for row in ingested if row.status == "ok"
    } == surnames | {301: "Varn", 303: "Q"}
    assert {row.line_no: row.status for row in ingested if row.status != "ok"} == {
        2: "bad_shape",
        4: "bad_number",
    }
