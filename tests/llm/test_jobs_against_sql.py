"""Compare the corpus jobs with their reference SQL queries, run in DuckDB."""

import duckdb
import pytest

from holdfast.llm import jobs, jobs_sql
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_parquet_output

SQL_BY_JOB = {
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.archive_pages: jobs_sql.ARCHIVE_PAGES,
    jobs.documents_without_repeats: jobs_sql.DOCUMENTS_WITHOUT_REPEATS,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write documents and synthetic pages: edge cases, plus a chain where only adjacent texts are near-duplicates."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    lines = generate_text(2, 600).split("\n")
    chain = {100 - start: "\n".join(lines[start : start + 20]) for start in range(30)}
    docs = documents(
        spark,
        (
            EDGE_CASE_TEXTS
            | chain
            | {20: "Two Words", 21: "two\twords", 22: "É", 23: "é"}
        ).items(),
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.from_arrow(
                read_parquet_output(f"{data_dir}/{table}.parquet")
            ).create(table)
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    sort_key = expected.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
