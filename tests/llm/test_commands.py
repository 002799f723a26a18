from holdfast import cli
from holdfast.llm.jobs import JOBS
from tests.llm.support import documents
from tests.support import read_parquet_output


def test_jobs_run_from_cli(spark, monkeypatch, tmp_path):
    def run_job(job: str, column: str) -> list:
        cli.main(
            [job, "--data-dir", str(tmp_path), "--save-to", f"{tmp_path}/{job}"], JOBS
        )
        return read_parquet_output(tmp_path / job)[column].to_pylist()

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    docs = documents(
        spark, [(doc_id, "Released under the MIT License.") for doc_id in (1, 2)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.withColumnRenamed("source", "path").write.parquet(f"{tmp_path}/files.parquet")
    first, second = run_job("document-fingerprints", "signatures")
    assert first == second and run_job("file-licenses", "license") == ["MIT", "MIT"]
