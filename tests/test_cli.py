import inspect
import json

import pytest

from holdfast import cli
from holdfast.jobs import JOBS
from holdfast.models.learners import Forest, Logistic
from tests.odd_data import VALID_PAYLOAD
from tests.support import read_parquet_output


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("job", JOBS)
def test_job_subcommand_exposes_all_parameters(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    output = capsys.readouterr().out
    assert all(
        f"--{name.replace('_', '-')}" in output
        for name in list(inspect.signature(job).parameters)[1:]
    )


def test_parses_learners_and_grid_from_json():
    candidates = '[{"name": "logistic_regression", "penalty": 2}, {"trees": 9}]'
    command = [
        "train-churn-model",
        "--data-dir",
        "data",
        "--candidates",
        candidates,
        "--grid",
        '{"trees": [5, 9]}',
    ]
    args = cli.build_parser().parse_args(command)
    assert (args.candidates, args.grid) == (
        [Logistic(penalty=2), Forest(trees=9)],
        {"trees": [5, 9]},
    )
    assert not hasattr(args, "folds")


def test_show_limit_does_not_truncate_saved_result(run, odd_dir, tmp_path):
    output_path = tmp_path / "preview"
    output = run(
        "--show",
        1,
        "preview-first-records",
        "--data-dir",
        odd_dir,
        "--count",
        3,
        "--save-to",
        output_path,
    )
    assert "only showing top 1 row" in output
    assert read_parquet_output(output_path)["row_no"].to_pylist() == [-40, -37, -34]


def test_predict_customer_prints_json(run, odd_dir):
    prediction = json.loads(
        run(
            "predict-customer",
            "--model-dir",
            odd_dir,
            "--fields",
            json.dumps(VALID_PAYLOAD),
        )
    )
    assert (prediction["risk_tier"], prediction["advice"]) == (
        "medium",
        "worth monitoring",
    )


def test_invalid_input_exits_with_error_message(run, odd_dir):
    with pytest.raises(
        SystemExit, match="holdfast: cannot score this customer: missing_key"
    ):
        run("predict-customer", "--model-dir", odd_dir, "--fields", "{}")
