"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from holdfast.errors import HoldfastError
from holdfast.jobs import JOBS
from holdfast.models.learners import CANDIDATES, Forest, Learner
from holdfast.runtime import build_session

_FAMILIES = {learner.name: type(learner) for learner in CANDIDATES}


def _learner(settings: dict) -> Learner:
    """Build a learner from its settings. The ``name`` key selects the model family and defaults to random forest."""
    name = settings.pop("name", Forest.name)
    if name not in _FAMILIES:
        raise argparse.ArgumentTypeError(f"name must be one of {', '.join(_FAMILIES)}")
    return _FAMILIES[name](**settings)


def learner_json(text: str) -> Learner | list[Learner]:
    return json.loads(text, object_hook=_learner)


# Option parsers by parameter type. Any other type is parsed as plain JSON.
_READERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    Forest: learner_json,
    Learner: learner_json,
    Sequence[Learner]: learner_json,
}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
            continue
        required = parameter.default is inspect.Parameter.empty
        subparser.add_argument(
            option,
            type=_READERS.get(parameter.annotation, json.loads),
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run one of the jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job, save_to=None)
        _add_options(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to",
                help="a new folder to store the whole result in, as Parquet",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, master, show, save_to = map(
        arguments.pop, ("job", "master", "show", "save_to")
    )
    spark = build_session(master)
    try:
        result = job(spark, **arguments)
    except HoldfastError as error:
        raise SystemExit(f"holdfast: {error}") from error
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
        return
    if save_to:
        result.write.parquet(save_to)
        result = spark.read.parquet(save_to)
    result.show(show, truncate=False)
