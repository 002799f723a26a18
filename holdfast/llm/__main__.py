"""CLI entry point for running the corpus jobs with ``python -m holdfast.llm``."""

from holdfast.cli import main
from holdfast.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
