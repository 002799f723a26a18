from pathlib import Path

import pytest

from holdfast.sources.folder import Folder
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import physical_plan


@pytest.fixture
def large_dir(medium_dir) -> str:
    """Return a dataset large enough to have labelled toxic documents in every language."""
    return str(Path(medium_dir).with_name("sf0.1"))


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def without_python_workers(monkeypatch):
    """Fail the test if it writes a table whose physical plan requires Python workers."""
    original_write_table = Folder.write_table

    def check_plan_and_write(folder, name, df):
        assert not [
            node for node in ("Python", "Arrow", "Pandas") if node in physical_plan(df)
        ]
        return original_write_table(folder, name, df)

    monkeypatch.setattr(Folder, "write_table", check_plan_and_write)
