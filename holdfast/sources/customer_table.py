"""A customer state table with one row per customer, where only newer updates are applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from holdfast.operators.customers import newer_states
from holdfast.runtime import checkpointed
from holdfast.schema import CUSTOMER_KEY
from holdfast.sources.folder import Folder
from holdfast.sources.keyed_table import KeyedTable, default_bucket_count

INITIAL_VERSION = 0


class CustomerTable:
    """Customer states with their ``origin``: ``kept`` (unchanged from the extract), ``updated`` or ``inserted``."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(
            folder, [CUSTOMER_KEY], default_bucket_count(folder.spark)
        )

    def initialize(self, states: DataFrame) -> None:
        """Write the extract's states as the initial version. No-op if the table already exists."""
        self.table.upsert(states.withColumn("origin", lit("kept")), INITIAL_VERSION)

    def merge(self, states: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert the states that are newer than the stored ones and return them with the rows they replace.

        If ``version`` is given, states are compared against the table as of the previous version. This makes
        replays idempotent: they return the same rows and write nothing.
        """
        states = checkpointed(states)
        existing_states = self.table.find(
            states, None if version is None else version - 1
        )
        is_from_extract = col("replaces.origin").isin("kept", "updated")
        origin = when(is_from_extract, "updated").otherwise("inserted")
        changes = checkpointed(
            newer_states(states, existing_states).withColumn("origin", origin)
        )
        if not changes.isEmpty():
            self.table.upsert(changes.drop("replaces"), version)
        return changes

    def initial(self) -> DataFrame:
        return self.table.read(INITIAL_VERSION)

    def current(self) -> DataFrame:
        """Return the latest customer states, excluding soft-deleted customers."""
        return self.table.read().filter(~col("is_deleted"))
