"""Read and write named tables and small text files in a directory on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import run_concurrently, scratch_path

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """A directory of tables and files. Each write affects only the named entry."""

    spark: SparkSession
    path: str

    @classmethod
    def for_output(
        cls, spark: SparkSession, path: str | None, purpose: str
    ) -> "Folder":
        """Return the folder at ``path``, defaulting to a new one in the shared scratch space."""
        return cls(spark, str(path) if path else scratch_path(spark, purpose))

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Create a uniquely named folder in the shared scratch space and delete it on exit."""
        folder = cls(spark, scratch_path(spark, purpose))
        file_system, path = folder._locate(folder.path)
        file_system.mkdirs(path)
        try:
            yield folder
        finally:
            file_system.delete(path, True)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{str(self.path).rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        file_system, path = self._locate(self.path_of(name))
        return file_system.exists(path)

    def entries(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        file_system, path = self._locate(self.path)
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def rename(self, name: str, new_name: str) -> None:
        file_system, path = self._locate(self.path_of(name))
        if not file_system.rename(path, self._locate(self.path_of(new_name))[1]):
            raise OSError(f"cannot rename {name} in {self.path}")

    def has_table(self, name: str) -> bool:
        """Return whether the table was fully written, based on its success marker."""
        return self.exists(f"{name}/{SUCCESS_MARKER}")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, overwriting any table of that name, and return the written table."""
        # Local DataFrames are small and built on the driver, so write a single file that preserves row order.
        writer = (df.coalesce(1) if df.isLocal() else df).write.mode("overwrite")
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self.path_of(name)
        )
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently and return the written tables in input order."""
        return run_concurrently(
            self.spark,
            [partial(self.write_table, name, df) for name, df in tables.items()],
        )

    def read_table(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path_of(name))

    def write_text(self, name: str, text: str) -> None:
        file_system, path = self._locate(self.path_of(name))
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        file_system, path = self._locate(self.path_of(name))
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, name: str, content: dict | list) -> None:
        self.write_text(name, json.dumps(content, indent=2, ensure_ascii=False) + "\n")

    def read_json(self, name: str) -> dict | list | None:
        """Parse a JSON file. Return ``None`` if it is missing or malformed, e.g. after an interrupted write."""
        try:
            return json.loads(self.read_text(name)) if self.exists(name) else None
        except (json.JSONDecodeError, UnicodeDecodeError):
            return None

    def _locate(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
