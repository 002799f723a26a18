"""A versioned, merge-on-read Parquet table with one row per key that supports upserts and deletes.

Rows are bucketed by key hash. Each version is a separate directory containing only the changed rows, and becomes
visible once its manifest is committed. Buckets with many change sets are compacted into a new snapshot. As a result,
upsert cost scales with the rows written and lookup cost with the buckets read, an interrupted write leaves the previous
version readable, and files that a reader may be using are never rewritten. Concurrent writers are not supported.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from holdfast.operators.copies import latest_per_key
from holdfast.runtime import is_local_mode, shuffle_partitions
from holdfast.sources.folder import Folder
from holdfast.sources.tables import create_small_df

_VERSION_PATTERN = re.compile(r"(\d{10})-(changes|snapshot)")
_MANIFEST_FILE = "_contents.json"
_REMOVED = "_removed"
_VERSION = "_version"
_BUCKET = "bucket"


def default_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new table that grows with the data: shuffle partitions, or local parallelism."""
    return (
        spark.sparkContext.defaultParallelism
        if is_local_mode(spark)
        else shuffle_partitions(spark)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by the non-null ``key`` columns. The number of ``buckets`` is fixed by the first write."""

    folder: Folder
    key: Sequence[str]
    buckets: int = 1
    compact_after: int = 16

    def latest_version(self) -> int | None:
        return next((manifest["version"] for manifest in self._complete()), None)

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest."""
        return self._rows(as_of).drop(_REMOVED, _VERSION)

    def find(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, scanning only their buckets. ``keys`` is evaluated twice."""
        bucket_ids = {
            row[0] for row in keys.select(self._bucket()).distinct().collect()
        }
        return self._rows(as_of, bucket_ids, keys.select(*self.key)).drop(
            _REMOVED, _VERSION
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, remove_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``remove_if`` delete their key.

        An already committed ``version`` is skipped, which makes micro-batch replays idempotent.
        """
        latest_version = self.latest_version()
        next_version = 0 if latest_version is None else latest_version + 1
        version = next_version if version is None else version
        if version < next_version:
            return
        is_removed = lit(False) if remove_if is None else remove_if
        versioned_df = df.withColumns(
            {_REMOVED: is_removed, _VERSION: lit(version).cast("bigint")}
        )
        if latest_version is None:
            self._write(versioned_df.filter(~col(_REMOVED)), version, "snapshot")
            return
        self._write(versioned_df, version, "changes")
        change_set_counts = Counter(
            bucket for kind, bucket, _ in self._parts(version) if kind == "changes"
        )
        if buckets_to_compact := {
            bucket
            for bucket, count in change_set_counts.items()
            if count >= self.compact_after
        }:
            self._write(
                self._rows(version, buckets_to_compact),
                version,
                "snapshot",
                replaces=buckets_to_compact,
            )

    def _bucket_count(self) -> int:
        return next(
            (manifest["n_buckets"] for manifest in self._complete()), self.buckets
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self._bucket_count())).cast("int")

    def _write(
        self, df: DataFrame, version: int, kind: str, replaces: Collection[int] = ()
    ) -> None:
        name = f"{version:010d}-{kind}"
        bucketed_df = df.withColumn(_BUCKET, self._bucket())
        self.folder.write_table(
            name, bucketed_df.hint("rebalance", _BUCKET), partition_by=[_BUCKET]
        )
        bucket_ids = [
            int(entry.partition("=")[2])
            for entry in (self.folder / name).entries()
            if "=" in entry
        ]
        manifest = {
            "version": version,
            "schema": df.schema.toNullable().toDDL(),
            "n_buckets": self._bucket_count(),
        }
        self.folder.write_json(
            f"{name}/{_MANIFEST_FILE}",
            {**manifest, "filled": bucket_ids, "replaces": sorted(replaces)},
        )

    def _complete(self, as_of: int | None = None) -> Iterator[dict]:
        """Yield the manifest of each committed snapshot and change set, newest first."""
        for match in filter(
            None, map(_VERSION_PATTERN.fullmatch, reversed(self.folder.entries()))
        ):
            if (as_of is None or int(match[1]) <= as_of) and (
                manifest := self.folder.read_json(f"{match[0]}/{_MANIFEST_FILE}")
            ):
                yield {**manifest, "name": match[0], "kind": match[2]}

    def _parts(self, as_of: int | None) -> Iterator[tuple[str, int, str]]:
        """Yield ``(kind, bucket, path)`` for each bucket's latest snapshot and subsequent change sets."""
        compacted_buckets = set()
        for manifest in self._complete(as_of):
            for bucket in set(manifest["filled"]) - compacted_buckets:
                yield manifest["kind"], bucket, self.folder.path_of(
                    f"{manifest['name']}/{_BUCKET}={bucket}"
                )
            compacted_buckets.update(manifest["replaces"])
            if len(compacted_buckets) == manifest["n_buckets"]:
                return

    def _rows(
        self,
        as_of: int | None,
        buckets: set[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        manifest = next(self._complete(as_of), None)
        spark = self.folder.spark
        if manifest is None:
            raise FileNotFoundError(f"no complete version in {self.folder.path}")
        paths = {"snapshot": [], "changes": []}
        for kind, bucket, path in self._parts(as_of):
            if buckets is None or bucket in buckets:
                paths[kind].append(path)

        def scan(kind: str) -> DataFrame:
            schema = manifest["schema"]
            df = (
                spark.read.schema(schema).parquet(*paths[kind])
                if paths[kind]
                else create_small_df(spark, [], schema)
            )
            return (
                df
                if keys is None
                else df.join(keys, list(self.key), "left_semi").select(*df.columns)
            )

        if not paths["changes"]:
            return scan("snapshot")
        changes = scan("changes")
        latest_upserts = latest_per_key(changes, self.key, [_VERSION]).filter(
            ~col(_REMOVED)
        )
        return latest_upserts.unionByName(
            scan("snapshot").join(changes, list(self.key), "left_anti")
        )
