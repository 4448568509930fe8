"""Versioned Parquet tables that support incremental updates without a full rewrite and are crash-safe.

Each update is written to a new numbered directory, which is committed only once Spark writes its _SUCCESS marker.
Committed directories are never modified or deleted. Writing an existing version is a no-op, so a job can safely
retry its last step. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnull, lit, struct

from choicespark.operators.ordering import first_per_key
from choicespark.sources import files
from choicespark.workspace import checkpoint

# Compact into a new snapshot after this many change sets to keep reads cheap.
CHANGES_PER_SNAPSHOT = 8
# Lookup keys are bucketed into roughly this many ranges to keep the scan predicate cheap to evaluate.
_KEY_RANGES = 64


class VersionedTable:
    """Base class for a table stored as ``<path>/<version>.<kind>`` directories."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._schema = None
        self._complete: dict[str, list[int]] = defaultdict(list)
        for marker in files.glob_paths(spark, f"{path}/[0-9]*.*/_SUCCESS"):
            version, kind = marker.split("/")[-2].split(".")
            self._complete[kind].append(int(version))

    @property
    def next_version(self) -> int:
        """The latest committed version plus one, or 0 if the table has never been written."""
        return (
            max(
                (
                    version
                    for versions in self._complete.values()
                    for version in versions
                ),
                default=-1,
            )
            + 1
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self._path}/{version:09d}.{kind}"

    def _read(self, kind: str, *versions: int) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"{self._path} has no complete version")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*(self._folder(kind, version) for version in versions))
        self._schema = df.schema
        return df

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(kind, version))
        self._complete[kind].append(version)
        self._schema = self._schema or df.schema


class AppendOnlyTable(VersionedTable):
    """A table where each version appends rows."""

    def read(self) -> DataFrame:
        return self._read("rows", *self._complete["rows"])

    def append(self, df: DataFrame, version: int) -> None:
        if version >= self.next_version:
            self._write(df, "rows", version)


class KeyedTable(VersionedTable):
    """A table with ``keys`` as its non-null primary key; each version is a snapshot or a change set."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self._keys = list(keys)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        version = self.next_version - 1 if version is None else version
        snapshot_versions = [v for v in self._complete["snapshot"] if v <= version]
        df = self._read("snapshot", *snapshot_versions[-1:])
        change_versions = [
            v for v in self._complete["changes"] if snapshot_versions[-1] < v <= version
        ]
        if change_versions:
            change_dfs = [
                self._read("changes", v).withColumn("_version", lit(v))
                for v in change_versions
            ]
            changes = reduce(lambda left, right: left.union(right), change_dfs)
            latest = (
                first_per_key(changes, self._keys, [desc("_version")])
                if len(change_versions) > 1
                else changes
            )
            unchanged = df.join(changes.select(*self._keys), self._keys, "left_anti")
            df = latest.filter("NOT _deleted").drop("_version").unionByName(unchanged)
        return df.drop("_deleted")

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table's contents with ``df``."""
        if version >= self.next_version:
            self._write_snapshot(df, version)

    def upsert(self, df: DataFrame, version: int, delete_where: str = "false") -> None:
        """Upsert ``df`` by key, treating rows that match ``delete_where`` as deletes."""
        if version < self.next_version:
            return
        is_deleted = expr(f"({delete_where}) IS TRUE")
        if not self._complete["snapshot"]:
            self._write_snapshot(df.filter(~is_deleted), version)
            return
        self._write(df.withColumn("_deleted", is_deleted), "changes", version)
        uncompacted_versions = [
            v for v in self._complete["changes"] if v > self._complete["snapshot"][-1]
        ]
        if len(uncompacted_versions) >= CHANGES_PER_SNAPSHOT:
            self._write_snapshot(self.read(), version)

    def reconcile(self, df: DataFrame) -> None:
        """Sync the table to ``df``, writing only the differences. No version is created if nothing changed."""
        if not self._complete["snapshot"]:
            self.replace(df, self.next_version)
            return
        value_cols = [name for name in df.columns if name not in self._keys]
        source = df.select(*self._keys, struct(*value_cols).alias("_wanted"))
        target = self.read().select(*self._keys, struct(*value_cols).alias("_stored"))
        diff = checkpoint(
            source.join(target, self._keys, "full")
            .filter("NOT _wanted <=> _stored")
            .drop("_stored")
        )
        if not diff.isEmpty():
            changes = diff.select(
                *self._keys, "_wanted.*", isnull("_wanted").alias("_deleted")
            )
            self.upsert(
                changes.select(*df.columns, "_deleted"),
                self.next_version,
                delete_where="_deleted",
            )

    def add(
        self, increments: DataFrame, version: int, delete_where: str = "false"
    ) -> None:
        """Add ``increments`` to the stored counts for each key and upsert the totals."""
        count_cols = [name for name in increments.columns if name not in self._keys]
        stored = self.read().withColumnsRenamed(
            {name: f"_stored_{name}" for name in count_cols}
        )
        totals = [
            f"{name} + coalesce(_stored_{name}, 0) AS {name}" for name in count_cols
        ]
        self.upsert(
            increments.join(stored, self._keys, "left").selectExpr(
                *self._keys, *totals
            ),
            version,
            delete_where,
        )

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        self._write(df.withColumn("_deleted", lit(False)), "snapshot", version)


class OrderedTable(KeyedTable):
    """A table whose files are sorted by a single integer key, so that key lookups benefit from data skipping."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, [key])

    def around(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, using range predicates to skip Parquet pages."""
        [key] = self._keys
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return self.read(version).limit(0)
        bucket_width = (max_key - min_key) // _KEY_RANGES + 1
        ranges = (
            keys_df.groupBy(expr(f"{key} div {bucket_width}"))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        return self.read(version).filter(
            " OR ".join(
                f"{key} >= {low} AND {key} <= {high}" for _, low, high in ranges
            )
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        partitioned = df.repartitionByRange(*self._keys) if kind == "snapshot" else df
        super()._write(partitioned.sortWithinPartitions(*self._keys), kind, version)
