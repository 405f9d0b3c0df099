"""A directory-based table store with atomic multi-table commits.

Spark's writers cannot update several tables atomically, and a failed overwrite loses the existing rows. All changes
are therefore written to one staging directory, which is committed by renaming it to the next version number.

    <root>/commits/<number>/<table>/[part=<partition>/]*.parquet
    <root>/commits/<number>/pointer.json

Any reader can load an append-only table from ``commits/*/<table>``. For other tables, the pointer file records which
commits hold each partition. The store never deletes data; :meth:`TableStore.unused_folders` lists what can be removed.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from entloom import files
from entloom.frames import literal_table
from entloom.runtime import SHUFFLE_PARTITIONS_CONF_KEY, map_concurrently

logger = logging.getLogger(__name__)

NULL_PARTITION = "none"
BUCKETS_CONF_KEY = "spark.entloom.buckets"

_UNPARTITIONED = ""


class CommitConflict(RuntimeError):
    """Raised when another writer commits first. None of this commit's changes are visible; refresh and retry."""


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table, partitioned by ``partition_by`` (a date, number or simple string).

    Unless already ``clustered``, rows are first rebalanced by partition, with large partitions split across tasks.
    Each file is sorted by ``order``. The table takes the schema and file format of its latest write.
    """

    table: str
    rows: DataFrame
    partition_by: Column | None = None
    clustered: bool = False
    order: Sequence[str] = ()
    file_format: str = "parquet"

    def keeps(self, partition: str) -> bool:
        """Return whether the existing rows in ``partition`` are retained."""
        return True


@dataclass(frozen=True)
class Replace(Append):
    """Overwrite the given ``partitions`` with ``rows``, or the whole table if ``partitions`` is None."""

    partitions: Collection[str] | None = None

    def keeps(self, partition: str) -> bool:
        return self.partitions is not None and partition not in self.partitions


def collect_partition_names(partition_by: Column) -> Column:
    """Return an aggregate expression that collects the distinct partition names of the rows."""
    return collect_set(_partition_name(partition_by))


def _partition_name(partition_by: Column) -> Column:
    return coalesce(partition_by.cast("string"), lit(NULL_PARTITION))


class TableStore:
    """Manages the tables and the small ``state`` dictionary stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.refresh()

    def refresh(self) -> None:
        """Reload the latest version to pick up commits from other writers."""
        self.version = self._latest_version()
        num_buckets = int(
            self.spark.conf.get(BUCKETS_CONF_KEY, None)
            or self.spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)
        )
        pointer = (
            self._pointer(self.version)
            if self.version
            else {"tables": {}, "state": {"buckets": num_buckets}}
        )
        self.state: dict[str, Any] = pointer["state"]
        self._tables: dict[str, dict] = pointer["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def bucket_of(self, *keys: Column | str) -> Column:
        """Return the hash bucket for ``keys``.

        The bucket count is fixed at store creation to ``spark.entloom.buckets``, or else the shuffle partition count.
        """
        return pmod(xxhash64(*keys), lit(self.state["buckets"]))

    def partitions(self, table: str) -> dict[str, list[int]]:
        """Return the first and last active commit for each partition of a table."""
        return self._tables[table]["partitions"] if table in self else {}

    def file_format(self, table: str) -> str:
        """Return the table's file format."""
        return self._tables[table]["format"]

    def folder(self, commit: int, table: str, partition: str = _UNPARTITIONED) -> str:
        """Return the path of a table partition within the given commit."""
        return _partition_path(self.root, commit, table, partition)

    def read(
        self, table: str, partitions: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read a table, optionally limited to the given ``partitions`` or to commits after ``since``."""
        if table not in self:
            raise LookupError(f"No table {table} has been saved in {self.root} yet.")
        schema = StructType.fromJson(self._tables[table]["schema"])
        path_globs = [
            _partition_path(
                files.escape_glob(self.root),
                _commit_range_glob(max(first, since + 1), last),
                table,
                partition,
            )
            for partition, (first, last) in self.partitions(table).items()
            if last > since and (partitions is None or partition in partitions)
        ]
        if not path_globs:
            return literal_table(self.spark, [], schema)
        return self.spark.read.load(
            path_globs, self.file_format(table), schema, recursiveFileLookup=True
        )

    def commit(self, *changes: Append, **state: Any) -> None:
        """Stage the changes (at most one per table) concurrently, then commit them atomically with ``state``."""
        attempt_id = uuid.uuid4().hex
        version = self.version + 1
        staging_dir = files.join(self.root, "_staged", attempt_id)
        write_results = map_concurrently(
            self.spark,
            lambda change: _write_change(change, files.join(staging_dir, change.table)),
            changes,
        )

        tables = dict(self._tables)
        for change, (partitions, _) in zip(changes, write_results, strict=True):
            commit_ranges = {
                name: commit_range
                for name, commit_range in self.partitions(change.table).items()
                if change.keeps(name)
            }
            commit_ranges |= {
                name: [commit_ranges.get(name, [version])[0], version]
                for name in partitions
            }
            schema = change.rows.schema.toNullable().jsonValue()
            tables[change.table] = {
                "schema": schema,
                "format": change.file_format,
                "partitions": commit_ranges,
            }
        pointer = {"attempt": attempt_id, "tables": tables, "state": self.state | state}
        files.write_bytes(
            self.spark,
            files.join(staging_dir, "pointer.json"),
            json.dumps(pointer).encode(),
        )

        # Optimistic concurrency: if several writers rename to the same path, only the first one's directory ends up there.
        files.rename(self.spark, staging_dir, self._commit_folder(version))
        if self._pointer(version)["attempt"] != attempt_id:
            raise CommitConflict(
                f"Commit {version} of {self.root} was made by another writer."
            )
        self.version, self._tables, self.state = version, tables, pointer["state"]
        for change, (_, row_count) in zip(changes, write_results, strict=True):
            logger.info("Saved %d rows to %s in %s", row_count, change.table, self.root)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest commit: overwritten or expired data, and uncommitted writes."""
        staging_root = files.join(self.root, "_staged")
        unused_paths = [
            files.join(staging_root, attempt_id)
            for attempt_id in files.list_names(self.spark, staging_root)
        ]
        for commit in range(1, self.version + 1):
            for table in set(
                files.list_names(self.spark, self._commit_folder(commit))
            ) - {"pointer.json"}:
                for partition in _list_partitions(
                    self.spark, self.folder(commit, table)
                ) or [_UNPARTITIONED]:
                    if (
                        commit
                        < self.partitions(table).get(partition, [self.version + 1])[0]
                    ):
                        unused_paths.append(self.folder(commit, table, partition))
        return unused_paths

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_folder(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _commit_folder(self, version: int) -> str:
        return files.join(self.root, "commits", str(version))

    def _pointer(self, version: int) -> dict:
        return json.loads(
            files.read_bytes(
                self.spark, files.join(self._commit_folder(version), "pointer.json")
            )
        )


def save_tables(
    root: str, state: dict[str, Any] | None = None, **tables: DataFrame
) -> TableStore:
    """Overwrite the given tables of the store at ``root`` in a single commit and return the store."""
    store = TableStore(next(iter(tables.values())).sparkSession, root)
    store.commit(*[Replace(name, df) for name, df in tables.items()], **(state or {}))
    return store


def _partition_path(root: str, commit: int | str, table: str, partition: str) -> str:
    return files.join(
        root,
        "commits",
        str(commit),
        f"{table}/part={partition}" if partition else table,
    )


def _commit_range_glob(first: int, last: int) -> str:
    """Build a glob matching commits ``first`` through ``last`` that stays compact even for large ranges."""
    patterns = []
    while first <= last:
        num_wildcards = max(
            digits
            for digits in range(10)
            if first % 10**digits == 0 and first + 10**digits <= last + 1
        )
        patterns.append(f"{first // 10**num_wildcards}{'?' * num_wildcards}")
        first += 10**num_wildcards
    return patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"


def _write_change(change: Append, path: str) -> tuple[list[str], int]:
    """Write a change to ``path`` and return the partitions written and the row count."""
    observation = Observation()
    df = change.rows
    partition_cols = [] if change.partition_by is None else ["part"]
    if partition_cols:
        df = df.withColumn("part", _partition_name(change.partition_by))
        df = df if change.clustered else df.hint("rebalance", "part")
    df = df.observe(observation, count("*").alias("rows"))
    df = df.sortWithinPartitions(*partition_cols, *change.order) if change.order else df
    df.write.save(path, change.file_format, partitionBy=partition_cols)
    return (
        _list_partitions(df.sparkSession, path) if partition_cols else [_UNPARTITIONED]
    ), observation.get["rows"]


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    return [
        name.removeprefix("part=")
        for name in files.list_names(spark, path)
        if name.startswith("part=")
    ]
