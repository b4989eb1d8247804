"""Write-audit-publish storage with atomic commits across multiple Parquet tables.

Data is only ever written to new folders. A small versioned manifest lists the folders of every
table, and readers use the latest one, so renaming a manifest into place publishes all tables
atomically. Uncommitted writes from a failed or interrupted job are never visible to readers.

    <root>/_manifests/0000000002.json
    <root>/<table>/v2-<unique>/part-*.parquet
    <root>/<table>/v2-<unique>/day=2026-07-13/part-*.parquet      (a table partitioned by day)

A store supports one writer at a time and any number of readers. Old manifests must be retained.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract
from pyspark.sql.types import StructType

from spendwatch.errors import ConcurrentWriteError
from spendwatch.sources.paths import OwnedFolder, SharedPath
from spendwatch.sources.scratch import create_scratch_folder
from spendwatch.sources.tables import create_empty_table

Days = Collection[date | None]

# Maximum number of folders per table, or per day partition, after an append.
MAX_FOLDERS = 16

# Readers can skip whole Parquet pages in a sorted file, so small pages make key lookups cheap.
_SORTED_OPTIONS = {"parquet.page.row.count.limit": 1000}
_MANIFESTS = "_manifests"
_NULL_DAY_PARTITION = "none"


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema and the data folders, relative to the store root.

    Files are sorted by the columns in ``order``, and later writes preserve that sort order.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def days(self) -> set[date | None]:
        """Return the partition days. Like ``on_days`` and ``without_days``, needs partitioning."""
        return set(map(_parse_partition_day, self.folders))

    def on_days(self, days: Days) -> Table:
        return replace(
            self,
            folders=tuple(
                name for name in self.folders if _parse_partition_day(name) in days
            ),
        )

    def without_days(self, days: Days) -> Table:
        return self.on_days(self.days().difference(days))

    def without_column(self, name: str) -> Table:
        fields = [field for field in self.schema if field.name != name]
        return Table(
            StructType(fields), self.folders, () if name in self.order else self.order
        )


@dataclass
class Snapshot:
    """The store's tables at one version. ``notes`` holds the writer's commit metadata."""

    store: Store
    version: int
    tables: dict[str, Table]
    notes: dict[str, Any]

    def read(
        self,
        name: str,
        days: Days | None = None,
        or_empty: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the ``days`` partitions.

        If the table is missing and ``or_empty`` is set, return an empty DataFrame with that schema.
        """
        if name in self.tables:
            table = self.tables[name]
            return self._scan(table if days is None else table.on_days(days))
        if or_empty is None:
            raise LookupError(f"{self.store.root} has no published table {name}")
        return create_empty_table(self.store.spark, or_empty)

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _scan(self, table: Table) -> DataFrame:
        if not table.folders:
            return create_empty_table(self.store.spark, table.schema)
        paths = (f"{self.store.root}/{folder}" for folder in table.folders)
        return self.store.spark.read.schema(table.schema).parquet(*paths)


class Draft(Snapshot):
    """The next version of a store. Its writes are visible only to itself until ``commit``.

    Each write returns a DataFrame that reads the newly written files.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.version + 1, dict(base.tables), dict(base.notes)
        )
        self._unpublished: list[OwnedFolder] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        day: Column | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, partitioning by ``day`` and sorting files by ``order``."""
        return self._write(name, df, day, kept=None, order=order)

    def append(
        self,
        name: str,
        df: DataFrame,
        day: Column | None = None,
        order: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append rows to a table, sorting files by the lookup keys in ``order``.

        Small recent folders are compacted first once ``MAX_FOLDERS`` is reached. ``fold`` can
        reduce their rows during compaction, for example to the latest record per key.
        """
        table = self.tables.get(name)
        if table and (to_compact := self._due_for_merging(table.folders)):
            order = order or table.order
            compacted_df = _repartition_for_write(
                fold(self._scan(Table(table.schema, to_compact))), day, order
            )
            retained_folders = tuple(
                folder for folder in table.folders if folder not in to_compact
            )
            self._write(
                name, compacted_df, day, Table(table.schema, retained_folders), order
            )
        return self._write(name, df, day, self.tables.get(name), order)

    def replace_days(
        self, name: str, df: DataFrame, day: Column, days: Days
    ) -> DataFrame:
        """Drop the ``days`` partitions and append ``df``. Other files are not rewritten."""
        retained_table = (
            self.tables[name].without_days(days) if name in self.tables else None
        )
        return self._write(name, df, day, retained_table)

    def drop(self, *names: str) -> None:
        """Drop tables from the next version, if they exist, without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def together(
        self,
        write_fn: Callable[..., DataFrame],
        tables: Mapping[str, DataFrame],
        *args: Any,
    ) -> dict[str, DataFrame]:
        """Run a write method on several tables concurrently to hide the latency of small writes."""
        spark = self.store.spark
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(spark)(write_fn), name, df, *args
                )
                for name, df in tables.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def commit(self, **notes: Any) -> None:
        """Publish all tables atomically and advance the draft to the next version."""
        self.notes.update(notes)
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "folders": table.folders,
                "order": table.order,
            }
            for name, table in self.tables.items()
        }
        temp_path = self.store.root / f"{_MANIFESTS}/.pending-{uuid.uuid4().hex}"
        temp_path.write_new_text(
            json.dumps({"tables": tables, "notes": self.notes}, indent=1)
        )
        # A rename can succeed and still raise, so from here on the files must never be deleted.
        self._unpublished.clear()
        if not temp_path.rename_if_free(self.store.manifest(self.version)):
            raise ConcurrentWriteError(
                f"{self.store.root} has a version {self.version} already"
            )
        self.version += 1

    def discard(self) -> None:
        """Delete this draft's uncommitted data files."""
        while self._unpublished:
            self._unpublished.pop().remove()

    def _due_for_merging(self, folders: Sequence[str]) -> tuple[str, ...]:
        """Select the folders to compact in each partition that has reached ``MAX_FOLDERS``.

        To limit write amplification, compaction starts at the first folder no larger than all
        newer folders combined. The two newest folders are always included.
        """
        folders_by_day: dict[str, list[str]] = {}
        for folder in folders:
            folders_by_day.setdefault(folder.partition("/day=")[2], []).append(folder)
        to_compact = []
        for group in (
            group for group in folders_by_day.values() if len(group) >= MAX_FOLDERS
        ):
            sizes = [(self.store.root / folder).size() for folder in group]
            start_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            to_compact += group[min([*start_indices, len(group) - 2]) :]
        return tuple(to_compact)

    def _write(
        self,
        name: str,
        df: DataFrame,
        day: Column | None,
        kept: Table | None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        if kept is not None:
            df = df.select(
                *(col(field.name).cast(field.dataType) for field in kept.schema)
            )
            order = order or kept.order
        target = OwnedFolder(self.store.root / name, f"v{self.version}")
        self._unpublished.append(target)
        folder = f"{name}/{target.name}"
        if day is None:
            _create_writer(df, order).parquet(str(target))
            new_folders = (folder,)
        else:
            # Rebalancing coalesces a small partition into one file and splits a skewed one
            # across many tasks.
            dated_df = df.withColumn(
                "day", coalesce(day.cast("string"), lit(_NULL_DAY_PARTITION))
            )
            writer = _create_writer(
                dated_df.hint("rebalance", "day"), ["day", *order] if order else ()
            )
            writer.parquet(str(target), partitionBy="day")
            partitions = (
                child for child in target.children() if child.startswith("day=")
            )
            new_folders = tuple(f"{folder}/{partition}" for partition in partitions)
        folders = (kept.folders if kept else ()) + new_folders
        self.tables[name] = Table(df.schema, folders, tuple(order))
        return self._scan(Table(df.schema, new_folders))


class Store:
    """A folder of versioned tables that are published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch space for a trial run."""
        return cls(spark, str(create_scratch_folder(spark, "store")))

    def manifest(self, version: int) -> SharedPath:
        return self.root / f"{_MANIFESTS}/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so binary search avoids a listing."""
        upper_bound = 1
        while self.manifest(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self.manifest(n).exists()
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a version, by default the latest. Read related tables from the same snapshot."""
        if version is None:
            version = self.latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.manifest(version).read_text())
        tables = {
            name: Table(
                StructType.fromJson(entry["schema"]),
                tuple(entry["folders"]),
                tuple(entry.get("order", ())),
            )
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Open a draft of the next version. Uncommitted writes are discarded on exit."""
        draft = Draft(self.snapshot())
        try:
            yield draft
        finally:
            draft.discard()

    def publish(self, name: str, df: DataFrame, day: Column | None = None) -> DataFrame:
        """Overwrite one table, commit, and return the published data."""
        with self.draft() as draft:
            written_df = draft.replace(name, df, day)
            draft.commit()
        return written_df

    def compact(self, name: str) -> None:
        """Compact a table's small files, preserving its rows, partitioning and sort order."""
        with self.draft() as draft:
            df, table, day = draft.read(name), draft.tables[name], None
            if any("/day=" in folder for folder in table.folders):
                partition_value = regexp_extract(
                    "_metadata.file_path", "/day=([^/]+)/[^/]+$", 1
                )
                day = partition_value.try_cast("date")
            draft.replace(
                name, _repartition_for_write(df, day, table.order), day, table.order
            )
            draft.commit()

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders used only by older versions. Deletion is left to the retention policy."""
        if keep_versions < 1:
            raise ValueError("The current version must be kept")

        def get_folders(versions: range) -> set[str]:
            tables = (
                table for n in versions for table in self.snapshot(n).tables.values()
            )
            return {
                f"{self.root}/{folder}" for table in tables for folder in table.folders
            }

        versions = range(1, self.latest_version() + 1)
        return sorted(
            get_folders(versions[:-keep_versions])
            - get_folders(versions[-keep_versions:])
        )


def collect_distinct_days(df: DataFrame, day: Column) -> set[date | None]:
    """Collect the distinct ``day`` values. Dates have low cardinality, so the result is small."""
    return {value for (value,) in df.select(day).distinct().collect()}


def _repartition_for_write(
    df: DataFrame, day: Column | None, order: Sequence[str]
) -> DataFrame:
    """Repartition to avoid small files. Day-partitioned writes do their own rebalancing."""
    if day is not None:
        return df
    return df.repartitionByRange(*order) if order else df.hint("rebalance")


def _create_writer(df: DataFrame, order: Sequence[str]) -> DataFrameWriter:
    if not order:
        return df.write.mode("append")
    return (
        df.sortWithinPartitions(*order).write.mode("append").options(**_SORTED_OPTIONS)
    )


def _parse_partition_day(folder: str) -> date | None:
    _, separator, day = folder.rpartition("/day=")
    if not separator:
        raise ValueError(f"{folder} is not stored by day")
    return None if day == _NULL_DAY_PARTITION else date.fromisoformat(day)
