"""Parquet storage with atomic multi-table commits.

Plain Parquet has no transactions, and a daily load touches twenty tables. Each write therefore goes to
a new folder, and a small versioned manifest lists the folders that make up each table. Publishing commits
the next manifest with a single rename. A run that fails before then leaves only unreferenced folders.

    <root>/<table>/<version>-<id>/[_part=<value>/]*.parquet
    <root>/_versions/00000042.json
    <root>/_versions/_latest          "42": version hint for finding the latest manifest
"""

import dataclasses
import json
import logging
import posixpath
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection
from contextlib import suppress
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import Table
from tillwatch.session import create_small_df, estimate_num_partitions
from tillwatch.sources.files import FileSystemClient

log = logging.getLogger(__name__)

MAX_FOLDERS_PER_PARTITION = 8

_VERSIONS_DIR = "_versions"
_LATEST_VERSION_PATH = f"{_VERSIONS_DIR}/_latest"
_PARTITION_COLUMN = "_part"
_WRITE_NAME_PATTERN = re.compile("(?P<version>[0-9]{8})-[0-9a-f]{12}")

Partitions = Collection[str | date] | None


class Warehouse:
    """A snapshot of the latest published version at construction time, plus this instance's unpublished writes.

    Threads may share an instance to write different tables. Concurrency control is optimistic: if two
    instances publish from the same base version, the second fails and must start over.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = self.files.absolute(root)
        self.version = self._latest_version()
        manifest = (
            json.loads(self.files.read_bytes(self._manifest(self.version)))
            if self.version
            else {}
        )
        self.progress: dict[str, str] = manifest.get("progress", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def holds(self, table: Table) -> bool:
        return table.name in self._tables

    def create(self, *tables: Table) -> None:
        """Create empty tables, skipping any that already exist."""
        for table in tables:
            self._tables.setdefault(table.name, {"schema": table.ddl, "folders": {}})

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist. Their data files are retained for earlier versions."""
        for table in tables:
            self._tables.pop(table.name, None)

    def truncate(self, *tables: Table) -> None:
        for table in tables:
            self._folders(table).clear()

    def attach(self, table: Table, path: str, partition: str | None = None) -> None:
        """Register existing Parquet data with ``table``, or one ``partition``, without copying or modifying it."""
        self._folders(table)[self.files.absolute(path)] = partition

    def layout(self, table: Table) -> dict[str, str | None]:
        """Map each of the table's folders to its partition value, or None if it is unpartitioned."""
        return dict(self._folders(table))

    def has_attached(self, table: Table) -> bool:
        """Return whether a partitioned table still contains unpartitioned data."""
        return None in self._folders(table).values()

    def parts(self, table: Table) -> list[str]:
        return sorted(
            {
                partition
                for partition in self._folders(table).values()
                if partition is not None
            }
        )

    def scattered_parts(self, table: Table) -> list[str]:
        """Return the partitions that are fragmented across multiple folders."""
        folder_counts = Counter(self._folders(table).values())
        return [
            partition for partition in self.parts(table) if folder_counts[partition] > 1
        ]

    def paths(self, table: Table, parts: Partitions = None) -> list[str]:
        """Return the folders that may contain rows of the given partitions, including all unpartitioned data."""
        folders = self._folders(table)
        if parts is None:
            return list(folders)
        selected = {None, *map(str, parts)}
        return [path for path, partition in folders.items() if partition in selected]

    def read(self, table: Table, parts: Partitions = None) -> DataFrame:
        """Read the whole table, or only the folders that ``paths`` returns for ``parts``."""
        return self._scan(table.ddl, self.paths(table, parts))

    def read_divided(self, table: Table, parts: Partitions = None) -> DataFrame:
        """Like ``read``, but excluding unpartitioned attached data."""
        folders = self._folders(table)
        return self._scan(
            table.ddl,
            [path for path in self.paths(table, parts) if folders[path] is not None],
        )

    def read_since(self, table: Table, snapshot: "Warehouse") -> DataFrame:
        """Read the rows written since an earlier ``snapshot``."""
        return self._scan(
            table.ddl, sorted(set(self.paths(table)) - set(snapshot.paths(table)))
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        new_folders = self._write(table, df)
        self._folders(table).update(new_folders)
        return self._scan(table.ddl, new_folders)

    def append_distinct(
        self, table: Table, df: DataFrame, key: str, max_rows: int
    ) -> DataFrame:
        """Deduplicate ``df``, which has at most ``max_rows``, append it to a partitioned table and return the result.

        A single range shuffle on partition value and ``key`` both co-locates duplicates and clusters the output.
        """
        with_partition = table.conform(df).withColumn(
            _PARTITION_COLUMN, F.expr(table.part_by)
        )
        repartitioned = with_partition.repartitionByRange(
            estimate_num_partitions(max_rows), _PARTITION_COLUMN, key
        )
        return self.append(
            dataclasses.replace(table, gather=False), repartitioned.distinct()
        )

    def replace(
        self, table: Table, df: DataFrame, parts: Partitions = None
    ) -> DataFrame:
        """Overwrite everything that ``read(table, parts)`` returns with ``df`` and return the written rows."""
        old_paths = self.paths(table, parts)
        written_df = self.append(table, df)
        for path in old_paths:
            del self._folders(table)[path]
        return written_df

    def replace_parts(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_folders = self._write(table, df)
        folders = self._folders(table)
        written_partitions = set(new_folders.values())
        for path in [
            path
            for path, partition in folders.items()
            if partition in written_partitions
        ]:
            del folders[path]
        folders.update(new_folders)

    def merge_small_folders(
        self, table: Table, max_folders: int = MAX_FOLDERS_PER_PARTITION
    ) -> None:
        """Compact a frequently appended table to at most ``max_folders`` per partition without changing any rows.

        Compaction is size-tiered to limit write amplification: only folders of similar size are merged.
        """
        folders = self._folders(table)
        managed_paths = defaultdict(list)
        paths_to_compact = []
        for path, partition in folders.items():
            if path.startswith(f"{self.root}/{table.name}/"):
                managed_paths[partition].append(path)
        for paths in (
            paths for paths in managed_paths.values() if len(paths) > max_folders
        ):
            total_size = 0
            for index, (size, path) in enumerate(
                sorted((self.files.size(path), path) for path in paths)
            ):
                if index <= len(paths) - max_folders or size <= total_size:
                    paths_to_compact.append(path)
                    total_size += size
        if paths_to_compact:
            self.append(table, self._scan(table.ddl, paths_to_compact))
            for path in paths_to_compact:
                del folders[path]

    def publish(self) -> None:
        """Atomically commit all pending writes, making them visible to new readers."""
        version = self.version + 1
        manifest = {
            "version": version,
            "progress": self.progress,
            "tables": self._tables,
        }
        temp_path = self.files.draft_in(f"{self.root}/{_VERSIONS_DIR}")
        self.files.write_bytes(temp_path, json.dumps(manifest, indent=1).encode())
        self.files.move(temp_path, self._manifest(version))
        self.version = version
        self.files.write_bytes(
            f"{self.root}/{_LATEST_VERSION_PATH}", b"%d" % version, overwrite=True
        )
        log.info("published version %d of %s", version, self.root)

    def stale_folders(self) -> list[str]:
        """Return the folders this version does not reference, for a retention policy to remove.

        They contain overwritten rows or the output of aborted runs. Folders named after a later version
        are excluded because they may belong to a run that is still in progress.
        """
        referenced = {
            path for metadata in self._tables.values() for path in metadata["folders"]
        }
        referenced_parents = {posixpath.dirname(path) for path in referenced}
        stale = []
        for table_dir in self.files.data_entries(self.root):
            for write_dir in self.files.data_entries(table_dir.path):
                name_match = _WRITE_NAME_PATTERN.fullmatch(write_dir.name)
                if name_match and int(name_match["version"]) <= self.version:
                    candidates = (
                        self._part_folders(write_dir.path)
                        if write_dir.path in referenced_parents
                        else [write_dir.path]
                    )
                    stale += [path for path in candidates if path not in referenced]
        return stale

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name for ad hoc SQL queries."""
        for name, metadata in self._tables.items():
            self._scan(metadata["schema"], metadata["folders"]).createOrReplaceTempView(
                name
            )
        return sorted(self._tables)

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{_VERSIONS_DIR}/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. The hint file only avoids a listing; it may be stale or partially written."""
        version = 0
        if self.files.exists(f"{self.root}/{_LATEST_VERSION_PATH}"):
            with suppress(ValueError, Py4JJavaError):
                version = int(
                    self.files.read_bytes(f"{self.root}/{_LATEST_VERSION_PATH}")
                )
        if not self.files.exists(self._manifest(version)):
            manifests = self.files.data_entries(f"{self.root}/{_VERSIONS_DIR}")
            version = int(manifests[-1].name.removesuffix(".json")) if manifests else 0
        while self.files.exists(self._manifest(version + 1)):
            version += 1
        return version

    def _folders(self, table: Table) -> dict[str, str | None]:
        if not self.holds(table):
            raise LookupError(f"the warehouse at {self.root} has no table {table.name}")
        return self._tables[table.name]["folders"]

    def _scan(self, ddl: str, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(*paths)

    def _write(self, table: Table, df: DataFrame) -> dict[str, str | None]:
        folder = (
            f"{self.root}/{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        )
        df = table.conform(df)
        if table.part_by is None:
            df.write.parquet(folder)
            return {folder: None}
        df = df.withColumn(_PARTITION_COLUMN, F.expr(table.part_by))
        if table.gather:
            # Unlike repartition, rebalance splits a skewed partition across as many tasks as it needs.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        return self._part_folders(folder)

    def _part_folders(self, folder: str) -> dict[str, str | None]:
        return {
            entry.path: unquote(entry.name.removeprefix(f"{_PARTITION_COLUMN}="))
            for entry in self.files.entries(folder)
            if entry.name.startswith(f"{_PARTITION_COLUMN}=")
        }


def is_warehouse(spark: SparkSession, root: str) -> bool:
    return FileSystemClient(spark).exists(f"{root}/{_VERSIONS_DIR}")
