"""Versioned output tables with atomic multi-table commits.

Overwriting a Parquet folder in place exposes partial results to readers, and a failed write loses
the table. Jobs therefore write new folders and then add one small commit file that lists the
folders of every table. Readers use the latest commit, older commits stay readable, and output from
a failed job is never referenced. Nothing is ever deleted. A store supports one writer at a time.
"""

import json
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.errors import StoreError
from closebook.session import run_concurrently
from closebook.sources.files import HadoopFileSystem
from closebook.sources.scratch import scratch_folder

# Compact a table's folders into one after this many appends.
MAX_APPENDS = 256

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
_PART = "part"
_UNPARTITIONED = ""


class Store:
    """Versioned tables under one location, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location) if location else scratch_folder(spark)
        self.files = HadoopFileSystem(spark, self.location)
        self._known_version = 0

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables at the given version, by default the latest."""
        return Snapshot(self, self._newest_version() if version is None else version)

    def read(self, table: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table, partitions)

    def write_table(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table in its own commit and return the written rows."""
        with self.commit() as draft:
            return draft.replace(table, df, partition_by)

    def write_tables(self, **tables: DataFrame) -> "Snapshot":
        """Overwrite several tables in one commit."""
        with self.commit() as draft:
            draft.replace_all(tables)
        return draft

    @contextmanager
    def commit(self) -> Iterator["Draft"]:
        """Stage writes and commit them atomically if the context exits without an error."""
        draft = Draft(self, self._newest_version())
        yield draft
        draft.version += 1
        manifest_json = json.dumps({"notes": draft.notes, "tables": draft.tables})
        if not self.files.create_text(self.commit_file(draft.version), manifest_json):
            raise StoreError(
                f"Another job has committed to {self.location} in the meantime"
            )

    def commit_file(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by galloping search; contiguous versions need no file listing."""
        step = 1
        while step:
            if self.files.exists(self.commit_file(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version


class Snapshot:
    """A store's tables as of one commit. ``notes`` holds job progress metadata."""

    def __init__(self, store: Store, version: int):
        manifest = (
            json.loads(store.files.read_text(store.commit_file(version)))
            if version
            else {}
        )
        self.store = store
        self.version = version
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.tables: dict[str, dict] = manifest.get("tables", {})

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition values as sorted strings."""
        return sorted(self._folders(table))

    def is_unchanged(self, table: str, partition: Any, since: "Snapshot") -> bool:
        """Return whether a partition references the same immutable folders in both snapshots."""
        return self._folders(table).get(str(partition)) == since._folders(table).get(
            str(partition)
        )

    def read(self, table: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table, optionally pruning the scan to the given partitions."""
        if table not in self.tables:
            raise StoreError(f"There is no table {table} in {self.store.location}")
        folders = self._folders(table)
        partition_values = (
            folders if partitions is None else {str(value) for value in partitions}
        )
        scan_folders = [
            folder for value in partition_values for folder in folders.get(value, [])
        ]
        return self._scan(
            StructType.fromJson(self.tables[table]["schema"]), scan_folders
        )

    def _folders(self, table: str) -> dict[str, list[str]]:
        return self.tables[table]["folders"] if table in self.tables else {}

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.store.location}/{folder}" for folder in folders]
        return self.store.spark.read.schema(schema).parquet(*paths)


class Draft(Snapshot):
    """A pending commit. Reads include its staged writes, which may run concurrently."""

    def __init__(self, store: Store, version: int):
        super().__init__(store, version)
        self._listing = threading.Lock()

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table, optionally partitioned by a column, and return the written rows."""
        if partition_by:
            self._list(table, df.schema, self._write_parts(table, df, partition_by))
        else:
            self._list(table, df.schema, {_UNPARTITIONED: [self._write(table, df)]})
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.store.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def replace_clustered(self, table: str, df: DataFrame, key: str) -> None:
        """Overwrite a table, sorted by ``key`` into small Parquet pages to enable data skipping."""
        folder = self._write(table, df.orderBy(key), **_SMALL_PAGE_OPTIONS)
        self._list(table, df.schema, {_UNPARTITIONED: [folder]})

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append to an unpartitioned table and return only the newly written rows."""
        folder = self._write(table, df)
        existing_folders = self._folders(table).get(_UNPARTITIONED, [])
        if len(existing_folders) >= MAX_APPENDS:
            existing_folders = [
                self._write(table, self._scan(df.schema, existing_folders))
            ]
        self._list(table, df.schema, {_UNPARTITIONED: [*existing_folders, folder]})
        return self._scan(df.schema, [folder])

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, clear: Iterable[Any] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``clear``."""
        new_folders = self._write_parts(table, df, partition_by)
        with self._listing:
            self.forget(table, clear)
            self._list(table, df.schema, self._folders(table) | new_folders)

    def replace_partition(self, table: str, partition: Any, df: DataFrame) -> DataFrame:
        """Overwrite a single partition and return the written rows."""
        folder = self._write(table, df)
        with self._listing:
            self._list(
                table, df.schema, self._folders(table) | {str(partition): [folder]}
            )
        return self._scan(df.schema, [folder])

    def split(
        self, df: DataFrame, target: str, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several tables in a single pass to avoid recomputing an expensive DataFrame.

        ``target`` is a SQL expression for each row's destination table, and ``columns`` maps each
        table to its column names.
        """
        folders_by_table = self._write_parts("-".join(columns), df, target)
        for table, column_names in columns.items():
            schema = StructType([df.schema[name] for name in column_names])
            self._list(table, schema, {_UNPARTITIONED: folders_by_table.get(table, [])})

    def declare(self, table: str, schema: StructType) -> None:
        """Register a table's schema so it can be read as an empty table before its first write."""
        self._list(table, schema, self._folders(table))

    def forget(self, table: str, partitions: Iterable[Any] | None = None) -> None:
        """Drop a table or the given partitions from this commit onward, without deleting files."""
        if partitions is None:
            self.tables.pop(table, None)
        for value in partitions or ():
            self._folders(table).pop(str(value), None)

    def _list(
        self, table: str, schema: StructType, folders: dict[str, list[str]]
    ) -> None:
        self.tables[table] = {"schema": schema.jsonValue(), "folders": folders}

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None = None, **options: str
    ) -> str:
        folder = f"data/{table}/{self.version + 1:012d}-{uuid4().hex}"
        df.write.options(**options).parquet(
            f"{self.store.location}/{folder}", partitionBy=partition_by
        )
        return folder

    def _write_parts(
        self, table: str, df: DataFrame, partition_expr: str
    ) -> dict[str, list[str]]:
        folder = self._write(
            table, df.selectExpr("*", f"{partition_expr} AS {_PART}"), _PART
        )
        names = self.store.files.names_in(f"{self.store.location}/{folder}")
        return {
            unquote(name.partition("=")[2]): [f"{folder}/{name}"]
            for name in names
            if name.startswith(f"{_PART}=")
        }
