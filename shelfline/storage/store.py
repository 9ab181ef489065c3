"""A store of Parquet tables with atomic multi-table commits.

Spark alone cannot atomically publish two tables, or a table and a job's progress, so the store stages
every change outside the tables. A small JSON commit file, written last, lists the folders that make
up each table and records the job's progress. Only then are superseded folders moved out of the
tables and new ones moved in, so any Parquet reader sees only committed rows::

    <root>/_commits/0000000007.json
    <root>/objects/write-id=<id>/part-*.parquet
    <root>/history/night=2025-03-01/write-id=<id>/part-*.parquet
    <root>/_staged/...   <root>/_retired/...

A job that stops before committing leaves no visible changes and resumes from the last commit. If a move
fails, the earlier moves are rolled back. After a failed move or a crash, pending moves are completed the
next time the store is opened. Files are never deleted or modified in place, but a DataFrame becomes
invalid once the rows it reads are replaced. A store supports one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfline.operators.frames import conform_to_schema, merge_schemas
from shelfline.storage import files
from shelfline.storage.scratch import new_folder

_COMMITS = "_commits"
_STAGED = "_staged"
_RETIRED = "_retired"
_WRITE_ID = "write-id"


@dataclass(frozen=True)
class TableMetadata:
    """A table's metadata in a commit. Folders are relative to the table root, oldest first."""

    schema: dict[str, Any]
    partition_by: str | None
    folders: list[str]


class Snapshot:
    """A store's tables and job progress as of one commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        latest_file = files.find_last_matching(
            spark, files.join(root, _COMMITS), "*.json"
        )
        commit = (
            json.loads(files.read_text(spark, files.join(root, _COMMITS, latest_file)))
            if latest_file
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.progress: dict[str, Any] = commit.get("progress", {})
        self.tables = {
            name: TableMetadata(**table)
            for name, table in commit.get("tables", {}).items()
        }
        self._staged: set[str] = set()
        _finish_moves(spark, root, commit.get("moves", []))

    def read(
        self, name: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partition values."""
        table = self.tables[name]
        folders = (
            table.folders
            if partitions is None
            else _filter_by_partitions(table.folders, partitions)
        )
        return self._read_folders(name, folders)

    def partitions(self, name: str) -> set[str]:
        """Return a table's partition values as strings."""
        return set(map(_parse_partition_value, self.tables[name].folders))

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name].schema)
        paths_by_base = defaultdict(list)
        for folder in folders:
            base = self._base(name, folder)
            paths_by_base[base].append(files.escape_glob(files.join(base, folder)))
        dfs = []
        for base, paths in paths_by_base.items():
            options = {"basePath": base} if self.tables[name].partition_by else {}
            df = self.spark.read.schema(schema).options(**options).parquet(*paths)
            dfs.append(df.select(*schema.names) if options else df)
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def _base(self, name: str, folder: str) -> str:
        is_staged = files.join(name, folder) in self._staged
        return (
            files.join(self.root, _STAGED, name)
            if is_staged
            else files.join(self.root, name)
        )


class Transaction(Snapshot):
    """Staged changes on top of a snapshot. ``read`` sees the transaction's own uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._published = _referenced_folders(self.tables)
        self._last_written: dict[str, list[str]] = {}

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        add_columns: bool = False,
    ) -> None:
        """Append rows, matching columns by name. The first write creates the table and defines its schema."""
        if name not in self.tables:
            self.replace(name, df, partition_by)
            return
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        df = conform_to_schema(
            df, merge_schemas(schema, df.schema) if add_columns else schema
        )
        self._write(name, df, table.partition_by, kept=table.folders)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        self._write(name, df, partition_by, kept=[])

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partitions: Collection[object],
        rebalance: bool = True,
    ) -> None:
        """Overwrite only the listed partitions, clearing any for which ``df`` has no rows.

        Without ``rebalance`` there is no shuffle, and each task writes a file to every partition it has rows for.
        """
        folders = self.tables[name].folders if name in self.tables else []
        replaced = set(_filter_by_partitions(folders, partitions))
        self._write(
            name,
            df,
            partition_by,
            [folder for folder in folders if folder not in replaced],
            rebalance,
        )

    def written(self, name: str) -> DataFrame:
        """Read back the rows from the last write to a table, to avoid recomputing them."""
        return self._read_folders(name, self._last_written[name])

    def add_folder(self, name: str, write_files: Callable[[str], None]) -> None:
        """Stage a folder populated by ``write_files``, for output that Spark's writer cannot produce."""
        folder = f"{_WRITE_ID}={self._new_write_id()}"
        existing = self.tables[name].folders if name in self.tables else []
        write_files(files.join(self.root, _STAGED, name, folder))
        self._record(
            name,
            TableMetadata(StructType().jsonValue(), None, [*existing, folder]),
            [folder],
        )

    def commit(self) -> None:
        """Commit the staged writes and progress. Raises ``FileExistsError`` if another writer committed first."""
        active = _referenced_folders(self.tables)
        retire_moves = [
            (folder, files.join(_RETIRED, folder))
            for folder in sorted(self._published - active)
        ]
        staged_moves = [
            (
                files.join(_STAGED, folder),
                folder if folder in active else files.join(_RETIRED, folder),
            )
            for folder in sorted(self._staged)
        ]
        self.version += 1
        commit = {
            "version": self.version,
            **_serialize_snapshot(self),
            "moves": retire_moves + staged_moves,
        }
        files.create_text(
            self.spark,
            files.join(self.root, _COMMITS, f"{self.version:010d}.json"),
            json.dumps(commit),
        )
        _finish_moves(self.spark, self.root, commit["moves"])
        self._staged, self._published = set(), active

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        kept: list[str],
        rebalance: bool = True,
    ) -> None:
        base = files.join(self.root, _STAGED, name)
        write_id = self._new_write_id()
        if partition_by is None:
            new_folders = [f"{_WRITE_ID}={write_id}"]
            df.write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
                files.join(base, *new_folders)
            )
        else:
            # Rebalancing coalesces small partitions into fewer files and splits large ones.
            tagged = (
                df.hint("rebalance", partition_by) if rebalance else df
            ).withColumn(_WRITE_ID, lit(write_id))
            tagged.write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
                base, "append", [partition_by, _WRITE_ID]
            )
            new_folders = files.list_matching(
                self.spark, base, f"*/{_WRITE_ID}={write_id}"
            )
        self._record(
            name,
            TableMetadata(
                df.schema.toNullable().jsonValue(), partition_by, kept + new_folders
            ),
            new_folders,
        )

    def _new_write_id(self) -> str:
        return f"w{self.version + 1}-{uuid.uuid4().hex}"

    def _record(self, name: str, table: TableMetadata, new_folders: list[str]) -> None:
        self.tables[name] = table
        self._staged.update(files.join(name, folder) for folder in new_folders)
        self._last_written[name] = new_folders


class Store:
    """A transactional collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, prefix: str) -> "Store":
        """Open the store at ``root``, or a new one under the checkpoint folder if no root is given."""
        return cls(spark, root or new_folder(spark, prefix))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def read(
        self, name: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        return self.snapshot().read(name, partitions)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored result."""
        with self.transaction() as transaction:
            transaction.replace(name, df)
        return transaction.read(name)

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by repeated appends, without changing its rows."""
        with self.transaction() as transaction:
            transaction.replace(
                name, transaction.read(name), transaction.tables[name].partition_by
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes and progress, unless it raises or changes nothing.

        Raises ``FileExistsError`` if another writer has committed since the transaction began.
        """
        transaction = Transaction(self.spark, self.root)
        initial_state = json.dumps(_serialize_snapshot(transaction))
        yield transaction
        if json.dumps(_serialize_snapshot(transaction)) != initial_state:
            transaction.commit()


def _serialize_snapshot(snapshot: Snapshot) -> dict[str, Any]:
    return {
        "progress": snapshot.progress,
        "tables": {name: asdict(table) for name, table in snapshot.tables.items()},
    }


def _referenced_folders(tables: dict[str, TableMetadata]) -> set[str]:
    return {
        files.join(name, folder)
        for name, table in tables.items()
        for folder in table.folders
    }


def _finish_moves(spark: SparkSession, root: str, moves: list[tuple[str, str]]) -> None:
    """Apply a commit's pending moves. Moves run in order, so if the last one is complete, all are."""
    if moves and files.exists(spark, files.join(root, moves[-1][0])):
        paths = [
            (files.join(root, source), files.join(root, target))
            for source, target in moves
        ]
        files.move_all(
            spark,
            [
                (source, target)
                for source, target in paths
                if files.exists(spark, source)
            ],
        )


def _filter_by_partitions(
    folders: list[str], partitions: Collection[object]
) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.split("/")[0].partition("=")[2])
