"""Versioned, partitioned Parquet tables with atomic commits.

Overwriting a folder in place deletes the old data before the new data is durable. Instead, every write
goes to a new folder with one subfolder per date, and a small JSON manifest lists the folders that make
up each table. Committing the manifest atomically updates all tables in the store along with the writing
job's progress markers. A failed job leaves the tables unchanged.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewlake.operators.frames import create_empty_df
from viewlake.session import apply_required_settings
from viewlake.sources.files import Location

# A partition value as an integer. Dates use days since the Unix epoch, which avoids the year limit of `date`.
Partition = int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Event IDs account for much of a table's size, and Spark's default codec compresses hex strings poorly.
_CODEC = "zstd"


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job commits the same version first. No changes were applied; retry the job."""


@dataclass
class _Table:
    columns: dict[str, str]
    partition_by: str | None
    folders: dict[str, Partition] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def partition_of(self, folder: str) -> Partition:
        value = folder.rpartition("=")[2]
        if value == _NULL_PARTITION:
            return None
        return int(
            np.datetime64(value, "D").astype(int)
            if self.columns[self.partition_by] == "date"
            else value
        )


class Snapshot(Mapping[str, DataFrame]):
    """A point-in-time view of a store's tables, keyed by name and isolated from later writes."""

    def __init__(
        self,
        store: Store,
        version: int,
        tables: dict[str, _Table],
        marks: dict[str, Any],
    ):
        self.spark = store.spark
        self.version = version
        self.marks = marks
        self.root = store.root
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> dict[str, Partition]:
        """Map each of a table's data folders, relative to ``root / name``, to its partition value."""
        return dict(self._tables[name].folders) if name in self else {}

    def partitions(self, name: str) -> set[Partition]:
        return set(self.folders(name).values())

    def read(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}.")
        table = self._tables[name]
        base_path = self.root / name
        paths = [
            str(base_path / folder)
            for folder, partition in table.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, table.schema)
        df = (
            self.spark.read.schema(f"{table.schema}, write string")
            .option("basePath", str(base_path))
            .parquet(*paths)
        )
        return df.selectExpr(*(f"`{column}`" for column in table.columns))


class Transaction(Snapshot):
    """The uncommitted next version of a store. It reads its own writes; threads may write to different tables."""

    def declare(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist. ``partition_by`` names a date or integer column."""
        if name not in self:
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            columns = {
                column.name: column.dataType.simpleString() for column in struct_type
            }
            self._tables[name] = _Table(columns, partition_by)

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        self._tables.pop(name, None)
        self.declare(name, df.schema, partition_by)
        self.append(name, df)

    def append(
        self, name: str, df: DataFrame, gathered: bool = False
    ) -> set[Partition]:
        """Cast ``df`` to the table schema, write it to a new folder and return the partitions written.

        Set ``gathered`` to skip the shuffle for rows already clustered by partition, such as those read from the table.
        """
        table = self._tables[name]
        write_name = f"write={uuid.uuid4().hex}"
        df = df.selectExpr(
            *(
                f"cast(`{column}` as {data_type})"
                for column, data_type in table.columns.items()
            )
        )
        target = self.root / name / write_name
        if table.partition_by:
            # Rebalancing produces one file for a small partition and splits a large one.
            df = df if gathered else df.hint("rebalance", table.partition_by)
            df.write.parquet(
                str(target), partitionBy=table.partition_by, compression=_CODEC
            )
            new_folders = {
                f"{write_name}/{child.name}": table.partition_of(child.name)
                for child in target.children("*=*")
            }
        else:
            df.write.parquet(str(target), compression=_CODEC)
            new_folders = {write_name: None}
        table.folders |= new_folders
        return set(new_folders.values())

    def drop(self, name: str, partitions: Collection[Partition] | None = None) -> None:
        """Drop the given partitions, or all by default. Their folders remain and appear in `Store.unused_folders`."""
        table = self._tables[name]
        dropped_partitions = self.partitions(name) if partitions is None else partitions
        table.folders = {
            folder: partition
            for folder, partition in table.folders.items()
            if partition not in dropped_partitions
        }

    def replace(
        self, name: str, partitions: Collection[Partition] | None, df: DataFrame
    ) -> None:
        """Drop ``partitions`` and append ``df``, which may be derived from the data it replaces."""
        self.drop(name, partitions)
        self.append(name, df)


class Store:
    """A folder of tables that are committed together, such as the silver or gold layer."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Location(spark, location)
        self._versions = self.root / "_versions"
        apply_required_settings(spark)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. A store with no commits is at version 0."""
        latest_folder = self._versions.last_descendant("[0-9]*", depth=3)
        manifest = (
            json.loads((latest_folder / "tables.json").read_text())
            if latest_folder
            else {}
        )
        tables = {
            name: _Table(**metadata)
            for name, metadata in manifest.get("tables", {}).items()
        }
        return Snapshot(
            self, manifest.get("version", 0), tables, manifest.get("marks", {})
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its writes atomically on exit. Nothing is committed if the block raises."""
        base = self.snapshot()
        txn = Transaction(
            self,
            base.version + 1,
            copy.deepcopy(base._tables),
            copy.deepcopy(base.marks),
        )
        yield txn
        if (txn._tables, txn.marks) != (base._tables, base.marks):
            self._publish(txn)

    def _publish(self, txn: Transaction) -> None:
        tables = {name: asdict(table) for name, table in txn._tables.items()}
        version = txn.version
        manifest_json = json.dumps(
            {
                "writer": uuid.uuid4().hex,
                "version": version,
                "tables": tables,
                "marks": txn.marks,
            }
        )
        # Nest version folders in groups of 1,000, so finding the latest takes three small listings.
        target = (
            self._versions
            / f"{version // 10**6:06d}/{version // 1000 % 1000:03d}/{version % 1000:03d}"
        )
        with self._versions.draft() as staging_folder:
            (staging_folder / "tables.json").write_text(manifest_json)
            with suppress(FileExistsError):
                staging_folder.move_to(target)
        # A folder rename never overwrites the target, so only the first concurrent writer commits.
        if (target / "tables.json").read_text() != manifest_json:
            raise ConcurrentUpdateError(
                f"Version {version} of {self.root} was written by another job."
            )

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest snapshot does not reference.

        The library never deletes them, since running jobs may still read them. Use the storage system's
        lifecycle policy to expire those older than the duration of your longest job.
        """
        snapshot, unused = self.snapshot(), []
        for name in snapshot:
            active_folders = snapshot.folders(name)
            active_writes = {folder.partition("/")[0] for folder in active_folders}
            for write_folder in (self.root / name).children():
                if write_folder.name not in active_writes:
                    unused.append(write_folder)
                else:
                    unused += [
                        child
                        for child in write_folder.children("*=*")
                        if f"{write_folder.name}/{child.name}" not in active_folders
                    ]
        return list(map(str, unused))
