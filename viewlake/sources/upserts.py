"""Upserts into date-partitioned tables, implemented with joins and whole-partition rewrites."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.operators.frames import union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.operators.sieve import KeyPrefilter
from viewlake.sources.store import Partition, Snapshot, Transaction

Days = Collection[Partition]

# Pending-table metadata columns: the store version that added the row, and whether it only amends an existing row.
REVISION, AMENDS = "revision", "amends"

# Each rewrite may add a file to a date partition. Above this average per partition, the next rewrite compacts them.
FILES_PER_DAY = 8


def count_rows_per_day(rows: DataFrame, date_column: str) -> dict[Partition, int]:
    """Return the row count for each date. Safe to collect, since there is only one result row per date."""
    return dict(rows.groupBy(F.unix_date(date_column)).count().collect())


def compact_partitions(txn: Transaction, name: str, min_folders: int = 16) -> None:
    """Compact the partitions that frequent appends have fragmented across at least ``min_folders`` folders."""
    fragmented = {
        partition
        for partition, folder_count in Counter(txn.folders(name).values()).items()
        if folder_count >= min_folders
    }
    if fragmented:
        txn.replace(name, fragmented, txn.read(name, fragmented))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, which stages frequent changes in a small pending table.

    `revise` only appends to the pending table, so its cost does not depend on the size of the base table.
    `read` overlays the pending rows on the base rows, and a periodic `fold` merges them into the base table.
    Pending rows are deduplicated by key, keeping the greatest by ``order`` and breaking ties by latest revision.
    """

    name: str
    schema: str
    key: str
    order: tuple[str, ...] = ()
    date_column: str = "occurred_date"
    # Whether an update can move a row to a different date partition.
    dates_move: bool = True

    @property
    def pending(self) -> str:
        return f"{self.name}_pending"

    def declare(self, txn: Transaction) -> None:
        txn.declare(self.name, self.schema, self.date_column)
        txn.declare(
            self.pending,
            f"{self.schema}, {REVISION} bigint, {AMENDS} boolean",
            self.date_column,
        )

    def revise(
        self, txn: Transaction, rows: DataFrame, amends: bool = False
    ) -> set[Partition]:
        """Stage inserts or updates and return their date partitions. ``amends`` excludes them from `fold`'s counts."""
        return txn.append(
            self.pending,
            rows.withColumns({REVISION: F.lit(txn.version), AMENDS: F.lit(amends)}),
        )

    def read(self, tables: Snapshot, days: Days | None = None) -> DataFrame:
        """Return the current rows, optionally for ``days`` only. With pending rows, a full read adds a key scan."""
        base_df = tables.read(self.name, days)
        if not tables.folders(self.pending):
            return base_df
        pending_df = tables[self.pending]
        prefilter = self._sieve_for_reading(tables, days)
        updates_df = (
            prefilter.passed(pending_df)
            .drop(REVISION, AMENDS)
            .unionByName(self._newest(tables, prefilter))
        )
        if days is not None:
            epoch_day = F.unix_date(self.date_column)
            updates_df = updates_df.filter(
                epoch_day.isin([day for day in days if day is not None])
                | (epoch_day.isNull() & (None in days))
            )
        return self._matching(
            base_df, prefilter.caught_keys(pending_df), "left_anti"
        ).unionByName(updates_df)

    def newest_pending(self, tables: Snapshot) -> DataFrame:
        return self._newest(tables, KeyPrefilter([self.key]))

    def replaced_by(
        self, tables: Snapshot, rows: DataFrame, days: Days | None = None
    ) -> DataFrame:
        """Return the base rows that share a key with ``rows``."""
        base_df = tables.read(self.name, days)
        if not tables.folders(self.name):
            return base_df
        return self._matching(
            base_df, self._repeated(base_df, rows).caught_keys(rows), "left_semi"
        )

    def fold(self, txn: Transaction) -> tuple[int, int]:
        """Merge the pending rows into the base table and return the updated and inserted row counts."""
        if not txn.folders(self.pending):
            return 0, 0
        pending_df = txn[self.pending]
        days = None if self.dates_move else txn.partitions(self.pending)
        prefilter = self._repeated(txn.read(self.name, days), pending_df)
        unique_df = prefilter.passed(pending_df)
        candidates_df = prefilter.caught(pending_df)
        per_key_df = union_by_name(
            [
                unique_df.select(self.key, AMENDS),
                candidates_df.groupBy(self.key).agg(F.every(AMENDS).alias(AMENDS)),
            ]
        )
        key_count, upserted_count = per_key_df.agg(
            F.count(self.key), F.count(F.when(~F.col(AMENDS), F.col(self.key)))
        ).first()
        updates_df = union_by_name(
            [
                unique_df,
                self._newest(txn, prefilter).hint("rebalance", self.date_column),
            ]
        )
        inserted_count = key_count - self._rewrite(
            txn, prefilter, pending_df, updates_df, days
        )
        txn.drop(self.pending)
        return upserted_count - inserted_count, inserted_count

    def upsert(
        self, txn: Transaction, rows: DataFrame, days: Days | None = None
    ) -> int:
        """Upsert ``rows`` directly into the base table and return the number of rows replaced.

        Only partitions with a matching key are rewritten. ``days`` optionally limits the partitions searched.
        """
        prefilter = self._repeated(txn.read(self.name, days), rows)
        return self._rewrite(
            txn, prefilter, rows, rows.hint("rebalance", self.date_column), days
        )

    def _rewrite(
        self,
        txn: Transaction,
        prefilter: KeyPrefilter,
        versions_df: DataFrame,
        gathered: DataFrame,
        days: Days | None,
    ) -> int:
        """Replace base rows matching ``versions_df`` by key with the date-clustered ``gathered``; return the match count.

        Unchanged rows in the affected partitions are copied without a shuffle, unless there are too many keys or files.
        """
        keys_df = prefilter.caught_keys(versions_df)
        replaced_per_day = count_rows_per_day(
            self._matching(txn.read(self.name, days), keys_df, "left_semi"),
            self.date_column,
        )
        affected_df = txn.read(self.name, replaced_per_day)
        unchanged_df = self._matching(affected_df, keys_df, "left_anti")
        if not prefilter.is_fine or len(affected_df.inputFiles()) > FILES_PER_DAY * len(
            replaced_per_day
        ):
            unchanged_df = unchanged_df.hint("rebalance", self.date_column)
        txn.drop(self.name, replaced_per_day)
        txn.append(
            self.name,
            unchanged_df.unionByName(gathered.select(unchanged_df.columns)),
            gathered=True,
        )
        return sum(replaced_per_day.values())

    def _newest(self, tables: Snapshot, prefilter: KeyPrefilter) -> DataFrame:
        """Return the latest pending row per key matching ``prefilter``. A window allows column pruning before the shuffle."""
        newest_first = Window.partitionBy(self.key).orderBy(
            *(F.expr(sort_expr).desc() for sort_expr in (*self.order, REVISION))
        )
        ranked_df = prefilter.caught(tables[self.pending]).withColumn(
            "_rank", F.row_number().over(newest_first)
        )
        return ranked_df.filter("_rank = 1").drop("_rank", REVISION, AMENDS)

    def _sieve_for_reading(self, tables: Snapshot, days: Days | None) -> KeyPrefilter:
        """Build the key prefilter for a read. Only full reads count keys, as the scan does not pay off for a few dates."""
        return (
            self._repeated(tables[self.name], tables[self.pending])
            if days is None
            else KeyPrefilter([self.key])
        )

    def _repeated(self, *dfs: DataFrame) -> KeyPrefilter:
        """Build a prefilter for duplicate keys. Only these need a join; rows with a unique key are already current."""
        return KeyPrefilter.of(dfs, [self.key], at_least=2)

    def _matching(self, base_df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        return lookup_join(base_df, rows.select(self.key), [self.key], how)
