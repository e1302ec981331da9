"""Join prefiltering that shuffles key hashes to find candidate rows, so other rows avoid the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.frames import union_by_name
from viewlake.session import materialize

# Maximum number of rows whose keys are broadcast; above this, joins fall back to a shuffle.
SIEVE_ROWS = 2_000_000


@dataclass(frozen=True)
class KeyPrefilter:
    """A hash-based key filter with no false negatives. False positives require an exact check afterwards.

    Rows with equal keys always get the same result. If ``hashes`` is None, every row matches.
    """

    keys: Sequence[str]
    hashes: DataFrame | None = None

    @classmethod
    def of(
        cls, dfs: Iterable[DataFrame], keys: Sequence[str], at_least: int = 1
    ) -> KeyPrefilter:
        """Build a prefilter for keys with ``at_least`` rows or more across ``dfs``, in one counting pass."""
        hashed = union_by_name(
            df.select(F.xxhash64(*keys).alias("_caught")) for df in dfs
        )
        key_counts = materialize(
            hashed.groupBy("_caught").count().filter(F.col("count") >= at_least)
        )
        matched_count = key_counts.agg(F.sum("count")).first()[0] or 0
        return cls(
            keys,
            (
                F.broadcast(key_counts.select("_caught"))
                if matched_count <= SIEVE_ROWS
                else None
            ),
        )

    @property
    def is_fine(self) -> bool:
        return self.hashes is not None

    def caught(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi") if self.is_fine else rows

    def passed(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti") if self.is_fine else rows.limit(0)

    def caught_keys(self, rows: DataFrame) -> DataFrame:
        """Return the matching keys for the right side of a join, broadcast only if known to be small.

        ``rows`` must be one of the DataFrames used to build the prefilter.
        """
        return self.caught(rows.select(*self.keys)).hint(
            "broadcast" if self.is_fine else "merge"
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.hashes, F.xxhash64(*self.keys) == F.col("_caught"), how)
