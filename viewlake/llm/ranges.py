"""Range partitioning on sampled boundaries, using only column expressions.

Unlike ``repartitionByRange``, it samples fixed-width keys regardless of value length and can look up
the ranges that a prefix overlaps. Each key has a salt appended, so a hot key spans many ranges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.frames import get_shuffle_partitions

KEY_BYTES = 64
HASH_BYTES = 8
SAMPLES_PER_RANGE = 50
MAX_SAMPLES = 1_000_000

_WIDTH = KEY_BYTES + HASH_BYTES


def hash_bytes(*columns: Column | str) -> Column:
    return F.unhex(F.lpad(F.hex(F.xxhash64(*columns)), 2 * HASH_BYTES, "0"))


def pad_to_width(key: Column, width: int, pad_byte: bytes = b"\x00") -> Column:
    return F.rpad(key.cast("binary"), width, F.lit(pad_byte))


def _salt_key(key: Column, salt: Column) -> Column:
    return F.concat(pad_to_width(key, KEY_BYTES), hash_bytes(salt))


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted, salted boundary keys. A key's range index is the number of boundaries less than or equal to it."""

    keys: tuple[bytes, ...]

    @classmethod
    def sample(cls, df: DataFrame, key: Column, salt: Column) -> RangeBoundaries:
        """Sample boundaries for one range per shuffle partition. Sampling affects partition balance, never results."""
        n_ranges = get_shuffle_partitions(df)
        fraction = min(
            1.0, min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES) / max(df.count(), 1)
        )
        sample = sorted(
            bytes(row[0])
            for row in df.sample(fraction, seed=0)
            .select(_salt_key(key, salt))
            .collect()
        )
        return cls(
            tuple(
                sorted(
                    {
                        sample[len(sample) * i // n_ranges]
                        for i in range(1, n_ranges)
                        if sample
                    }
                )
            )
        )

    def range_of(self, key: Column, salt: Column) -> Column:
        return self._search(_salt_key(key, salt))

    def reach_of(self, prefix: Column) -> tuple[Column, Column]:
        """Return the indices of the first and last ranges that can contain a key starting with ``prefix``."""
        truncated = F.substring(prefix.cast("binary"), 1, KEY_BYTES)
        return self._search(pad_to_width(truncated, _WIDTH)), self._search(
            pad_to_width(truncated, _WIDTH, b"\xff")
        )

    def partition(self, df: DataFrame, range_column: str) -> DataFrame:
        """Repartition into one partition per range."""
        return df.repartitionById(len(self.keys) + 1, range_column)

    def _search(self, key: Column) -> Column:
        """Find the range index by binary search. The key is stored in the accumulator so it is evaluated only once."""
        boundaries = F.lit(b"".join(self.keys))
        steps = F.array(
            *(F.lit(1 << bit) for bit in range(len(self.keys).bit_length(), -1, -1))
        )

        def search_step(acc: Column, step: Column) -> Column:
            probe = acc["passed"] + step
            can_advance = (probe <= len(self.keys)) & (
                F.substring(boundaries, (probe - 1) * _WIDTH + 1, _WIDTH) <= acc["key"]
            )
            return F.struct(
                F.when(can_advance, probe).otherwise(acc["passed"]).alias("passed"),
                acc["key"].alias("key"),
            )

        initial = F.struct(F.lit(0).alias("passed"), key.alias("key"))
        return F.aggregate(steps, initial, search_step, lambda acc: acc["passed"])
