"""URL allowlist and blocklist filtering, implemented as a sort-merge range join.

Reversing the domain labels turns ``www.example.com`` into the key ``com.example.www.``, so a host and
its subdomains form an interval of keys with a common prefix. URLs and rules are range-partitioned
and sorted together on that key. The intervals are either nested or disjoint, so a single scan with a
stack of active intervals finds each URL's rules. The rules table can be any size: a rule is replicated
only to the partitions its interval overlaps, and salting spreads a hot host across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlake.llm.frames import (
    Batches,
    ascii_lower,
    prepare_workers,
    unpack_row_struct,
    sanitize_text,
    row_struct,
)
from viewlake.llm.ranges import RangeBoundaries

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path runs from the end of the host to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.

    ``rules`` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. Precedence is by longest host plus path, then longest host, then ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as
    empty, and rules with a missing host or invalid verdict are ignored. Duplicate rows are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        row_struct(),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        F.xxhash64("url").alias("salt"),
    ).withColumn("key", _reverse_host(F.col("host")))
    boundaries = RangeBoundaries.sample(urls, F.col("key"), F.col("salt"))
    urls_with_range = urls.withColumn(
        "range", boundaries.range_of(F.col("key"), F.col("salt"))
    ).drop("salt")

    rules_with_range = (
        rules.select(
            ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
            "verdict",
        )
        .filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
        .withColumn("key", _reverse_host(F.col("host")))
        .withColumn("range", F.explode(F.sequence(*boundaries.reach_of(F.col("key")))))
    )
    merged = boundaries.partition(
        urls_with_range.unionByName(rules_with_range, allowMissingColumns=True), "range"
    )
    merged = merged.sortWithinPartitions("key", F.asc_nulls_last("verdict"))

    prepare_workers(pages.sparkSession)
    schema = StructType([merged.schema[name] for name in ("row", "host", "path")])
    classified = merged.mapInArrow(
        _classify_sorted_urls, schema.add("rule", "string").add("verdict", "string")
    )
    return unpack_row_struct(
        classified,
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _reverse_host(host: Column) -> Column:
    """The closing dot keeps ``badexample.com`` out of the interval of ``example.com``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


@dataclass
class _ActiveHostRules:
    """Rules for a host whose interval contains the key currently being scanned."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _classify_sorted_urls(batches: Batches) -> Batches:
    """Classify the URLs in one partition sorted by key.

    Within each key, ``allow`` rules must come first, then ``block`` rules, then URLs.
    """
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        best_matches = []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matching_rules = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(path)
                )
                best_matches.append(
                    max(
                        matching_rules,
                        key=lambda rule: len(rule[0]),
                        default=(None, None),
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        for index, name in enumerate(("rule", "verdict")):
            urls = urls.append_column(
                name, pa.array([match[index] for match in best_matches], pa.string())
            )
        yield urls
