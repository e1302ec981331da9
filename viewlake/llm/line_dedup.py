"""Line-level deduplication using sliding windows hashed across the whole corpus.

Only hashes and positions are shuffled to find duplicates. Each window's first occurrence is
computed with map-side partial aggregation, so boilerplate that appears on every page costs no
more than any other line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_document_results,
    unpack_row_struct,
)
from viewlake.operators.joins import lookup_join

WINDOW_LINES = 3

_WINDOW_HASH_COLUMNS = ["low_hash", "high_hash"]


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove all but the first occurrence of any ``window`` consecutive lines, within and across documents.

    Lines are split on line feeds, trimmed of spaces, tabs and carriage returns, and compared by a
    128-bit hash. Blank lines do not count towards a window, but are removed along with one that spans
    them. Occurrences are ordered by ``doc_id`` ascending, nulls first, then by line number.

    Replaces ``text`` and adds ``n_lines``, ``n_removed`` and ``removed_lines`` (merged, zero-based,
    end-exclusive line ranges). Null and empty texts have no lines and are left unchanged. Rows with
    the same id and text count as one document and get the same result; different texts with the same
    id are ordered by their hash.
    """
    windows = _hash_line_windows(docs, window)
    first_seen = (
        windows.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min("place").alias("earliest"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = (
        lookup_join(windows, first_seen, _WINDOW_HASH_COLUMNS, "inner")
        .filter("place != earliest")
        .select("place.*")
    )
    doc_ranges = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
    )
    merged_ranges = doc_ranges.select(
        *DOCUMENT_KEY, _merge_ranges(F.col("ranges")).alias("ranges")
    )

    text = F.col("row.text")
    lines = F.col("lines")
    ranges = F.col("ranges")
    removed = F.coalesce(ranges, F.array())
    return unpack_row_struct(
        join_document_results(docs, merged_ranges).withColumn(
            "lines", F.split(text, "\n")
        ),
        F.when(ranges.isNull(), text)
        .otherwise(F.array_join(_lines_outside_ranges(lines, ranges), "\n"))
        .alias("text"),
        F.when(text != "", F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        F.aggregate(
            removed,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        removed.alias("removed_lines"),
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its hash and ``place``, a struct of its document key and line range."""
    indexed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("at"), F.btrim(line, F.lit(" \t\r")).alias("line")
        ),
    )
    non_blank = docs.select(
        *document_key(),
        F.filter(indexed_lines, lambda item: item["line"] != "").alias("lines"),
    )
    n_windows = F.greatest(F.size("lines") - window + 1, F.lit(0))
    shifted = [
        F.slice("lines", shift + 1, n_windows).alias(f"line{shift}")
        for shift in range(window)
    ]
    lines = [F.col(f"line{shift}") for shift in range(window)]
    return non_blank.select(*DOCUMENT_KEY, F.inline(F.arrays_zip(*shifted))).select(
        *(
            F.xxhash64(F.lit(name), *(line["line"] for line in lines)).alias(name)
            for name in _WINDOW_HASH_COLUMNS
        ),
        F.struct(
            *DOCUMENT_KEY,
            lines[0]["at"].alias("start"),
            (lines[-1]["at"] + 1).alias("end"),
        ).alias("place"),
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""
    opening = F.filter(
        ranges, lambda span, i: (i == 0) | (span["start"] > F.get(ranges, i - 1)["end"])
    )
    closing = F.filter(
        ranges,
        lambda span, i: F.coalesce(
            F.get(ranges, i + 1)["start"] > span["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _lines_outside_ranges(lines: Column, ranges: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), ranges["end"])
    ends = F.concat(ranges["start"], F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
