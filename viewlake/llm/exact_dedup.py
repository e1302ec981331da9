"""Sort-based exact deduplication using only DataFrame operations.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal texts
adjacent, and each text is compared in full with the previous one. Equality never relies on a hash.

A duplicate group may span range boundaries, so a skewed group is spread over many tasks. The runs
at those boundaries, about two per range, are then merged by comparing their first texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.frames import ascii_lower, settle, unpack_row_struct
from viewlake.llm.ranges import (
    HASH_BYTES,
    KEY_BYTES,
    RangeBoundaries,
    pad_to_width,
    hash_bytes,
)

KeepStrategy = Literal["smallest", "largest"]


def mark_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Find the texts that are identical after lower-casing A to Z.

    Returns for each input row only ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). A null text is treated as empty. A null id is
    kept only if its group has no non-null id. Among rows with the same id and text, exactly one is kept.
    """
    return unpack_row_struct(
        _sort_and_compare(docs, keep, ["doc_id"]),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, unchanged."""
    return unpack_row_struct(_sort_and_compare(docs, keep, ["*"]).filter("kept"))


def _normalize_text(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit(""))).cast("binary")


def _range_key(content: Column) -> Column:
    """Build a partition key from the content's prefix and a hash, which spreads out texts that share a prefix."""
    return F.concat(pad_to_width(content, KEY_BYTES - HASH_BYTES), hash_bytes(content))


def _sort_and_compare(
    docs: DataFrame, keep: KeepStrategy, passthrough_columns: Sequence[str]
) -> DataFrame:
    keep_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]
    boundaries = RangeBoundaries.sample(
        docs, _range_key(_normalize_text(F.col("text"))), F.col("doc_id")
    )
    first_range, last_range = boundaries.reach_of(F.col("key"))
    df = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        _normalize_text(F.col("text")).alias("content"),
    )
    df = df.withColumn("key", _range_key(F.col("content"))).select(
        "row",
        "content",
        boundaries.range_of(F.col("key"), F.col("row.doc_id")).alias("range"),
        (first_range != last_range).alias("is_cut"),
    )
    if "text" in df.schema["row"].dataType.names:
        # Normalising again is cheaper than shuffling both the raw and the normalised text.
        df = boundaries.partition(df.drop("content"), "range").withColumn(
            "content", _normalize_text(F.col("row.text"))
        )
    else:
        df = boundaries.partition(df, "range")

    sort_window = Window.partitionBy("range").orderBy(
        "content", keep_order("row.doc_id")
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    compared = df.withColumns(
        {
            "leads": ~F.lag("content").over(sort_window).eqNullSafe(F.col("content")),
            "place": F.row_number().over(sort_window),
        }
    ).select(
        "row",
        "range",
        "place",
        "leads",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("leads") & F.col("is_cut"), F.col("content")).alias("cut_content"),
    )
    numbered = compared.withColumn("run", F.count_if("leads").over(cumulative_window))
    first_doc_id = F.when(F.col("leads"), F.col("row.doc_id"))
    runs = settle(
        numbered.withColumns(
            {
                "run_id": F.max(first_doc_id).over(run_window),
                "run_size": F.count("*").over(run_window),
            }
        )
    )

    content_window = Window.partitionBy("cut_content")
    merged_runs = runs.filter(F.col("cut_content").isNotNull()).select(
        "range",
        "run",
        F.first("run_id")
        .over(content_window.orderBy(keep_order("run_id")))
        .alias("group_id"),
        F.sum("run_size").over(content_window).alias("total"),
    )
    keep_id = F.coalesce("group_id", "run_id")
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("total", "run_size"),
            "kept": F.col("leads") & F.col("run_id").eqNullSafe(keep_id),
        }
    )
