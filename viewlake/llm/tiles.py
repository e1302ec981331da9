"""Tiled all-pairs comparison within groups, with bounded task sizes and no materialised pairs.

A large group is split into blocks, and each pair of blocks forms a tile. Every pair of members is
compared in exactly one tile, and a group's tiles are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.frames import Batches, get_shuffle_partitions
from viewlake.llm.text import run_offsets

# The side of the tile a member is on. Diagonal tiles use BOTH, as they compare a block with itself.
LEFT, RIGHT, BOTH = 1, 2, 3


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each row to its tiles. Requires ``group``, ``node`` and ``blocks`` (the group's block count)."""
    n_partitions = get_shuffle_partitions(members)
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other_block = F.col("other")
    min_block = F.least(block, other_block)
    max_block = F.greatest(block, other_block)
    tiles = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).withColumns(
        {
            "tile": F.shiftright(max_block * (max_block + 1), 1) + min_block,
            "side": F.when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH)
            .cast("byte"),
        }
    )
    partition_id = (
        F.pmod(F.xxhash64("group"), F.lit(n_partitions)) + F.col("tile")
    ) % n_partitions
    return (
        tiles.drop("blocks", "other")
        .repartitionById(n_partitions, partition_id.cast("int"))
        .sortWithinPartitions("group", "tile")
    )


def rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition so that no tile spans batches. Yield each batch with its tile offsets."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch]) if carryover else batch
        offsets = run_offsets(rows["group"].to_numpy(), rows["tile"].to_numpy())
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        carryover = [rows[offsets[-2] :]]
    for rows in carryover:
        yield rows, np.array([0, len(rows)])


def union_edges(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find in place, labelling each node with the smallest node in its component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (grandparents := labels[labels])).any():
            labels[:] = grandparents
