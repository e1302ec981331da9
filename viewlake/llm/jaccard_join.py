"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of the candidates.

1. Documents with the same words are deduplicated into one node with a MinHash signature.
2. Nodes that share an LSH band are candidates. Their signatures are compared incrementally, and a
   pair is pruned as soon as it is too unlikely to reach the threshold.
3. The connected components of the remaining pairs form candidate groups. Only their texts are fetched,
   and exact similarities are computed within each group.
4. The connected components of the verified edges form the final clusters.

Steps 2 and 3 run in size-bounded tiles and emit only spanning edges and counts, never all pairs. The
runtime for one candidate group is still quadratic in its distinct texts, as its edge count can be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm import frames
from viewlake.llm.frames import DOCUMENT_KEY, Batches
from viewlake.llm.minhash import VALUE_TYPE, SimilarityConfig
from viewlake.llm.text import buffers, text_slices
from viewlake.llm.tiles import (
    BOTH,
    LEFT,
    RIGHT,
    union_edges,
    replicate_to_tiles,
    rebatch_by_tile,
)
from viewlake.operators.components import connected_components
from viewlake.operators.joins import lookup_join

BLOCK_SIGNATURES = 512
BLOCK_TEXTS = 256
BLOCK_TEXT_BYTES = 2 << 20
SHINGLES_PER_PRODUCT = 8192

_SKETCHES = "doc_id long, text_hash long, bytes long, digest binary, signature binary"


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents whose word-shingle Jaccard similarity reaches the threshold, and cluster them transitively.

    Returns for each input row only ``doc_id``, ``class_id`` (the smallest id in its cluster),
    ``class_size`` and ``n_links`` (the number of other rows similar to it, including exact duplicates).

    Words are separated by ASCII whitespace, with A to Z lower-cased. A text with too few words is one
    shingle. A null, empty or blank text has no links. The threshold is inclusive. Repeated rows are
    duplicates of each other; rows with a null or duplicate id are compared by their own text, and a
    cluster with only null ids has a null ``class_id``.
    """
    return _cluster_documents(docs, similarity).selectExpr(
        "doc_id", "leader.doc_id as class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per `mark_near_duplicates` cluster, choosing one with the smallest id."""
    is_leader = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("text_hash") == F.col("leader.text_hash")
    )
    key_counts = (
        _cluster_documents(docs, similarity)
        .filter("class_size > 1")
        .groupBy(*DOCUMENT_KEY, is_leader.alias("leads"))
        .count()
    )
    duplicate_keys = frames.settle(
        key_counts.filter("not leads or count > 1").drop("count")
    )
    df = docs.select(frames.row_struct(), *frames.document_key())
    deduplicated = lookup_join(
        df,
        frames.broadcast_if_small(duplicate_keys),
        DOCUMENT_KEY,
        "left_anti",
        match_nulls=True,
    )
    duplicate_leaders = duplicate_keys.filter("leads")
    if not duplicate_leaders.isEmpty():
        leader_rows = lookup_join(
            df,
            frames.broadcast_if_small(duplicate_leaders),
            DOCUMENT_KEY,
            "left_semi",
            match_nulls=True,
        )
        deduplicated = deduplicated.unionByName(
            leader_rows.groupBy(*DOCUMENT_KEY).agg(F.first("row").alias("row"))
        )
    return frames.unpack_row_struct(deduplicated)


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, its cluster representative's key (``leader``), ``class_size`` and ``n_links``."""
    texts = docs.select(*frames.document_key(), frames.sanitize_text().alias("text"))
    sketches = frames.settle(
        frames.map_batches(texts, partial(_compute_signatures, similarity), _SKETCHES)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    nodes = frames.settle(
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = frames.settle(
        _find_verified_edges(
            texts, nodes, _find_candidate_groups(nodes, similarity), similarity
        )
    )

    components = connected_components(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = frames.settle(
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter("n_links > 0")
        .select(
            "digest",
            "first",
            "copies",
            "n_links",
            F.coalesce("root", "node").alias("root"),
        )
    )
    clusters = linked_nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    assignments = lookup_join(
        linked_nodes.drop("first", "copies"), clusters, ["root"], "inner"
    )
    return lookup_join(
        sketches.select(*DOCUMENT_KEY, "digest"), assignments, ["digest"]
    ).select(
        *DOCUMENT_KEY,
        F.coalesce("leader", sort_key).alias("leader"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _find_candidate_groups(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``node`` and ``group`` of every node in a candidate pair that remains after pruning."""
    band_bytes = similarity.band_values * VALUE_TYPE.itemsize
    band_keys = [
        F.xxhash64(F.lit(i), F.substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(similarity.bands)
    ]
    bands = nodes.select("node", F.explode(F.array(*band_keys)).alias("group"))
    buckets = bands.groupBy("group").count().filter("count > 1")
    buckets = buckets.select(
        "group", F.ceil(F.col("count") / BLOCK_SIGNATURES).alias("blocks")
    )
    candidates = lookup_join(bands, buckets, ["group"], "inner").join(
        nodes.select("node", "signature"), "node"
    )
    edges = frames.map_batches(
        replicate_to_tiles(candidates),
        partial(_prune_candidates, similarity),
        "node long, root long",
    )
    components = connected_components(frames.settle(edges)).withColumnRenamed(
        "root", "group"
    )
    return components.unionByName(
        components.select(F.col("group").alias("node"), "group").distinct()
    )


def _find_verified_edges(
    texts: DataFrame,
    nodes: DataFrame,
    candidate_groups: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return, per node and tile, the number of similar documents (``links``) and the ``root`` of its local component."""
    members = (
        candidate_groups.join(nodes, "node")
        .select("node", "group", "copies", "bytes", "first.*")
        .drop("has_no_id")
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_TEXT_BYTES)
    )
    block_counts = members.groupBy("group").agg(
        F.least(n_blocks, F.count("*")).alias("blocks")
    )
    members = frames.settle(
        lookup_join(members, block_counts, ["group"], "inner").drop("bytes")
    )
    candidate_texts = lookup_join(
        texts,
        frames.broadcast_if_small(members),
        DOCUMENT_KEY,
        "inner",
        match_nulls=True,
    )
    tiles = replicate_to_tiles(
        candidate_texts.drop(*DOCUMENT_KEY).dropDuplicates(["node"])
    )
    return frames.map_batches(
        tiles,
        partial(_verify_candidates, similarity),
        "node long, root long, links long",
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[list]:
    for docs in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        yield [
            docs["doc_id"],
            docs["text_hash"],
            pc.binary_length(docs["text"]),
            *similarity.sketch(docs["text"]),
        ]


def _prune_candidates(similarity: SimilarityConfig, batches: Batches) -> Iterator[list]:
    """Yield spanning edges for the pairs that pass pruning. Vectorized across tiles, one row distance at a time."""
    for batch, offsets in rebatch_by_tile(batches):
        signatures = (
            buffers(batch["signature"])[0].view(VALUE_TYPE).reshape(len(batch), -1)
        )
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        sides = batch["side"].to_numpy()
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        labels = np.arange(len(nodes))
        left = np.arange(len(batch))
        for distance in count(1):
            left = left[left + distance < tile_ends[left]]
            if not len(left):
                break
            right = left + distance
            needs_check = ((sides[left] | sides[right]) == BOTH) & (
                labels[node_indices[left]] != labels[node_indices[right]]
            )
            if needs_check.any():
                remaining_pairs = similarity.prune(
                    signatures, left[needs_check], right[needs_check]
                )
                union_edges(
                    labels, *(node_indices[endpoints] for endpoints in remaining_pairs)
                )
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        yield [nodes[non_roots], nodes[labels[non_roots]]]


def _verify_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[list]:
    for batch, offsets in rebatch_by_tile(batches):
        nodes, doc_counts, sides = (
            batch[name].to_numpy() for name in ("node", "copies", "side")
        )
        roots = nodes.copy()
        link_counts = np.zeros(len(batch), np.int64)
        for tile in (slice(*bounds) for bounds in pairwise(offsets.tolist())):
            left, right = _find_similar_pairs(
                batch["text"][tile], sides[tile], similarity
            )
            labels = np.arange(tile.stop - tile.start)
            union_edges(labels, left, right)
            roots[tile] = nodes[tile][labels]
            np.add.at(link_counts[tile], left, doc_counts[tile][right])
            np.add.at(link_counts[tile], right, doc_counts[tile][left])
        yield [
            nodes[link_counts > 0],
            roots[link_counts > 0],
            link_counts[link_counts > 0],
        ]


def _find_similar_pairs(
    texts: pa.Array, sides: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in one tile that reach the threshold.

    Intersection sizes are computed by multiplying binary incidence matrices of the shared shingles.
    """
    shingles, text_indices = similarity.shingle_sets(texts)
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    text_indices = text_indices[shared_mask]

    left = np.flatnonzero(sides & LEFT)
    right = np.flatnonzero(sides & RIGHT)
    intersections = np.zeros((len(left), len(right)))
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (len(texts), min(SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    is_similar = (
        intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
        >= similarity.threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if sides[0] == BOTH else is_similar
    )
    return left[rows], right[columns]
