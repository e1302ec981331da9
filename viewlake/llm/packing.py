"""Sequence packing of training examples using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens. The dot-product heuristic fills one
sequence at a time, always choosing the piece whose demand vector best matches the remaining
capacity, so it pairs long prompts with long completions. See Panigrahy et al., "Heuristics for
Vector Bin Packing" (2011).

Each task tokenizes and packs its own partition using a bounded pool of pieces. There is no shuffle,
and no sequence depends on another task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.frames import Batches, map_batches, sanitize_text
from viewlake.llm.text import text_slices
from viewlake.llm.token_ids import get_cached_encoder

POOL_PIECES = 4096
_TOKENS_PER_BATCH = 1 << 19

SEQUENCE_SCHEMA = (
    "sequence_id long, ids binary, n_tokens long, n_loss_tokens long, pieces array<struct<"
    "doc_id: long, start: long, length: long, offset: long, loss_tokens: long, doc_tokens: long>>"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    """A contiguous slice of one example's token ids, of which the last ``loss_tokens`` contribute to the loss."""

    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    examples: DataFrame,
    tokenizer_json: bytes,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
    prompt_column: str | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize and pack all examples. Returns one row of `SEQUENCE_SCHEMA` per sequence.

    An example consists of its optional prompt tokens, which are masked from the loss, followed by the
    ``text`` tokens and ``end_id``, which are not. It is split only if it exceeds a limit by itself, and
    each token belongs to exactly one piece. ``ids`` holds little-endian 32-bit token ids without padding.
    A piece's ``start`` is relative to its example and its ``offset`` to the sequence. Sequence ids are
    unique but not consecutive.

    A null or empty text encodes to just ``end_id``. Duplicate rows and rows with a null id are all packed.
    Ties between pieces are broken by length, longest first. Other columns are ignored.
    """
    prompt = sanitize_text(prompt_column) if prompt_column else F.lit("")
    inputs = examples.select(
        F.col("doc_id").cast("long"),
        prompt.alias("prompt"),
        sanitize_text().alias("text"),
    )
    tokenizer = examples.sparkSession.sparkContext.broadcast(tokenizer_json)
    return map_batches(
        inputs,
        partial(_pack_partition, tokenizer, limits, end_id, pool_pieces),
        SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, with its slice of ``ids`` and their CRC-32."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    pieces = pieces.withColumn(
        "ids", F.substring("ids", 4 * F.col("offset") + 1, 4 * F.col("length"))
    )
    example_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(
        *example_columns, "sequence_id", "offset", "loss_tokens", "ids"
    )


def bin_pack_pieces(pieces: list[Piece], limits: SequenceLimits) -> list[list[Piece]]:
    """Pack pieces greedily by the dot product of demand and remaining capacity, both normalized by the limits."""
    pending = defaultdict(list)
    for piece in reversed(pieces):
        pending[piece.length, 1, piece.loss_tokens].append(piece)
    demand_keys = sorted(pending, reverse=True)
    demands = np.array(demand_keys, float).reshape(-1, 3)
    capacity = np.array(astuple(limits), float)
    weighted_demands = demands / capacity**2
    tokens = demands[:, 0].copy()
    loss_tokens = demands[:, 2].copy()

    sequences = []
    while pending:
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            scores = (weighted_demands @ remaining) * (
                (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            )
            best = scores.argmax()
            if not scores[best]:
                break
            sequence.append(pending[demand_keys[best]].pop())
            remaining -= demands[best]
            if not pending[demand_keys[best]]:
                del pending[demand_keys[best]]
                weighted_demands[best] = 0
        sequences.append(sequence)
    return sequences


def _tokenize_into_pieces(
    tokenizer: Broadcast, limits: SequenceLimits, end_id: int, batches: Batches
) -> Iterator[Piece]:
    encoder = get_cached_encoder(tokenizer.value)
    eos = np.array([end_id], np.uint32)
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in text_slices(batch["text"])
    ):
        encoded = zip(
            chunk["doc_id"].to_pylist(),
            encoder.encode(chunk["prompt"]),
            encoder.encode(chunk["text"]),
        )
        for doc_id, prompt, completion in encoded:
            ids = np.concatenate([prompt, completion, eos], dtype="<u4")
            start = 0
            while start < len(ids):
                loss_start = max(start, len(prompt))
                end = min(
                    len(ids), start + limits.tokens, loss_start + limits.loss_tokens
                )
                yield Piece(
                    doc_id,
                    start,
                    end - start,
                    max(end - loss_start, 0),
                    len(ids),
                    ids[start:end].tobytes(),
                )
                start = end


def _iter_packed_sequences(
    pieces: Iterator[Piece], limits: SequenceLimits, pool: int
) -> Iterator[list[Piece]]:
    carryover: list[Piece] = []
    while new_pieces := list(islice(pieces, pool)):
        # The last sequence may still have spare capacity, so carry its pieces over to the next pool.
        *completed, carryover = bin_pack_pieces(carryover + new_pieces, limits)
        yield from completed
    if carryover:
        yield carryover


def _pack_partition(
    tokenizer: Broadcast,
    limits: SequenceLimits,
    end_id: int,
    pool: int,
    batches: Batches,
) -> Iterator[list]:
    packed = _iter_packed_sequences(
        _tokenize_into_pieces(tokenizer, limits, end_id, batches), limits, pool
    )
    next_id = TaskContext.get().partitionId() << 32
    while sequences := list(islice(packed, _TOKENS_PER_BATCH // limits.tokens + 1)):
        yield [
            np.arange(next_id, next_id + len(sequences)),
            [b"".join(piece.ids for piece in sequence) for sequence in sequences],
            [sum(piece.length for piece in sequence) for sequence in sequences],
            [sum(piece.loss_tokens for piece in sequence) for sequence in sequences],
            list(map(_get_sequence_layout, sequences)),
        ]
        next_id += len(sequences)


def _get_sequence_layout(sequence: list[Piece]) -> list[tuple]:
    offsets = accumulate((piece.length for piece in sequence), initial=0)
    return [
        (
            piece.doc_id,
            piece.start,
            piece.length,
            offset,
            piece.loss_tokens,
            piece.doc_tokens,
        )
        for piece, offset in zip(sequence, offsets)
    ]
