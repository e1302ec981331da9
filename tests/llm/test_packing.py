"""Test sequence packing by checking that unpacked token IDs exactly match the tokenizer's output."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from viewlake.llm import fragments
from viewlake.llm.fragments import read_tokenizer_file
from viewlake.llm.packing import SequenceLimits, Piece, bin_pack_pieces, pack_sequences
from viewlake.llm.token_ids import Encoder, get_cached_encoder

MODEL = read_tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_buffer(MODEL)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'|<>1aéßí×«猫\x00\x1c\u0085\u00a0\u2003\u3000",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def encode(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def validate_and_unpack(sequences, limits):
    """Validate each sequence's layout and limits, and yield (doc_id, position, token_id, is_loss_token) per token."""
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        assert (
            len(token_ids)
            == row.n_tokens
            == sum(piece.length for piece in row.pieces)
            <= limits.tokens
        )
        assert (
            row.n_loss_tokens
            == sum(piece.loss_tokens for piece in row.pieces)
            <= limits.loss_tokens
        )
        assert 0 < len(row.pieces) <= limits.segments
        for piece in row.pieces:
            assert piece.offset == offset
            for i in range(piece.length):
                yield piece.doc_id, piece.start + i, token_ids[
                    offset + i
                ], i >= piece.length - piece.loss_tokens
            offset += piece.length


@settings(deadline=None, max_examples=400, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map(
            "".join
        ),
        max_size=4,
    )
)
def test_fragment_encoding_matches_tokenizer(texts):
    assert [
        ids.tolist()
        for ids in get_cached_encoder(MODEL).encode(pa.array(texts, pa.string()))
    ] == list(map(encode, texts))


def test_encoding_matches_alternate_tokenizer_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(fragments, "MAX_REMEMBERED_BYTES", 0)
    model = read_tokenizer_file("word_bpe_49k.json")
    text = "It's  a Test, isn't it?"
    encoder = Encoder(model)
    expected = Tokenizer.from_buffer(model).encode(text, add_special_tokens=False).ids
    assert [encoder.encode(pa.array([text]))[0].tolist() for _ in range(2)] == [
        expected,
        expected,
    ]


def test_packs_every_token_exactly_once_with_low_padding(spark, sample_rows):
    rows = sample_rows + EDGE_CASE_ROWS
    sequences = pack_sequences(make_docs_df(spark, rows, 2), MODEL).collect()
    expected = Counter(
        (doc_id, i, token_id, True)
        for doc_id, text in rows
        for i, token_id in enumerate(encode(text) + [0])
    )
    assert Counter(validate_and_unpack(sequences, SequenceLimits())) == expected
    assert expected.total() > 0.96 * 1024 * len(sequences)


def test_instruction_data_respects_all_limits_across_pools(spark):
    rng = random.Random(8)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    # Synthetic prompts and answers.
    rows = [
        (
            n,
            " ask" * rng.choice([0, 2, 30, 90]) or None,
            " say" * rng.choice([0, 3, 40]),
        )
        for n in range(200)
    ]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string")
    sequences = pack_sequences(
        examples, MODEL, limits, 50256, "question", pool_pieces=10
    ).collect()
    assert Counter(validate_and_unpack(sequences, limits)) == Counter(
        (doc_id, i, token_id, i >= len(encode(prompt)))
        for doc_id, prompt, answer in rows
        for i, token_id in enumerate(encode(prompt) + encode(answer) + [50256])
    )


def test_dot_product_heuristic_pairs_loss_heavy_with_prompt_heavy_pieces():
    pieces = [
        Piece(n, 0, 50, loss_tokens, 50, b"")
        for n, loss_tokens in enumerate([5] * 10 + [45] * 10)
    ]
    sequences = bin_pack_pieces(
        pieces, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert [
        sorted(piece.loss_tokens for piece in sequence) for sequence in sequences
    ] == [[5, 45]] * 10
