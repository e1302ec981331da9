"""Tests for token counts against the Hugging Face and SentencePiece unigram tokenizers."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_docs_df
from viewlake.llm.fragments import read_tokenizer_file
from viewlake.llm.token_counts import UnigramCounter, count_tokens


def test_counts_match_full_text_unigram_tokenization(spark, sample_rows):
    model = read_tokenizer_file("piece_bpe_32k.model")
    tokenizer = Unigram(
        [(piece.piece, piece.score) for piece in ModelProto.FromString(model).pieces],
        0,
        True,
    )
    normalise = SentencePieceProcessor(model_proto=model).normalize
    rows = (
        sample_rows
        + EDGE_CASE_ROWS
        + [(1, "runs   of      spaces ▁ and a mark "), (2, "𓀀𓀁 rare")]
    )
    expected = [
        (doc_id, len(tokenizer.tokenize(normalise(text))) if text else 0)
        for doc_id, text in rows
    ]
    assert row_multiset(
        count_tokens(make_docs_df(spark, rows), model).drop("text").collect()
    ) == row_multiset(expected)


def test_matches_sentencepiece_on_ties_and_consecutive_unknown_characters():
    # Synthetic vocabulary in which all segmentations of a text have the same score.
    model = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.UNIGRAM))
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in ["▁", "a", "b", "ab", "ba", "aab", "abbb", "▁a", "bx"]:
        model.pieces.add(piece=piece, score=-len(piece))
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("ab x", repeat=length)
    ]
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert UnigramCounter(model.SerializeToString()).count(
        pa.array(texts)
    ).tolist() == list(map(len, expected))
