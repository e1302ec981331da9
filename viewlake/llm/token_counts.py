"""Token counting for unigram tokenizers, without materialising the tokens.

An Aho-Corasick automaton finds vocabulary matches, and a Viterbi pass tracks only the best score
and its piece count at each position, so no lattice, backpointers or ids are stored. See Kudo,
"Subword Regularization" (ACL 2018).
"""

from __future__ import annotations

from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from viewlake.llm.fragments import FragmentCache, lookup_byte_pairs
from viewlake.llm.frames import annotate
from viewlake.llm.text import lengths_to_offsets

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_SPACE_MARK = "▁"


def count_tokens(docs: DataFrame, sentencepiece_model: bytes) -> DataFrame:
    """Add ``n_tokens``: the number of pieces in the best-scoring segmentation of each full text.

    The model supplies the normaliser, pieces and scores. Scores are treated as unigram log
    probabilities and summed in double precision. Ties at a position go to the longest final piece,
    as in the unigram tokenizers of ``sentencepiece`` and ``tokenizers``. Out-of-vocabulary characters
    count as one token per UTF-8 byte if the model has byte fallback; otherwise each run of them counts
    as one token. Null and empty texts have zero tokens, and duplicate rows are counted independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model)
    return annotate(
        docs,
        lambda texts: [_get_cached_counter(broadcast_model.value).count(texts)],
        "n_tokens long",
    )


class UnigramCounter:
    def __init__(self, sentencepiece_model: bytes):
        model = SentencePieceProcessor(model_proto=sentencepiece_model)
        piece_ids = range(model.vocab_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._normalise = model.normalize
        self._has_bytes = any(map(model.is_byte, piece_ids))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

        # It is safe to split before an in-vocabulary ASCII character if no piece joins it to the preceding byte.
        splittable_pairs = np.zeros((256, 256), bool)
        splittable_pairs[
            :, [ord(character) for character in self._characters if character.isascii()]
        ] = True
        for first, second in {
            pair for piece in map(str.encode, scores) for pair in zip(piece, piece[1:])
        }:
            splittable_pairs[first, second] = False
        self._memo = FragmentCache(
            partial(lookup_byte_pairs, splittable_pairs), self._count_fragments
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        normalised_texts = [
            self._normalise(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        counts, text_offsets = self._memo.apply(
            pa.array(normalised_texts, pa.large_string())
        )
        return np.diff(lengths_to_offsets(counts.to_numpy())[text_offsets])

    def _count_fragments(self, fragments: pa.Array) -> pa.Array:
        return pa.array(
            map(self._viterbi, fragments.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best-scoring segmentation.

        Matches are ordered by end position, longest first, so only a strictly higher score replaces a path.
        """
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = [
                (
                    position,
                    (
                        1,
                        self._unknown_score,
                        len(character.encode()) if self._has_bytes else 0,
                    ),
                )
                for position, character in enumerate(text)
                if character not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Indexed by the position of a path's last character; the extra entry at index -1 is the empty path.
        scores = [-np.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for end, (length, score, n_tokens) in matches:
            score += scores[end - length]
            if score > scores[end]:
                if not n_tokens:
                    n_tokens = end - 1 not in unknown_ends
                    unknown_ends.add(end)
                scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[len(text) - 1]


@lru_cache(maxsize=1)
def _get_cached_counter(sentencepiece_model: bytes) -> UnigramCounter:
    """Return one counter per worker process, so its fragment cache is reused across tasks."""
    return UnigramCounter(sentencepiece_model)
