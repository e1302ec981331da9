"""Token ids of whole texts from a ``tokenizers`` model."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from viewlake.llm.fragments import FragmentCache, lookup_byte_pairs
from viewlake.llm.text import buffers, from_buffers, lengths_to_offsets

_SPACES = [chr(point).encode() for point in range(0x3001) if chr(point).isspace()]
_MULTIBYTE_SPACE_LEAD_BYTES = sorted({space[0] for space in _SPACES if len(space) > 1})
# A word of Latin-1 letters with the white space before it.
_PLAIN_WORD = r"\A[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_WORDS_PER_CALL = 16
# A byte-level vocabulary writes the bytes that are not visible in Latin-1 as the characters from U+0100 on.
_NON_PRINTING_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SYMBOLS = np.array(
    [
        256 + _NON_PRINTING_BYTES.index(byte) if byte in _NON_PRINTING_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: bytes):
        # A task has one core, and the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(self._tokenizer)
        self._pairs = _splittable_byte_pairs(self._tokenizer) & self._is_byte_level
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._memo = FragmentCache(self._cuts, self._encode_fragments)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        answers, firsts = self._memo.apply(texts)
        data, offsets = buffers(answers)
        ids = data.view(np.uint32)
        bounds = (offsets[firsts] // 4).tolist()
        return [ids[start:end] for start, end in pairwise(bounds)]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """A pair of bytes cannot tell a letter from a wide space, so nothing is cut just after what may be one."""
        cuts = lookup_byte_pairs(self._pairs, data)
        leads = np.flatnonzero(data >= 0xC0)
        leads = leads[np.isin(data[leads], _MULTIBYTE_SPACE_LEAD_BYTES)]
        cuts[leads + 2 + (data[leads] >= 0xE0)] = False
        return cuts

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Each fragment's ids as bytes."""
        is_word = (
            pc.match_substring_regex(fragments, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._is_byte_level
        )
        encodings = self._tokenizer.encode_batch_fast(
            fragments.filter(~is_word).to_pylist(), add_special_tokens=False
        )
        others = pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings],
            pa.large_binary(),
        )
        places = (
            np.where(is_word, len(others) + np.cumsum(is_word), np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays(
            [others, self._encode_words(fragments.filter(is_word))]
        ).take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """No token spans two plain words, so runs of them can go straight to the model, at a third of the cost."""
        data, offsets = buffers(words)
        symbols = _BYTE_SYMBOLS[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        bounds = [*offsets[:-1:_WORDS_PER_CALL].tolist(), len(data)]
        ids = np.array(
            [token.id for a, b in pairwise(bounds) for token in tokenize(symbols[a:b])],
            np.uint32,
        )
        first_tokens = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_buffers(ids.view(np.uint8), 4 * first_tokens)


@lru_cache(maxsize=1)
def get_cached_encoder(tokenizer_json: bytes) -> Encoder:
    """One encoder per worker process, so that what it remembers serves later tasks too."""
    return Encoder(tokenizer_json)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether the standard split pattern alone decides where words end. Other tokenizers get whole texts."""
    splitter = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    affects_words = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.fullmatch(r"[\s\w]+", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    # In the vocabulary, U+0120 is the space and U+010A the line feed.
    spans_words = re.search(
        "[A-Za-z][ĠĊ]|Ã.[ĠĊ]|Ċ[A-Za-zÃ]", "\n".join(tokenizer.get_vocab())
    )
    return (
        is_standard
        and not affects_words
        and not spans_words
        and tokenizer.normalizer is None
    )


def _splittable_byte_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """The pairs of bytes that the standard split pattern separates and no added token holds."""
    pairs = np.zeros((256, 256), bool)
    pairs[
        np.ix_(
            [byte for byte in range(256) if bytes([byte]) not in _SPACES], list(b" \n")
        )
    ] = True
    pairs[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for content in (
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        pairs[list(content[:-1]), list(content[1:])] = False
    return pairs
