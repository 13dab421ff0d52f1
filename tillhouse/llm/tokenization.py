"""Encode texts as token ids using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import os
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from tillhouse.llm.arrays import (
    WHITESPACE,
    get_lengths,
    lengths_to_offsets,
    expand_ranges,
    split_words,
)

_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 256

# Splitting off trailing punctuation leaves far fewer distinct words to encode.
_PUNCTUATION = ".,;:!?#$%&*"
_LETTER, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER * bytes([n]).isalpha() + _MARK * (chr(n) in _PUNCTUATION)
    for n in range(256)
)
_PROBE_TEXT = (
    "  It's 12 o'clock\tin the\n\nZoë-lands . Yes\r\n"
    + " e".join(_PUNCTUATION)
    + "s".join(_PUNCTUATION)
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class TokenEncoder:
    """Encodes full texts without special tokens.

    A tokenizer that drops whitespace and splits on punctuation encodes a word the same way in any
    context. In that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        probe = _PROBE_TEXT.encode()
        per_word_ids = [
            n
            for word in _separate_punctuation(probe).split()
            for n in self._encode(word).ids
        ]
        self._word_by_word = per_word_ids == self._encode(probe).ids
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._word_by_word:
            encoded = [self._encode(text).ids for text in texts]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets(get_lengths(encoded))
        words = split_words([_separate_punctuation(text) for text in texts], WHITESPACE)
        cache_indices = self._places_of(words.vocabulary)
        starts = lengths_to_offsets(self._sizes)[cache_indices][words.codes]
        sizes = self._sizes[cache_indices][words.codes]
        return (
            self._ids[expand_ranges(starts, sizes)],
            lengths_to_offsets(sizes)[words.bounds],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_words = misses.to_numpy(zero_copy_only=False)
        batch_starts = range(0, len(misses), _WORDS_PER_CALL)
        encoded = [
            self._encode_apart(new_words[i : i + _WORDS_PER_CALL]) for i in batch_starts
        ]
        self._sizes, self._ids = map(
            np.concatenate, zip((self._sizes, self._ids), *encoded)
        )
        self._words = pa.concat_arrays([self._words, misses])
        return cache_indices

    def _encode_apart(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` in one call, deriving per-word token counts from the token offsets."""
        text = b" ".join(words)
        encoding = self._encode(text)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        word_offsets = lengths_to_offsets(
            get_lengths(text.decode(errors="replace").split(" ")) + 1
        )
        return np.diff(np.searchsorted(token_starts, word_offsets)), np.array(
            encoding.ids, np.uint32
        )

    def _encode(self, text: bytes) -> Encoding:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )


def _separate_punctuation(text: bytes) -> bytes:
    """Insert a space wherever a punctuation mark directly follows an ASCII letter."""
    classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    splits = (
        np.flatnonzero((classes[:-1] == _LETTER) & (classes[1:] == _MARK)) + 1
    ).tolist()
    return b" ".join(
        [text[start:end] for start, end in zip([0, *splits], [*splits, None])]
    )
