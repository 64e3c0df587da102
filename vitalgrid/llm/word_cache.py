"""Word-level tokenization cache, so that a worker runs the encoder only on words it has not cached yet."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalgrid.llm.batches import iter_chunk_slices, flatten, unflatten

CACHE_BYTES = 64 * 2**20
# Texts are split before whitespace that follows non-whitespace, and before punctuation that follows a letter.
SPACES, SIGNS = " \t\r\n", '!"#$%&()*+,-./:;=?@'

_SLOT_BITS = 22
_UNCACHED_BYTES_PER_BATCH = 2**16
_LAST_WHITE_SPACE = 0x3000
_LAST_OF_TWO_BYTES = 0x7FF
_HASHED_BYTES = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _is_letter_after_normalization(character: str) -> bool:
    """Return whether a character is alphabetic both before and after lowercasing.

    A dotted capital I, for example, is not: its lowercase form ends in a combining mark.
    """
    return (character + character.lower()).isalpha()


def _build_suffix_table(test: Callable[[str], bool], max_code_point: int) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 character satisfying ``test``."""
    suffix_table = np.zeros((256, 256), bool)
    for character in filter(test, map(chr, range(max_code_point + 1))):
        *leading_bytes, last_byte = character.encode()
        suffix_table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
            True
        )
    return suffix_table


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each non-empty word to a cache slot, using its length and leading bytes."""
    data, offsets = flatten(words)
    hashes = np.diff(offsets).astype(np.uint64)
    for byte_index in range(_HASHED_BYTES):
        hashes = (
            hashes + data[np.minimum(offsets[:-1] + byte_index, offsets[1:] - 1)]
        ) * _HASH_MULTIPLIER
    return (hashes >> (64 - _SLOT_BITS)).astype(np.int64)


class _BinaryValueBuffer:
    """Append-only buffer of binary values that avoids a Python object per value. Index 0 holds the empty value."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = bytearray(16)

    def __len__(self) -> int:
        return len(self._bounds) // 8 - 1

    def size(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten(values)
        self._bounds += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class WordCache:
    """Caching wrapper around ``encode_words``, which returns the packed token ids of each string in a list.

    Texts are split at word boundaries, so the encoder must return the same ids with and without splitting; if it does
    not, pass ``cut=False``. Cached words are compared in full to guard against hash collisions. The cache is cleared
    once it exceeds ``CACHE_BYTES``. Broadcast an instance so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array], cut: bool = True):
        self._encode_words = encode_words
        self._kind_of_byte = np.zeros(256, np.uint8)
        if cut:
            (
                self._kind_of_byte[list(SPACES.encode())],
                self._kind_of_byte[list(SIGNS.encode())],
            ) = (1, 2)
        non_space = ~_build_suffix_table(str.isspace, _LAST_WHITE_SPACE)
        letter = _build_suffix_table(_is_letter_after_normalization, _LAST_OF_TWO_BYTES)
        self._may_follow = np.array([non_space, letter])
        self._words = _BinaryValueBuffer()
        self._ids = _BinaryValueBuffer()
        self._entry_in_slot = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each UTF-8 text. Invalid bytes are treated as U+FFFD."""
        data, text_offsets = flatten(texts)
        byte_classes = self._kind_of_byte[data]
        candidates = np.flatnonzero(byte_classes[2:] > 0) + 2
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates] = self._may_follow[
            byte_classes[candidates] - 1, data[candidates - 2], data[candidates - 1]
        ]
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)

        words = unflatten(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten(self._look_up(words.dictionary).take(words.indices))
        return unflatten(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if (
            self._entry_in_slot is None
            or self._words.size() + self._ids.size() > CACHE_BYTES
        ):
            self._words, self._ids, self._entry_in_slot = (
                _BinaryValueBuffer(),
                _BinaryValueBuffer(),
                np.zeros(2**_SLOT_BITS, np.int32),
            )
        slots = _hash_words(words)
        entries = self._entry_in_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        new_words, entries[misses] = words.take(misses), len(self._words) + np.arange(
            len(misses)
        )
        for chunk in iter_chunk_slices(
            flatten(new_words)[1], _UNCACHED_BYTES_PER_BATCH
        ):
            decoded_words = [
                word.decode(errors="replace") for word in np.asarray(new_words[chunk])
            ]
            self._ids.extend(self._encode_words(decoded_words))
            self._words.extend(new_words[chunk])
        self._entry_in_slot[slots[misses]] = entries[misses]
        return self._ids.take(entries)
