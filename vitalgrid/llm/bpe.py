"""Vectorised byte-pair encoding (BPE) and decoding.

The symbols of many words are stored in one flat array. Each round merges the lowest-rank pair in every word, looking up
ranks by binary search over the sorted pair keys. Only normalisation and pre-tokenisation are delegated to the
``tokenizers`` library, because they depend on its Unicode tables. No shuffle is required.

A pair can only be invalidated by a merge that starts within one token length of it. Very long words therefore merge the
lowest-rank pair of each local window in the same round, and take hundreds of rounds instead of one per rank.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from vitalgrid.llm.batches import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    find_sorted,
    flatten,
    map_chunks,
    offsets_to_parent_indices,
    unflatten,
    to_utf8_bytes,
)
from vitalgrid.llm.sharing import share
from vitalgrid.llm.tokenizing import WordSplitter, encodes_words_alone, read_tokenizer
from vitalgrid.llm.word_cache import WordCache

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class MergeTable:
    """Lookup table of BPE merge rules, built from (left, right, merged) token ids in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).T
        keys = left << 32 | right
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        # A round merges all occurrences of a pair at once, which is only correct if no merge enables a lower-rank one.
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_token.get(token_id, -1) > rank
            for rank, merge in enumerate(merges)
            for token_id in merge[:2]
        ):
            raise ValueError("A merge uses a token that a later merge makes.")
        lengths = {}
        for left_id, right_id, merged in merges:
            lengths[merged] = max(
                lengths.get(merged, 0),
                lengths.get(left_id, 1) + lengths.get(right_id, 1),
            )
        self._longest_token = max(lengths.values())

    def _rank_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``_NO_MERGE`` if it has none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        key_indices, found = find_sorted(
            self._keys, symbols[positions] << 32 | symbols[next_positions]
        )
        is_pair = (next_positions > positions) & (
            word_ids[next_positions] == word_ids[positions]
        )
        return np.where(found & is_pair, self._ranks[key_indices], _NO_MERGE)

    def _lowest_nearby(
        self, ranks: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Return the minimum rank in a window around each position.

        The window extends at least the maximum token length in both directions and is clipped at word boundaries.
        """
        is_block_start = is_word_start.copy()
        is_block_start[:: self._longest_token] = True
        starts = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, starts)
        at_word_boundary = is_word_start[starts]
        prev_min = np.where(at_word_boundary, _NO_MERGE, np.roll(block_min, 1))
        next_min = np.roll(np.where(at_word_boundary, _NO_MERGE, block_min), -1)
        return np.repeat(
            np.minimum.reduce([prev_min, block_min, next_min]),
            np.diff(starts, append=len(ranks)),
        )

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no mergeable pair remains, and return the resulting symbols and word ids.

        ``word_ids`` holds each symbol's word index, in ascending order in both the input and the output.
        """
        ranks = self._rank_at(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            is_word_start = np.append(True, word_ids[1:] != word_ids[:-1])
            starts = np.flatnonzero(is_word_start)
            can_merge = ranks != _NO_MERGE
            is_active = np.repeat(
                np.logical_or.reduceat(can_merge, starts),
                np.diff(starts, append=len(word_ids)),
            )
            finished.append((symbols[~is_active], word_ids[~is_active]))

            is_local_min = can_merge & (
                ranks == self._lowest_nearby(ranks, is_word_start)
            )
            positions = _drop_overlapping_merges(np.flatnonzero(is_local_min), ranks)
            merged = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            positions = np.searchsorted(active, positions)
            symbols[positions] = merged
            changed = np.concatenate([positions, np.maximum(positions - 1, 0)])
            ranks[changed] = self._rank_at(symbols, word_ids, changed)

        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]


def _drop_overlapping_merges(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other position, starting from the left, in each run of identical pairs such as ``aaaa``.

    A run is deferred to a later round if its first pair is not in ``positions``.
    """
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        ((positions - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]


class BpeEncoder:
    """Encodes batches of strings using the BPE vocabulary from a tokenizer file."""

    def __init__(self, path: str):
        tokenizer, config = read_tokenizer(path)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or tokenizer.pre_tokenizer is None or unsupported:
            raise ValueError(
                f"{path} must hold a BPE model with a pre-tokenizer, and without {unsupported}."
            )

        self.encodes_words_alone = encodes_words_alone(config)
        self._splitter = WordSplitter(tokenizer, config)
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        alphabet = sorted(
            {token[0] for token in vocabulary if token[1:] in ("", word_suffix)}
        )
        self._alphabet = np.array([ord(character) for character in alphabet])
        self._inner_ids = np.array(
            [vocabulary.get(character, -1) for character in alphabet]
        )
        self._final_ids = np.array(
            [vocabulary.get(character + word_suffix, -1) for character in alphabet]
        )

    def _split(self, text: str) -> list[str | int]:
        """Split text into words, replacing added tokens (such as an end-of-text marker) with their ids."""
        if word := self._splitter.plain_word(text):
            return [word]
        words = []
        for part in filter(None, self._added_pattern.split(text)):
            words += (
                [self._added[part]]
                if part in self._added
                else self._splitter.split(part)
            )
        return words

    def _first_symbols(self, words: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols, one per in-vocabulary character or added token, and their word indices."""
        word_texts = [word if isinstance(word, str) else " " for word in words]
        offsets = lengths_to_offsets([len(word_text) for word_text in word_texts])
        char_indices, found = find_sorted(
            self._alphabet,
            np.frombuffer("".join(word_texts).encode("utf-32-le"), "<u4"),
        )
        symbols = self._inner_ids[char_indices]
        symbols[offsets[1:] - 1] = self._final_ids[char_indices[offsets[1:] - 1]]
        symbols[~found] = -1
        added_indices = [i for i, word in enumerate(words) if isinstance(word, int)]
        symbols[offsets[added_indices]] = [words[i] for i in added_indices]
        return symbols[symbols >= 0], offsets_to_parent_indices(offsets)[symbols >= 0]

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each string as packed token ids."""
        word_lists = [self._split(text) for text in texts]
        ids, word_ids = self._merges.merge(
            *self._first_symbols([word for words in word_lists for word in words])
        )
        return unflatten(
            ids.astype(TOKEN_ID_DTYPE),
            np.searchsorted(
                word_ids, lengths_to_offsets([len(words) for words in word_lists])
            ),
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary to their byte values.

    Visible Latin-1 bytes represent themselves. The others are assigned consecutive code points from U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


class BpeDecoder:
    """Decodes token ids with byte-level decoding, or joins the tokens with spaces if no decoder is configured."""

    def __init__(self, path: str):
        tokenizer, config = read_tokenizer(path)
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        self._spaced = config["decoder"] is None
        if self._spaced:
            id_to_bytes = {
                token_id: f" {token}".encode()
                for token_id, token in id_to_token.items()
            }
        elif config["decoder"]["type"] == "ByteLevel":
            char_to_byte = _build_char_to_byte_map()
            id_to_bytes = {
                token_id: (
                    bytes(map(char_to_byte.get, token))
                    if set(token) <= char_to_byte.keys()
                    else token.encode()
                )
                for token_id, token in id_to_token.items()
            }
        else:
            raise ValueError(f"{path} must have a byte-level decoder or none.")
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to a string."""
        ids, offsets = flatten(packed_ids, TOKEN_ID_DTYPE)
        data, token_offsets = flatten(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        texts = unflatten(data, token_offsets[offsets])
        if self._spaced:
            return pc.binary_replace_slice(texts, 0, 1, b"").cast(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column of packed token ids, matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    Null or empty text produces no ids, and long text is not truncated. All rows are preserved, including duplicates.
    Other columns pass through unchanged, but an existing ``output_col`` is overwritten.
    """
    encoder = BpeEncoder(tokenizer_path)
    shared = share(
        docs.sparkSession, WordCache(encoder.encode, cut=encoder.encodes_words_alone)
    )
    return docs.withColumn(
        output_col,
        map_chunks(
            lambda texts: shared.value.encode(texts), "binary", to_utf8_bytes(text_col)
        ),
    )


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from packed ids, matching ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Rows and other
    columns pass through as in ``encode_texts``.
    """
    shared = share(df.sparkSession, BpeDecoder(tokenizer_path))
    packed_ids = coalesce(col(ids_col), lit(b""))
    return df.withColumn(
        output_col,
        map_chunks(lambda values: shared.value.decode(values), "string", packed_ids),
    )
