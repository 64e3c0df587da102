"""Locate vocabulary files and encode texts with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vitalgrid.llm.batches import TOKEN_ID_DTYPE, unflatten
from vitalgrid.llm.word_cache import SIGNS, SPACES, WordCache

# Pre-tokenization pattern for word-level BPE vocabularies: contractions, letters, single digits and runs of symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose effect on a word does not depend on the surrounding words.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Covers code points of up to two UTF-8 bytes. No letter in this range composes with another during normalisation.
_PROBED_CHARACTERS = 0x800


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Vocabulary files are read on the driver and sent to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, as an argument or in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> tuple[Tokenizer, dict]:
    """Load a tokenizer and its config from a JSON file, disabling truncation and padding on the tokenizer."""
    config_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, json.loads(config_json)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def encodes_words_alone(config: dict) -> bool:
    """Return whether a tokenizer is known to produce the same ids when ``WordCache`` splits the text first."""
    first_step, *remaining_steps = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    added_tokens = config["added_tokens"]

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    return (
        (
            first_step == word_split
            or (
                is_unprefixed_byte_level(first_step)
                and first_step.get("use_regex", True)
            )
        )
        and all(map(is_unprefixed_byte_level, remaining_steps))
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and not any(
            set(token["content"]) & set(SPACES + SIGNS) or token["rstrip"]
            for token in added_tokens
        )
    )


class WordSplitter:
    """Runs a tokenizer's normalizer and pre-tokenizer, which are more expensive than BPE merging.

    Most inputs are a single word: letters with an optional leading space. If the tokenizer encodes words independently,
    each character of such an input has a fixed mapping, so a precomputed translation table provides a fast path.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._spellings: dict[int, str] = {}
        self._plain = re.compile("(?!)")
        if encodes_words_alone(config) and not any(
            token["content"].isalpha() for token in config["added_tokens"]
        ):
            probes = {
                code: self.split(f"a{chr(code)}a")
                for code in range(_PROBED_CHARACTERS)
                if chr(code).isalpha()
            }
            letter_map = {
                code: words[0][1:-1]
                for code, words in probes.items()
                if len(words) == 1
            }
            self._spellings = letter_map | {ord(" "): self.split(" a")[0][:-1]}
            self._plain = re.compile(f" ?[{''.join(map(chr, letter_map))}]+")

    def plain_word(self, text: str) -> str | None:
        """Return the pre-tokenized word if the single-word fast path applies, otherwise None."""
        return text.translate(self._spellings) if self._plain.fullmatch(text) else None

    def split(self, text: str) -> list[str]:
        """Normalise a text and split it into words. Assumes the text contains no added tokens."""
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]


def build_tokenizer_encoder(path: str) -> WordCache:
    """Build an encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""
    tokenizer, config = read_tokenizer(path)
    splitter = WordSplitter(tokenizer, config)

    def encode_words(texts: list[str]) -> pa.Array:
        tokenize = tokenizer.model.tokenize
        token_ids = []
        offsets = [0]
        for text, word in zip(texts, map(splitter.plain_word, texts)):
            if word:
                token_ids += [token.id for token in tokenize(word)]
            else:
                token_ids += tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(token_ids))
        return unflatten(np.array(token_ids, TOKEN_ID_DTYPE), np.array(offsets))

    return WordCache(encode_words, cut=encodes_words_alone(config))


def append_end_id(
    token_ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document and return the updated flat token ids and offsets."""
    return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
