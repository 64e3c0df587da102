"""Detect and redact credentials in text.

Three regexes match common credential formats. A token-efficiency check also detects keys of any format: a BPE
vocabulary encodes natural text in a few long tokens, but needs a token per one or two characters of a random string.
Known digest and identifier formats also look random, so they are excluded before that check. No shuffle is required.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from vitalgrid.llm.batches import map_chunks, to_utf8_bytes
from vitalgrid.llm.sharing import share

# Finding kinds, in tie-break order for findings that start at the same offset.
KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = KINDS[:3]

# Credential assignments, cloud access keys and long hexadecimal keys. The last group captures the secret itself.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
MIN_SECRET_LENGTH = 8
# A run of characters used in keys, long enough for its token count to be meaningful.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Allowlist of non-secret formats. A pattern must match the entire candidate.
NON_SECRET_PATTERNS = (
    r"[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}",  # digests
    r"sha(?:1|256|384|512)-.+",  # integrity attributes
    r"(?:[A-Za-z0-9]{0,16}[/_-])*?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}[a-z/_-]*",  # UUIDs
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULIDs
    r"[0-9TZ+/_-]+",  # numbers, dates and times
    r"[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*[0-9]{0,4}",  # words and camel-case names
    r"[/_-]*(?:(?:[A-Z]?[a-z]+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+)(?:[/_-]+|$))+=?",  # paths and delimited names
)
# Labels that precede a digest or a revision.
DIGEST_LABEL_PATTERN = (
    r"(?i:md5|sha-?[0-9]+|checksum|digest|etag|commit)(?:sum)?[\s\"':=]{1,4}$"
)
_LABEL_LOOKBEHIND_CHARS = 20

# Pre-tokenization pattern for byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHARS_PER_CHUNK = 1024


class Span(NamedTuple):
    """A finding at code point offsets [``start``, ``end``). The secret itself begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int


class SecretScanner:
    """Detects secrets by regex and by token efficiency, using the tiktoken ranks at ``ranks_path``.

    A string is considered random if it averages fewer than ``ratio`` characters per token.
    """

    def __init__(self, ranks_path: str, ratio: float = 2.0):
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ratio = ratio
        self._searches = {
            kind: re.compile(pattern, re.ASCII)
            for kind, pattern in (PATTERNS | {"random": CANDIDATE_PATTERN}).items()
        }
        self._known = re.compile(
            "|".join(f"(?:{pattern})" for pattern in NON_SECRET_PATTERNS)
        )
        self._label = re.compile(DIGEST_LABEL_PATTERN)

    def characters_per_token(self, text: str) -> float:
        """Return the average characters per token. Long text is chunked, as BPE merging is quadratic in word length."""
        chunks = (
            text[offset : offset + _CHARS_PER_CHUNK]
            for offset in range(0, len(text), _CHARS_PER_CHUNK)
        )
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _is_random(self, match: re.Match) -> bool:
        digest_label = self._label.search(
            match.string, max(0, match.start() - _LABEL_LOOKBEHIND_CHARS), match.start()
        )
        return (
            not (digest_label or self._known.fullmatch(match[0]))
            and self.characters_per_token(match[0]) < self._ratio
        )

    def _spans(self, text: str, kinds: list[str]) -> list[Span]:
        spans, covered = [], np.zeros(len(text), bool)
        for kind in kinds:
            for match in self._searches[kind].finditer(text):
                start, end = match.span()
                if kind == "random":
                    if not covered[start:end].all() and self._is_random(match):
                        spans.append(Span(kind, start, end, start))
                elif len(match[1]) >= MIN_SECRET_LENGTH:
                    spans.append(Span(kind, start, end, match.start(1)))
                    covered[start:end] = True
        return sorted(spans, key=lambda span: span.start)

    def _findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield (row index, text, spans) for candidate texts, prefiltered with Arrow's linear-time regex engine."""
        matches = [
            pc.match_substring_regex(texts, regex.pattern)
            for regex in self._searches.values()
        ]
        candidate_mask = np.column_stack(
            [mask.to_numpy(zero_copy_only=False) for mask in matches]
        )
        for row in np.flatnonzero(candidate_mask.any(axis=1)):
            text = texts[row].as_py().decode(errors="replace")
            yield row, text, self._spans(
                text,
                [
                    kind
                    for kind, has_match in zip(KINDS, candidate_mask[row])
                    if has_match
                ],
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the spans found in each UTF-8 text, ordered by start offset and then by kind."""
        spans_by_row = {row: spans for row, _, spans in self._findings(texts)}
        span_type = pa.struct(
            {"kind": pa.string()} | dict.fromkeys(Span._fields[1:], pa.int64())
        )
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(span_type),
        )

    def redact(self, texts: pa.Array, mask: str) -> pa.Array:
        """Replace secrets with ``mask``, merging overlapping spans. Return null for texts without secrets."""
        redacted = [None] * len(texts)
        for row, text, spans in self._findings(texts):
            parts, cursor = [], 0
            for start, end in sorted((span.secret_start, span.end) for span in spans):
                if start > cursor or not parts:
                    parts += [text[cursor:start], mask]
                cursor = max(cursor, end)
            redacted[row] = "".join([*parts, text[cursor:]]) if spans else None
        return pa.array(redacted, pa.string())


def find_secrets(
    docs: DataFrame, scanner: SecretScanner, output_col: str = "secrets"
) -> DataFrame:
    """Add a column with the secrets found in each text, as an array of ``Span`` structs.

    Matches of the same kind are leftmost and non-overlapping; ``random`` spans are added unless other kinds fully
    cover them. Null or empty texts have no spans, long texts are scanned in full, and duplicate rows are preserved.
    Other columns pass through, but an existing ``output_col`` is overwritten.
    """
    scanner_bc = share(docs.sparkSession, scanner)
    spans_schema = (
        "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"
    )
    return docs.withColumn(
        output_col,
        map_chunks(
            lambda texts: scanner_bc.value.scan(texts),
            spans_schema,
            to_utf8_bytes("text"),
        ),
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``mask``, and update ``n_chars`` if present.

    Rows without secrets (including null texts) and all other columns are unchanged.
    """
    scanner_bc = share(docs.sparkSession, scanner)
    redacted = map_chunks(
        lambda texts: scanner_bc.value.redact(texts, mask),
        "string",
        to_utf8_bytes("text"),
    )
    updates = {"text": redacted} | (
        {"n_chars": length(redacted)} if "n_chars" in docs.columns else {}
    )
    return docs.withColumns(
        {name: coalesce(value, col(name)) for name, value in updates.items()}
    )
