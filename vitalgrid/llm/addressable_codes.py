"""A random-access token file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are assigned codes by descending frequency, and each code is split into one-byte chunks, least significant
first. Level 0 stores every token's first chunk, level 1 the second chunk of tokens that have one, and so on. Each
level's continuation bitmap marks the tokens with more chunks, and a token's rank (the number of set bits before it) is
its index in the next level. A rank directory stores the rank every 512 bits, so any token can be fetched with a few
small reads and without decoding other tokens.

File layout (little-endian): ``MAGIC``, the section count and section offsets as 64-bit integers, then the sections.
These are the document ids and document offsets (int64), the code-to-token-id table (uint32), and each level's chunks,
bitmap and rank directory (int64). The last level has chunks only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vitalgrid.llm.batches import TOKEN_ID_DTYPE, lengths_to_offsets

MAGIC = b"TOKENDAC"
_BITS_PER_RANK = 512
_LONG, _BYTE = np.dtype("<i8"), np.dtype("u1")
_DOC_IDS, _DOC_BOUNDS, _TOKEN_IDS, _FIRST_LEVEL = range(4)
_SECTIONS_PER_LEVEL = 3


def encode_file(
    doc_ids: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialise documents as a token file. ``token_ids`` holds their concatenated tokens, delimited by ``offsets``."""
    counts = np.bincount(token_ids)
    code_to_id = np.argsort(-counts, kind="stable")
    codes = np.argsort(code_to_id).astype(TOKEN_ID_DTYPE)[token_ids]
    sections = [
        doc_ids.astype(_LONG),
        offsets.astype(_LONG),
        code_to_id[: np.count_nonzero(counts)].astype(TOKEN_ID_DTYPE),
    ]
    while True:
        sections.append(codes.astype(_BYTE))
        has_next_chunk = codes > 0xFF
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))
        sections += [bitmap, ranks[:: _BITS_PER_RANK // 8].astype(_LONG)]
        codes = codes[has_next_chunk] >> 8
    header = np.append(
        len(sections), lengths_to_offsets([section.nbytes for section in sections])
    ).astype(_LONG)
    return b"".join(
        [MAGIC, header.tobytes(), *[section.tobytes() for section in sections]]
    )


class TokenFileReader:
    """Random-access reader for an open token file that fetches only the bytes needed for the requested range."""

    def __init__(self, source: pa.NativeFile):
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file.")
        self._source = source
        self._sections = int.from_bytes(source.read_at(8, len(MAGIC)), "little")
        table_start = len(MAGIC) + 8
        table_bytes = 8 * (self._sections + 1)
        offsets = np.frombuffer(source.read_at(table_bytes, table_start), _LONG)
        self._bounds = (offsets + table_start + table_bytes).tolist()
        if self._bounds[-1] != source.size():
            raise ValueError("This token file is incomplete.")

    def _items(
        self, section: int, dtype: np.dtype, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        byte_offset = self._bounds[section] + start * dtype.itemsize
        num_bytes = (
            self._bounds[section + 1] - byte_offset
            if stop is None
            else (stop - start) * dtype.itemsize
        )
        return np.frombuffer(self._source.read_at(num_bytes, byte_offset), dtype)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their token offsets."""
        return self._items(_DOC_IDS, _LONG), self._items(_DOC_BOUNDS, _LONG)

    def _numbers(self, level: int, start: int, stop: int) -> np.ndarray:
        """Decode positions ``[start, stop)`` of a level, combining its chunks with those of all later levels."""
        chunk_section = _FIRST_LEVEL + level * _SECTIONS_PER_LEVEL
        bitmap_section = chunk_section + 1
        rank_section = chunk_section + 2
        codes = self._items(chunk_section, _BYTE, start, stop).astype(TOKEN_ID_DTYPE)
        if bitmap_section == self._sections or start == stop:
            return codes
        block, bit_offset = divmod(start, _BITS_PER_RANK)
        packed = self._items(
            bitmap_section, _BYTE, block * _BITS_PER_RANK // 8, (stop + 7) // 8
        )
        bits = np.unpackbits(packed, bitorder="little").view(bool)
        rank = int(self._items(rank_section, _LONG, block, block + 1)[0]) + int(
            np.count_nonzero(bits[:bit_offset])
        )
        continued_indices = np.flatnonzero(bits[bit_offset : bit_offset + stop - start])
        codes[continued_indices] |= (
            self._numbers(level + 1, rank, rank + len(continued_indices)) << 8
        )
        return codes

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if (
            not 0
            <= start
            < stop
            <= self._bounds[_FIRST_LEVEL + 1] - self._bounds[_FIRST_LEVEL]
        ):
            raise IndexError(f"The file has no tokens {start} to {stop}.")
        codes = self._numbers(0, start, stop)
        min_code = int(codes.min())
        return self._items(_TOKEN_IDS, TOKEN_ID_DTYPE, min_code, int(codes.max()) + 1)[
            codes - min_code
        ]
