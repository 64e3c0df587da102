"""Bit-sliced index arithmetic and top-k selection (Rinfret, O'Neil and O'Neil, 2001).

A column of unsigned integers is stored as one bitmap (slice) per bit, least significant first, with 64 rows per word.
The first array axis indexes the slices and the last indexes the words, so operations are vectorised across columns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WORD_DTYPE = np.dtype("<u8")


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 8), np.uint8)
    packed[..., : -(-flags.shape[-1] // 8)] = np.packbits(
        flags, axis=-1, bitorder="little"
    )
    return packed.view(_WORD_DTYPE)


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays with a ripple-carry adder. The result has one more slice than the wider operand."""
    wider, narrower = (left, right) if len(left) >= len(right) else (right, left)
    total = np.empty((len(wider) + 1, *wider.shape[1:]), _WORD_DTYPE)
    carry = np.zeros(wider.shape[1:], _WORD_DTYPE)
    for bit, bit_slice in enumerate(wider):
        partial_sum = bit_slice ^ narrower[bit] if bit < len(narrower) else bit_slice
        np.bitwise_xor(partial_sum, carry, out=total[bit])
        carry &= partial_sum
        if bit < len(narrower):
            carry |= bit_slice & narrower[bit]
    total[-1] = carry
    return total


def sum_bit_slices(terms: np.ndarray) -> np.ndarray:
    """Sum bit-sliced values along the second axis using a tree reduction."""
    while terms.shape[1] > 1:
        if terms.shape[1] % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
        terms = add(*np.split(terms, 2, axis=1))
    return terms[:, 0]


def select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the ``k`` highest-valued eligible rows of each bit-sliced sum. Return (sum indices, row indices).

    Slices are scanned from the most significant bit, tracking selected and still-tied rows. Remaining ties are broken
    by row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bits in sums[::-1]:
        candidates = selected | (tied & bits)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bits, ~bits)
    selected, tied = np.unpackbits(
        np.array([selected, tied]).view(np.uint8), axis=2, bitorder="little"
    ).view(bool)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


class BitSlicedBlock(NamedTuple):
    """Integer vectors sorted by ``ids``, stored as each dimension's minimum and the bit-sliced deltas from it."""

    ids: np.ndarray
    least: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        """Build a bit-sliced index over the rows of a matrix."""
        order = np.argsort(ids)
        min_values = vectors.min(axis=0)
        deltas = (vectors[order] - min_values).view(np.uint64).T
        bit_width = max(1, int(deltas.max()).bit_length())
        return cls(
            ids[order],
            min_values,
            np.array([to_bitmaps(deltas >> bit & 1 == 1) for bit in range(bit_width)]),
        )

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the bit-sliced inner products of each weight row with all vectors, up to an additive constant.

        Negative weights are applied to the dimension's bitwise complement so that all terms are unsigned.
        """
        num_dims = len(self.least)
        operands = np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])], axis=1
        )
        operand_indices = np.arange(num_dims) + num_dims * (weights < 0)
        magnitudes = np.abs(weights).view(np.uint64)
        total = np.zeros((1, len(weights), self.slices.shape[-1]), _WORD_DTYPE)
        for bit in range(int(magnitudes.max()).bit_length()):
            has_bit = magnitudes >> bit & 1 == 1
            selected = np.sort(np.where(has_bit, operand_indices, 2 * num_dims))[
                :, : max(1, has_bit.sum(axis=1).max())
            ]
            total = np.concatenate(
                [
                    total[:bit],
                    add(total[bit:], sum_bit_slices(operands.take(selected.T, axis=1))),
                ]
            )
        return total

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` inner products as (query ids, vector ids, products), excluding its own id."""
        sums = self._weighted_sums(weights)
        queries, rows = select_top_k_rows(
            sums, to_bitmaps(self.ids != query_ids[:, None]), k
        )
        bits = sums[:, queries, rows // 64] >> (rows % 64).astype(_WORD_DTYPE) & 1

        # Use Python integers so the constant is exact and a product that overflows int64 raises instead of wrapping.
        py_weights = weights.astype(object)
        constants = py_weights @ self.least.astype(object) + np.minimum(
            py_weights, 0
        ).sum(axis=1) * (2 ** len(self.slices) - 1)
        values = [
            int.from_bytes(value.tobytes(), "little")
            for value in np.packbits(bits.T == 1, -1, "little")
        ]
        return (
            query_ids[queries],
            self.ids[rows],
            (np.array(values, object) + constants[queries]).astype(np.int64),
        )
