"""A counting quotient filter over 64-bit fingerprints (Pandey, Bender, Johnson and Patro, 2017).

A fingerprint's high bits (the quotient) index its home slot, and only the remainder is stored. Remainders with the same
quotient form a sorted run, which starts at the home slot or after the previous run. A count above one is stored in the
slot after its remainder. All fingerprint bits are preserved, so filters of any size can be merged losslessly.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from vitalgrid.llm.batches import lengths_to_offsets, offsets_to_parent_indices

_MIN_SLOT_BYTES = 6


class CountingQuotientFilter(NamedTuple):
    """A slot array with three flags per slot: whether it is a run's home slot, ends a run, or stores a count."""

    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> CountingQuotientFilter:
        """Build a filter from a non-empty array of unsigned fingerprints."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountingQuotientFilter:
        has_counter = counts > 1
        packed_offsets = lengths_to_offsets(1 + has_counter)
        remainder_bits = 64 - int(packed_offsets[-1]).bit_length()
        quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        remainder_slots = (
            np.maximum.accumulate(quotients - packed_offsets[:-1]) + packed_offsets[:-1]
        )
        last_slots = remainder_slots + has_counter

        slots = np.zeros(last_slots[-1] + 1, "<u8")
        occupied, run_end, is_counter = np.zeros((3, len(slots)), bool)
        slots[remainder_slots] = fingerprints & np.uint64(2**remainder_bits - 1)
        slots[last_slots[has_counter]] = counts[has_counter]
        is_counter[last_slots[has_counter]] = True
        occupied[quotients] = True
        run_end[last_slots[np.diff(quotients, append=-1) != 0]] = True
        return cls(remainder_bits, slots, occupied, run_end, is_counter)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts. The n-th occupied slot maps to the n-th run."""
        quotients = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.append(0, stops[:-1]))
        run_offsets = lengths_to_offsets(stops - starts)
        run_indices = offsets_to_parent_indices(run_offsets)
        used_slots = (
            np.arange(run_offsets[-1]) + (starts - run_offsets[:-1])[run_indices]
        )
        values = self.slots[used_slots]
        is_counter = self.is_counter[used_slots]

        counts = np.ones(len(used_slots), np.int64)
        counts[np.flatnonzero(is_counter) - 1] = values[is_counter]
        fingerprints = (
            quotients[run_indices].astype(np.uint64) << np.uint64(self.remainder_bits)
            | values
        )
        return fingerprints[~is_counter], counts[~is_counter]

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters by summing their counts. Each filter's entries are already sorted, so the sort only merges."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        sort_indices = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[sort_indices]
        group_starts = np.flatnonzero(
            np.append(True, fingerprints[1:] != fingerprints[:-1])
        )
        return cls._of_sorted(
            fingerprints[group_starts],
            np.add.reduceat(counts[sort_indices], group_starts),
        )

    def to_record(self) -> dict:
        """Serialise to a ``FILTER_DDL`` record, truncating slots to the width needed for a remainder or a count."""
        slots = self.slots.view(np.uint8).reshape(-1, 8)[
            :, : _slot_bytes(self.remainder_bits)
        ]
        flags = np.packbits([self.occupied, self.run_end, self.is_counter])
        return {
            "remainder_bits": self.remainder_bits,
            "slots": slots.tobytes(),
            "flags": flags.tobytes(),
        }

    @classmethod
    def from_record(cls, record: dict) -> CountingQuotientFilter:
        """Deserialise a record produced by ``to_record``."""
        packed_slots = np.frombuffer(record["slots"], np.uint8).reshape(
            -1, _slot_bytes(record["remainder_bits"])
        )
        slots = np.zeros((len(packed_slots), 8), np.uint8)
        slots[:, : packed_slots.shape[1]] = packed_slots
        flags = np.unpackbits(
            np.frombuffer(record["flags"], np.uint8), count=3 * len(slots)
        ).view(bool)
        return cls(
            record["remainder_bits"], slots.view("<u8").ravel(), *flags.reshape(3, -1)
        )


FILTER_DDL = "remainder_bits bigint, slots binary, flags binary"


def _slot_bytes(remainder_bits: int) -> int:
    return max(_MIN_SLOT_BYTES, -(-remainder_bits // 8))
