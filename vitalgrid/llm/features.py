"""Sparse feature matrices and feature hashing for text classifiers."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from xxhash import xxh32_intdigest

from vitalgrid.llm.batches import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    flatten,
    map_chunks,
    offsets_to_parent_indices,
    unflatten,
)
from vitalgrid.llm.word_cache import WordCache

_TERM_PATTERN = re.compile(r"\w+|[^\w\s]+")


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def bounds(self) -> np.ndarray:
        """Return the offsets that delimit each row's entries."""
        return np.searchsorted(self.rows, np.arange(self.height + 1))

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which has one value per stored entry, by row."""
        return np.bincount(self.rows, entry_values, self.height)

    def where(self, selector: np.ndarray | slice) -> SparseRows:
        """Filter the stored entries by ``selector``, preserving the row count."""
        return SparseRows(
            self.height,
            self.rows[selector],
            self.columns[selector],
            self.values[selector],
        )

    def part(self, start: int, stop: int) -> SparseRows:
        """Return the submatrix of rows ``[start, stop)``."""
        entries = self.where(slice(*np.searchsorted(self.rows, [start, stop])))
        return entries._replace(
            height=min(stop, self.height) - start, rows=entries.rows - start
        )

    def extended(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with each row of the dense matrix ``values`` appended to the matching row at ``columns``."""
        rows = np.repeat(np.arange(self.height), values.shape[1])
        positions = np.searchsorted(self.rows, rows, "right")
        new_entries = (
            rows,
            np.broadcast_to(columns, values.shape).ravel(),
            values.ravel(),
        )
        return SparseRows(
            self.height,
            *(
                np.insert(old, positions, new)
                for old, new in zip(self[1:], new_entries)
            ),
        )


def build_term_hasher(
    hash_bits: int,
    prefix_lengths: Sequence[int] = (),
    allowlist: np.ndarray | None = None,
) -> WordCache:
    """Build an encoder that hashes case-folded words, runs of punctuation or symbols, and their prefixes.

    ``prefix_lengths`` selects the prefixes. If ``allowlist`` is given, hashes not in it are dropped.
    """

    def hash_terms(texts: list[str]) -> pa.Array:
        term_lists = [_TERM_PATTERN.findall(text.casefold()) for text in texts]
        for terms in term_lists:
            terms += [
                f"{word[:length]}-"
                for word in terms
                for length in prefix_lengths
                if length < len(word)
            ]
        hashes = np.array(
            [xxh32_intdigest(term.encode()) for terms in term_lists for term in terms],
            TOKEN_ID_DTYPE,
        )
        hashes >>= 32 - hash_bits
        indices = (
            np.arange(len(hashes))
            if allowlist is None
            else np.flatnonzero(np.isin(hashes, allowlist))
        )
        return unflatten(
            hashes[indices],
            np.searchsorted(
                indices, lengths_to_offsets([len(terms) for terms in term_lists])
            ),
        )

    return WordCache(hash_terms)


def count_terms(packed_hashes: pa.Array) -> SparseRows:
    """Count term frequencies in each row of packed hashes. Column indices are ascending within each row."""
    hashes, offsets = flatten(packed_hashes, TOKEN_ID_DTYPE)
    keys, counts = np.unique(
        offsets_to_parent_indices(offsets) << 32 | hashes, return_counts=True
    )
    return SparseRows(
        len(packed_hashes), keys >> 32, keys & 0xFFFFFFFF, counts.astype(np.float32)
    )


def collect_features(
    examples: DataFrame, featurize: Callable[..., SparseRows], *inputs: Column
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the features, labels and weights of a bounded sample in a deterministic pseudorandom order.

    Features are computed on the executors, so the text is never collected to the driver.
    """

    def compute_packed_features(*chunk: pa.Array) -> pa.Array:
        features = featurize(*chunk)
        entries = np.rec.fromarrays(
            [features.columns, features.values], dtype=entry_dtype
        )
        return unflatten(entries.view(np.uint64), features.bounds())

    entry_dtype = np.dtype([("column", "<u4"), ("value", "<f4")])
    with_features = examples.withColumn(
        "entries", map_chunks(compute_packed_features, "binary", *inputs)
    )
    sort_key = xxhash64("label", "doc_id").alias("turn")
    table = (
        with_features.select(sort_key, "label", "weight", "entries")
        .toArrow()
        .sort_by("turn")
    )
    entries, offsets = flatten(
        table["entries"].cast(pa.large_binary()).combine_chunks(), entry_dtype
    )
    features = SparseRows(
        len(table),
        offsets_to_parent_indices(offsets),
        entries["column"],
        entries["value"],
    )
    return features, table["label"].to_numpy(), table["weight"].to_numpy()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
