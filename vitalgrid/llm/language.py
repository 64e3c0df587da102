"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Teahan and Harper, 2003).

Each language has a PPM tree of byte contexts. A byte is encoded in the longest context in which it was observed, after
an escape from each longer context, using escape method C with symbol exclusion. Counts are fixed after training, and
the predicted language is the one that encodes the whole text in the fewest bits.

Each tree node is an n-gram of up to seven bytes packed into one integer. Each byte is stored as its value plus one in
nine bits, with the most recent byte in the lowest bits. Right-shifting an n-gram gives its parent context, masking it
gives a suffix, and the root is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, shiftright, when

from vitalgrid.llm.batches import (
    find_sorted,
    flatten,
    map_chunks,
    rechunk_text_batches,
    to_utf8_bytes,
)
from vitalgrid.llm.examples import sample_per_label
from vitalgrid.llm.sharing import share

UNDETERMINED = "und"
MAX_ORDER = 6
_BYTE_BITS = 9
_BYTES_PER_BLOCK = 2**21


def _ngram_mask(length: int) -> int:
    return 2 ** (_BYTE_BITS * length) - 1


def _iter_longest_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield the n-gram ending at each byte and the text offsets within the block.

    Each n-gram has up to ``order`` bytes of context and never crosses a text boundary.
    """
    data, offsets = flatten(texts)
    for start in range(0, len(data), _BYTES_PER_BLOCK):
        context_start = max(0, start - order)
        stop = min(start + _BYTES_PER_BLOCK, len(data))
        symbols = data[context_start:stop].astype(np.int64) + 1
        ngrams = symbols.copy()
        for lag in range(1, order + 1):
            ngrams[lag:] |= symbols[:-lag] << _BYTE_BITS * lag
        for depth in range(order):
            positions = offsets + (depth - context_start)
            ngrams[
                positions[(positions >= 0) & (positions < len(ngrams))]
            ] &= _ngram_mask(depth + 1)
        yield ngrams[start - context_start :], np.clip(offsets, start, stop) - start


class ContextTree:
    """Code lengths in bits from one language's fixed counts. ``ngrams`` must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_indices]
        counts = counts[sort_indices]
        self._contexts, parents, num_symbols = np.unique(
            self._grams >> _BYTE_BITS, return_inverse=True, return_counts=True
        )
        totals = np.bincount(parents, counts) + num_symbols
        self._byte_bits = -np.log2(counts / totals[parents])

        # After an escape, the bytes seen in this context are excluded from the shorter context. This scales all
        # remaining probabilities by the same factor, so the adjustment is included in the escape cost.
        masks = np.array([_ngram_mask(length) for length in range(order + 1)])
        suffix_indices = np.searchsorted(
            self._grams, self._grams & masks[np.searchsorted(masks, self._grams) - 1]
        )
        excluded_mass = np.bincount(
            parents,
            np.where(
                self._grams > _ngram_mask(1),
                2 ** -self._byte_bits[suffix_indices],
                1 / 256,
            ),
        )
        self._escape_bits = -np.log2(
            num_symbols / totals / np.where(excluded_mass < 1, 1 - excluded_mass, 1)
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending_indices = np.arange(len(ngrams))
        for length in range(self._order + 1, 0, -1):
            keys = ngrams[pending_indices] & _ngram_mask(length)
            is_full_length = keys > _ngram_mask(length - 1)
            node_indices, node_found = find_sorted(self._grams, keys)
            is_encoded = node_found & is_full_length
            needs_escape = ~node_found & is_full_length
            bits[pending_indices[is_encoded]] += self._byte_bits[
                node_indices[is_encoded]
            ]
            context_indices, context_found = find_sorted(
                self._contexts, keys[needs_escape] >> _BYTE_BITS
            )
            bits[pending_indices[needs_escape]] += np.where(
                context_found, self._escape_bits[context_indices], 0
            )
            pending_indices = pending_indices[~is_encoded]
        bits[pending_indices] += 8
        return bits


@dataclass
class LanguageModel:
    """A PPM model with one context tree per language, ordered by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text under each language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_longest_ngrams(texts, self.order):
            inverse_indices, unique_ngrams = pd.factorize(
                ngrams, sort=True, size_hint=2**16
            )
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits[nonempty_rows, column] += np.add.reduceat(
                    tree.code_lengths(unique_ngrams)[inverse_indices],
                    offsets[nonempty_rows],
                )
        return bits

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the ``lang`` with the shortest code for each text, and its posterior probability as ``score``."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            is_nonempty = np.diff(flatten(texts)[1]) > 0
            bits = self.code_lengths(texts)[is_nonempty]
            languages[is_nonempty] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[is_nonempty] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    docs_per_language: int = 2000,
    max_nodes: int = 2_000_000,
) -> LanguageModel:
    """Fit contexts of up to ``order`` bytes on at most ``docs_per_language`` full texts per non-null ``lang``.

    The model is broadcast, so it is pruned to the ``max_nodes`` most frequent nodes across all trees. A byte whose node
    is pruned escapes to a shorter context. Languages with only null or empty texts are omitted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_text_batches(batches):
            for lang in chunk["lang"].unique():
                for ngrams, _ in _iter_longest_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
                ):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    examples = sample_per_label(
        docs.select("doc_id", "text"), labels, docs_per_language
    )
    texts = examples.select(
        col("label").alias("lang"), to_utf8_bytes("doc.text").alias("text")
    )
    longest_ngrams = texts.mapInArrow(
        count_ngrams, "lang string, gram bigint, n bigint"
    )

    masks = explode(
        array(
            *[lit(_ngram_mask(length)).cast("bigint") for length in range(1, order + 2)]
        )
    )
    exploded_ngrams = longest_ngrams.withColumn("mask", masks).where(
        col("gram") > shiftright("mask", _BYTE_BITS)
    )
    nodes = exploded_ngrams.groupBy("lang", expr("gram & mask").alias("gram")).agg(
        F.sum("n").alias("n")
    )
    # A suffix is at least as frequent as its n-gram and has a smaller packed value, so it is never pruned first.
    top_nodes = (
        nodes.orderBy(desc("n"), "gram", "lang").limit(max_nodes).toArrow().to_pandas()
    )
    trees = {
        lang: ContextTree(group.gram.to_numpy(), group.n.to_numpy(), order)
        for lang, group in top_nodes.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column with each text's predicted ``lang`` and a ``score`` from 0 to 1.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Long texts are not truncated, ties go to the first language by name, and duplicate rows are preserved. Other columns
    pass through, but an existing ``output_col`` is replaced.
    """
    shared_model = share(docs.sparkSession, model)
    text_bytes = when(col("text").rlike(r"\p{L}"), to_utf8_bytes("text")).otherwise(
        lit(b"")
    )
    return docs.withColumn(
        output_col,
        map_chunks(
            lambda texts: shared_model.value.identify(texts),
            "lang string, score double",
            text_bytes,
        ),
    )
