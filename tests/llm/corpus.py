"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import functools
import random

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from vitalgrid.llm.tokenizing import resolve_vocabulary_path
from vitalgrid.sources.small_tables import create_small_table

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "fingerprint digest keep_id kept group_size component_id root size least score language secrets ids decoded "
    "piece start length offset sequence_id label weight doc place rank a b odd.name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible text of ``num_words`` words built from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas ul vo shi ne dor pa qui".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "Plain words, twice."),
    (4, "Plain words, twice."),
    (5, "Plain words, twice."),
    (
        -6,
        "İstanbul ΟΔΟΣ e\u0301 日本語\u00a0 \u3000 x\x00y 🙂 it's  <|endoftext|> 12345",
    ),
    (7, "1234 ... !!!"),
    (2**40, generate_text(0, 450_000)),
    (None, "A text without an id."),
]


def documents(spark, rows) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows, adding null metadata and conflicting column names."""
    docs = create_small_table(spark, rows, "doc_id bigint, text string")
    null_columns = {"lang": "string", "source": "string", "n_chars": "bigint"}
    docs = docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in null_columns.items()}
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))).repartition(
        3
    )


def preserves_input(result: DataFrame, docs: DataFrame, *ignored_columns: str) -> bool:
    """Return whether ``result`` has the same columns and rows as ``docs``, except for values in ``ignored_columns``."""
    sorted_rows = [
        sorted(map(repr, df.drop(*ignored_columns).toArrow().to_pylist()))
        for df in (result, docs)
    ]
    return result.columns == docs.columns and sorted_rows[0] == sorted_rows[1]


@functools.cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


@functools.cache
def library_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def min_reachable_nodes(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_components(hashes: dict[int, int], distance: int = 2) -> dict[int, int]:
    ids = np.array(list(hashes))
    values = np.array(list(hashes.values()), np.uint64)
    edges = [
        (a, b)
        for a in hashes
        for b in ids[
            np.bitwise_count(values ^ np.uint64(hashes[a])) <= distance
        ].tolist()
    ]
    return min_reachable_nodes(hashes, edges)


def reference_pieces(ids: list[int], capacity: int) -> list[tuple[int, int, list[int]]]:
    """Split ``ids`` into pieces of at most ``capacity`` tokens and return (index, start offset, token IDs) for each."""
    stops = list(range(len(ids), 0, -capacity))[::-1]
    return [
        (piece, max(0, stop - capacity), ids[max(0, stop - capacity) : stop])
        for piece, stop in enumerate(stops)
    ]
