"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of both. Each distinct
fingerprint is exploded into its Hamming ball of variants, and a shuffle by variant co-locates all near-duplicate pairs.
Exact duplicates share a fingerprint, so the rows per variant are bounded by the ball size: 65 at a distance of 2.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, explode, lit, when
from xxhash import xxh64_intdigest

from vitalgrid.functions.arrays import array_literal
from vitalgrid.llm.batches import map_chunks, to_utf8_bytes
from vitalgrid.llm.components import connected_components
from vitalgrid.llm.selection import text_digest, drop_duplicate_docs
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.planning import get_shuffle_partitions
from vitalgrid.sources.scratch import materialize

HASH_SEED = 42
MAX_DISTANCE = 4
_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        itertools.repeat(HASH_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``extra_cols`` for each row with a non-null id."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        unsigned = np.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    fingerprint = map_chunks(fingerprint_batch, "bigint", to_utf8_bytes("text")).alias(
        "fingerprint"
    )
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), fingerprint, *extra_cols
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return every signed 64-bit mask with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for size in range(radius + 1)
        for bits in itertools.combinations(range(64), size)
    )
    return (
        np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that transitively connect all fingerprints within ``max_distance``.

    A variant's hub is the smallest fingerprint within ``max_distance // 2`` of it. The hub is within ``max_distance``
    of every fingerprint sharing that variant, so linking each to the hub yields the same components as all pairs would.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_DISTANCE}; beyond that, balls are too large to list."
        )
    # Repartition first, since the explode multiplies the compact fingerprint table by the ball size.
    repartitioned_df = distinct_fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(distinct_fingerprints.sparkSession), "fingerprint"
    )
    exploded_df = repartitioned_df.withColumn(
        "flips",
        explode(array_literal(_hamming_ball_masks((max_distance + 1) // 2), "bigint")),
    )
    variants_df = exploded_df.select(
        col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips"
    )

    fingerprint = col("variant").bitwiseXOR(col("flips"))
    hub = F.min(when(bit_count("flips") <= max_distance // 2, fingerprint)).over(
        Window.partitionBy("variant")
    )
    candidate_pairs_df = (
        variants_df.select(hub.alias("a"), fingerprint.alias("b"))
        .where(col("a") != col("b"))
        .distinct()
    )
    return candidate_pairs_df.where(
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to the output of ``compute_fingerprints``."""
    fingerprints = materialize(fingerprints)
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("least"), count("*").alias("size"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Most documents are singletons, so only those with duplicates need a component lookup.
    duplicates_df = distinct_df.join(roots_df, "fingerprint", "left").where(
        col("root").isNotNull() | (col("size") > 1)
    )
    duplicates_df = materialize(
        duplicates_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    components_df = duplicates_df.groupBy("root").agg(
        F.min("least").alias("least"), F.sum("size").alias("size")
    )
    component_lookup_df = lookup_join(
        duplicates_df.select("fingerprint", "root"), components_df, ["root"]
    )
    return lookup_join(
        fingerprints, component_lookup_df.drop("root"), ["fingerprint"], "left"
    ).select(
        *fingerprints.columns,
        coalesce("least", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. A component's id is its smallest
    ``doc_id``. Null and blank texts have fingerprint zero, and long texts are not truncated. Duplicate rows are
    preserved and count towards ``component_size``. Rows with a null id are dropped, other columns are ignored, and
    empty input produces an empty result.
    """
    return _with_components(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per component, choosing the smallest id. Rows with a null id and all columns are preserved.

    Different texts with the same id are handled independently: each is kept if that id is the minimum in its component.
    """
    components_df = _with_components(
        compute_fingerprints(docs, shingle_words, text_digest()), max_distance
    )
    duplicates_df = components_df.where(col("component_size") > 1)
    return drop_duplicate_docs(
        docs, duplicates_df.withColumn("kept", col("doc_id") == col("component_id"))
    )
