"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

Vectors are hash-partitioned by id into index blocks, blocks are grouped into shards, and queries into batches. Each
(batch, shard) pair forms a tile of bounded size, so neither side is broadcast. Tile results are merged per query.
Each side is replicated once per partition of the other, so tiles are as large as the size limit and task count allow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from vitalgrid.llm.bit_slices import BitSlicedBlock
from vitalgrid.operators.planning import get_shuffle_partitions
from vitalgrid.sources.scratch import materialize

TILE_BYTES = 64 * 2**20
# Queries are scored in batches whose bitmaps (one per query) total this many words, to fit in the CPU cache.
_WORDS_PER_BATCH = 2048


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each ``embedding`` to an integer ``vector`` with floor(``scale`` * x), keyed by ``vec_id``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Duplicate ids keep the
    smallest vector. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    is_valid = col("vec_id").isNotNull() & forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    vector = transform(components, lambda x: floor(x * scale))
    quantized_df = embeddings.where(is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return quantized_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1).cast("bigint")))


def build_index(vectors: DataFrame, rows_per_block: int = 4096) -> DataFrame:
    """Build a bit-sliced index of the quantised vectors, with one row per ``block``. It can be stored as Parquet."""

    def build_block(rows: pa.Table) -> pa.Table:
        block = BitSlicedBlock.of(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]))
        return pa.table(
            [rows["block"][:1], *([field.tobytes()] for field in block)],
            ["block", *block._fields],
        )

    partitioned_df = vectors.select(
        "vec_id",
        "vector",
        _hash_partition_id(vectors.count() // rows_per_block + 1).alias("block"),
    )
    return partitioned_df.groupBy("block").applyInArrow(
        build_block, "block bigint, ids binary, least binary, slices binary"
    )


def _deserialize_block(record: dict) -> BitSlicedBlock:
    ids, min_values = (
        np.frombuffer(record[name], np.int64) for name in ("ids", "least")
    )
    return BitSlicedBlock(
        ids,
        min_values,
        np.frombuffer(record["slices"], "<u8").reshape(
            -1, len(min_values), -(-len(ids) // 64)
        ),
    )


def _search_blocks(
    blocks: list[BitSlicedBlock], queries: pa.Table, k: int
) -> np.ndarray:
    """Return each query's top ``k`` matches across all blocks, as query ids, vector ids and scores."""
    ids = queries["vec_id"].to_numpy()
    weights = _to_matrix(queries["vector"], max(len(block.least) for block in blocks))
    candidates = np.concatenate(
        [block.search(ids, weights[:, : len(block.least)], k) for block in blocks],
        axis=1,
    )
    query_ids, vec_ids, scores = candidates
    candidates = candidates[:, np.lexsort((vec_ids, ~scores, query_ids))]
    return candidates[
        :, np.arange(len(scores)) - np.searchsorted(candidates[0], candidates[0]) < k
    ]


def compute_tile_counts(
    index: DataFrame, queries: DataFrame, k: int, tile_bytes: int = TILE_BYTES
) -> tuple[int, int]:
    """Return the minimum shard and batch counts that fit each side into half of ``tile_bytes``.

    The shard count is increased if tasks would otherwise be idle.
    """
    num_blocks, index_bytes = index.agg(
        count("*"), F.sum(length("ids") + length("slices"))
    ).first()
    # Each query needs memory for its id, its components and three values per result.
    (query_bytes,) = queries.agg(8 * F.sum(1 + F.size("vector") + 3 * k)).first()
    num_shards, num_batches = (
        2 * (size or 0) // tile_bytes + 1 for size in (index_bytes, query_bytes)
    )
    return (
        max(
            num_shards,
            min(num_blocks, get_shuffle_partitions(index.sparkSession) // num_batches),
        ),
        num_batches,
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return the top ``k`` matches by inner product for each quantised query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Self-matches are excluded, ties
    are broken by the smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors are
    zero-padded. The result is empty if there are no queries or no candidates. A score that overflows 64 bits raises an
    error. Each task holds about ``tile_bytes`` of blocks, queries and results at a time; this does not affect results.
    """

    def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        blocks = list(map(_deserialize_block, index_table.to_pylist()))
        if blocks:
            batch_size = max(1, _WORDS_PER_BATCH // blocks[0].slices.shape[-1])
            results += [
                _search_blocks(blocks, query_table.slice(offset, batch_size), k)
                for offset in range(0, len(query_table), batch_size)
            ]
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    index = materialize(index)
    queries = materialize(queries.select("vec_id", "vector"))
    num_shards, num_batches = compute_tile_counts(index, queries, k, tile_bytes)
    replicated_dfs = (
        index.withColumn("shard", col("block") % num_shards).withColumn(
            "batch", _explode_partition_ids(num_batches)
        ),
        queries.withColumn("batch", _hash_partition_id(num_batches)).withColumn(
            "shard", _explode_partition_ids(num_shards)
        ),
    )
    # Tiles are small but compute-heavy, so assign them to tasks round-robin rather than by size or hash.
    tile_id = (col("batch") * num_shards + col("shard")).cast("int")
    num_tasks = get_shuffle_partitions(index.sparkSession)
    index_groups, query_groups = (
        df.withColumn("tile", tile_id)
        .repartitionById(num_tasks, "tile")
        .groupBy("tile")
        for df in replicated_dfs
    )
    tile_results_df = index_groups.cogroup(query_groups).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
