"""Tests for bit-sliced top-k search against brute-force dot products."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows
from vitalgrid.llm import jobs, jobs_sql
from vitalgrid.llm.bit_slices import BitSlicedBlock
from vitalgrid.llm.search import (
    TILE_BYTES,
    build_index,
    quantize,
    compute_tile_counts,
    top_k,
)
from vitalgrid.sources.small_tables import create_small_table


def reference_top_k(
    vectors: dict, queries: dict, k: int
) -> list[tuple[int, int, int, int]]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def embeddings(spark, rows):
    df = create_small_table(spark, rows, "vec_id bigint, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(
            ["vector", "block", "batch", "rank", "score", "query_id"], lit("own")
        )
    )


@settings(deadline=None)
@given(
    st.integers(1, 140),
    st.integers(1, 9),
    st.sampled_from([0, 1, 700, 2**29]),
    st.integers(1, 12),
    st.randoms(),
)
def test_bit_sliced_search_matches_brute_force(num_rows, dim, max_abs, k, seed_rng):
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    ids = rng.permutation(num_rows) * 3 - 5
    matrix = rng.integers(-max_abs, max_abs + 1, (num_rows, dim))
    vectors = dict(zip(ids.tolist(), matrix.tolist()))
    result = np.transpose(
        BitSlicedBlock.of(ids, matrix).search(ids[:4], matrix[:4], k)
    ).tolist()
    expected = reference_top_k(
        vectors, {query_id: vectors[query_id] for query_id in ids[:4].tolist()}, k
    )
    assert sorted(result) == sorted(
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    )


def test_score_exceeding_64_bits_raises_overflow_error():
    matrix = np.full((2, 4), 2**40)
    with pytest.raises(OverflowError):
        BitSlicedBlock.of(np.arange(2), matrix).search(np.arange(2), matrix, 1)


@pytest.mark.parametrize(
    ("rows_per_block", "tile_bytes"), [(70, 4000), (7, TILE_BYTES)]
)
def test_top_k_handles_ties_and_edge_cases_across_blocks_and_batches(
    spark, rows_per_block, tile_bytes
):
    rng = np.random.default_rng(0)
    valid = {
        n: (
            [0.5, -0.25, 0.125]
            if n % 3 == 0
            else rng.normal(size=3).astype("f4").tolist()
        )
        for n in range(300)
    }
    valid |= {-1: [], -2: [9.0], -3: [-0.0001] * 500, 2**40: [1000.0, 0.0, -1000.0]}
    invalid = [
        (400, None),
        (401, [1.0, None]),
        (402, [float("nan")]),
        (403, [float("-inf")]),
        (None, [5.0]),
    ]
    vectors = quantize(
        embeddings(spark, [*valid.items(), (7, valid[7]), *invalid]), 1024
    )
    result = top_k(
        build_index(vectors, rows_per_block),
        vectors.where("vec_id < 30 OR vec_id >= 300"),
        10,
        tile_bytes,
    )

    quantized = {
        vec_id: np.floor(1024 * np.array(vector)).astype(int).tolist()
        for vec_id, vector in valid.items()
    }
    assert collect_sorted_rows(result) == reference_top_k(
        quantized,
        {n: vector for n, vector in quantized.items() if not 30 <= n < 300},
        10,
    )
    assert not any(
        operator in get_query_plan(result) for operator in ("Cartesian", "Broadcast")
    )


def test_tiling_replicates_inputs_only_as_parallelism_and_memory_require(spark):
    vectors = spark.range(2000).selectExpr("id AS vec_id", "array(id, -id) AS vector")
    index = build_index(vectors, rows_per_block=20)
    assert compute_tile_counts(index, vectors, k=10) == (8, 1)
    assert compute_tile_counts(index, vectors, k=10, tile_bytes=300_000) == (2, 4)


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 4), (1, 1, 0, 4)])]
)
def test_top_k_with_fewer_than_k_candidates(spark, rows, expected):
    vectors = quantize(embeddings(spark, [(n, [1.0]) for n in range(rows)]), 2)
    assert collect_sorted_rows(top_k(build_index(vectors), vectors, 10)) == expected


def test_nearest_vectors_match_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.nearest_vectors(spark, corpus_dir), jobs_sql.NEAREST_VECTORS, corpus_dir
    )
