"""Tests for exact and near-duplicate detection against reference implementations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    min_reachable_nodes,
    reference_components,
    reference_simhash,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from vitalgrid.llm import jobs, jobs_sql, selection
from vitalgrid.llm.components import connected_components
from vitalgrid.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from vitalgrid.llm.quotient_filter import CountingQuotientFilter
from vitalgrid.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
    simhash,
)
from vitalgrid.sources.small_tables import create_small_table

FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1)
)


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


@given(st.lists(st.lists(FINGERPRINTS, min_size=1), min_size=1))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    records = [
        CountingQuotientFilter.of(np.array(partition, np.uint64)).to_record()
        for partition in partitions
    ]
    fingerprints, counts = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_record, records)
    ).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_quotient_filter_stores_hot_key_in_two_slots():
    quotient_filter = CountingQuotientFilter.of(np.zeros(10**6, np.uint64))
    assert len(quotient_filter.slots) == 2 and quotient_filter.entries()[
        1
    ].tolist() == [10**6]


def test_only_duplicate_fingerprints_are_returned(spark):
    fingerprints = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "xxhash64(id % 29000) AS fingerprint"
    )
    expected = spark.range(1000).selectExpr("xxhash64(id)")
    assert collect_sorted_rows(
        find_duplicate_fingerprints(fingerprints, rows_per_filter=1000)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_exact_dedup_handles_fingerprint_collisions(spark, any_size, fingerprint_bits):
    rows = [
        *EDGE_CASE_ROWS,
        (8, EDGE_CASE_ROWS[-2][1] + "."),
        (9, "plain words, twice."),
        (10, "Plain words, twice. "),
    ]
    rows += [
        (doc_id, generate_text(doc_id if doc_id % 2 else 0, 5))
        for doc_id in range(100, 400)
    ]
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    expected = []
    for doc_id, text in rows_with_id:
        group = [
            other_id for other_id, other_text in rows_with_id if other_text == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, max(group), len(group), doc_id == max(group), digest))
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), fingerprint_bits)
    ) == sorted(expected)


def test_exact_duplicate_groups_match_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, corpus_dir),
        jobs_sql.EXACT_DUPLICATE_GROUPS,
        corpus_dir,
    )


def test_saturated_bitmap_does_not_affect_selection(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BITMAP_BITS", 64)
    docs = spark.range(1000).selectExpr("id AS doc_id", "'text' AS text")
    grouped = docs.where("doc_id < 500").select(
        "doc_id", selection.text_digest(), (docs.doc_id < 10).alias("kept")
    )
    assert collect_sorted_rows(
        selection.filter_by_ids(docs, grouped)
    ) == collect_sorted_rows(docs.where("doc_id < 500"))
    assert collect_sorted_rows(
        selection.drop_duplicate_docs(docs, grouped)
    ) == collect_sorted_rows(docs.where("doc_id < 10 OR doc_id >= 500"))


@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


def test_short_text_is_hashed_as_single_shingle(spark):
    assert (
        to_signed_int64(simhash(" TWO\n\tWÖrds ".encode(), 3))
        == spark.sql("SELECT xxhash64('two wÖrds')").first()[0]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ball_hashing_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    values = {0, 2**64 - 1, 2**63}
    while len(values) < 200:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 2, 3, 17, 31, 32, 40, 50, 61, 62, 63], rng.randint(1, 5)
            )
        )
        values.add(
            rng.choice(sorted(values)) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    hashes = {to_signed_int64(value): value for value in values}
    edges = collect_sorted_rows(
        find_near_duplicate_edges(
            create_small_table(spark, zip(hashes), "fingerprint bigint"), distance
        )
    )
    assert len(edges) == len(set(edges)) and all(
        (hashes[a] ^ hashes[b]).bit_count() <= distance for a, b in edges
    )
    assert min_reachable_nodes(hashes, edges) == reference_components(hashes, distance)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1500)]
    edges = [*chain, *star, (-1, -2), (-2, -3), (-3, -1), (-1, -2), (7, 7)]
    roots = dict(
        collect_sorted_rows(
            connected_components(create_small_table(spark, edges, "a bigint, b bigint"))
        )
    )
    component_ids = min_reachable_nodes(
        {node for edge in edges for node in edge}, edges
    )
    assert roots.keys() == component_ids.keys()
    assert (
        len({(roots[node], component_ids[node]) for node in component_ids})
        == len(set(roots.values()))
        == 3
    )


def test_edge_case_documents_are_assigned_components(odd_docs, any_size):
    rows_with_id = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
    ]
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows_with_id}
    component_ids = reference_components(hashes)
    sizes = Counter(component_ids[doc_id] for doc_id, _ in rows_with_id)
    expected = [
        (
            doc_id,
            to_signed_int64(hashes[doc_id]),
            component_ids[doc_id],
            sizes[component_ids[doc_id]],
        )
        for doc_id, _ in rows_with_id
    ]
    assert collect_sorted_rows(find_near_duplicates(odd_docs)) == sorted(expected)


def test_corpus_components_match_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    hashes = {
        row.doc_id: reference_simhash(row.text)
        for row in jobs.read_table(spark, sf_dir, "documents").collect()
    }
    component_ids = reference_components(hashes)
    assert any(hashes[doc_id] != hashes[component_ids[doc_id]] for doc_id in hashes)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(hashes)
    ]
    assert (
        collect_sorted_rows(
            jobs.near_duplicate_groups(spark, sf_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("drop", "survivors"),
    [
        (drop_exact_duplicates, [None, -6, 2, 3, 5, 7, 8, 2**40]),
        (drop_near_duplicates, [None, -6, 1, 4, 7, 8, 2**40]),
    ],
)
def test_dedup_keeps_one_row_per_group_and_preserves_columns(
    spark, no_docs, drop, survivors
):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (8, "Only repeated."), (8, "Only repeated.")]
    )
    assert collect_sorted_rows(drop(docs)) == [
        row for row in collect_sorted_rows(docs.distinct()) if row[0] in survivors
    ]
    assert drop(no_docs).collect() == []


@pytest.mark.parametrize(
    ("drop", "keeper"), [(drop_exact_duplicates, max), (drop_near_duplicates, min)]
)
def test_texts_sharing_an_id_are_deduplicated_independently(spark, drop, keeper):
    ids_by_text = {
        generate_text(1, 50): [1, 2, 3],
        generate_text(2, 50): [2],
        generate_text(3, 50): [4, 5],
        generate_text(4, 50): [5, 6],
    }
    docs = documents(
        spark, [(doc_id, text) for text, ids in ids_by_text.items() for doc_id in ids]
    )
    assert collect_sorted_rows(drop(docs), "doc_id", "text") == sorted(
        (keeper(ids), text) for text, ids in ids_by_text.items()
    )
