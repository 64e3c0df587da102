"""End-to-end pipeline tests on a corpus with injected test cases. The toxic terms and credentials are synthetic."""

import zlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    packed,
    reference_pieces,
    reference_simhash,
    generate_text,
)
from tests.support import collect_sorted_rows
from vitalgrid.llm import jobs
from vitalgrid.sources.scratch import materialize
from vitalgrid.sources.small_tables import create_small_table

CLEAN_DOCS = {doc_id: generate_text(doc_id, 400) for doc_id in range(100, 300)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 100)} grobnik snarfle grobnik"
    for doc_id in range(300, 340)
}
NEAR_DUPLICATE_TEXT = next(
    text
    for text in (f"{CLEAN_DOCS[101]} {suffix}" for suffix in range(1000))
    if 0
    < (reference_simhash(text) ^ reference_simhash(CLEAN_DOCS[101])).bit_count()
    <= 2
)
INJECTED_DOCS = {
    400: CLEAN_DOCS[100],
    401: NEAR_DUPLICATE_TEXT,
    402: f"{generate_text(402, 50)} api_key: 'not-a-real-key'",
    403: TOXIC_DOCS[300],
}


def write_tables(spark, output_dir, rows) -> str:
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id, _ in rows
        if doc_id in CLEAN_DOCS | TOXIC_DOCS and doc_id % 2
    ]
    create_small_table(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    sf_dir = write_tables(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()],
    )
    docs, affected_ids = jobs.read_table(spark, sf_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, sf_dir))
        assert result.dtypes == docs.dtypes
        affected_ids[name] = {
            row[0]
            for row in set(collect_sorted_rows(docs)) - set(collect_sorted_rows(result))
        }
        docs = result
    assert affected_ids == {
        "toxicity": {*TOXIC_DOCS, 403},
        "exact_dedup": {1, 4, 100},
        "simhash_near_dedup": {3, 401},
        "secret_scan": {402},
    }

    retained_rows = collect_sorted_rows(docs, "doc_id", "text")
    assert dict(retained_rows)[402].endswith("api_key: '[REDACTED]'")
    expected = [
        (doc_id, piece, zlib.crc32(packed(ids)))
        for doc_id, text in retained_rows
        for piece, _, ids in reference_pieces(
            [*library_ids(jobs.BYTE_VOCABULARY, text), 0], 2048
        )
    ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, sf_dir), "doc_id", "piece", "ids_crc32"
        )
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.near_duplicate_groups,
        jobs.exact_duplicate_groups,
        jobs.document_languages,
        jobs.token_stream,
        jobs.quality_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(spark, tmp_path, [])).collect() == []
