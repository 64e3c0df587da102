"""Exact deduplication of documents with byte-identical text.

Each partition counts its text fingerprints in counting quotient filters, one per shard of the fingerprint space, and
the filters are then merged by shard. Only documents whose fingerprint occurs more than once are compared byte for byte.
Duplicates are pre-aggregated within each partition before every shuffle, so large duplicate groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from vitalgrid.llm.batches import to_utf8_bytes
from vitalgrid.llm.quotient_filter import FILTER_DDL, CountingQuotientFilter
from vitalgrid.llm.selection import text_digest, filter_by_ids, drop_duplicate_docs
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.planning import get_shuffle_partitions
from vitalgrid.sources.scratch import materialize

ROWS_PER_FILTER = 2**20


def _iter_fingerprint_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in blocks of about ``block_size``."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch["fingerprint"].to_numpy().view(np.uint64))
        num_rows += len(batch)
        if num_rows >= block_size:
            yield np.concatenate(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield np.concatenate(pending)


def find_duplicate_fingerprints(
    df: DataFrame, rows_per_filter: int = ROWS_PER_FILTER
) -> DataFrame:
    """Return the values of the 64-bit ``fingerprint`` column that occur more than once."""
    num_shards = max(
        get_shuffle_partitions(df.sparkSession), df.count() // rows_per_filter + 1
    )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_fingerprint_blocks(batches, rows_per_filter):
            block = block[np.argsort(block % num_shards)]
            shard_ids, starts = np.unique(block % num_shards, return_index=True)
            filters = map(CountingQuotientFilter.of, np.split(block, starts[1:]))
            records = [
                {"shard": shard, **cqf.to_record()}
                for shard, cqf in zip(shard_ids.tolist(), filters)
            ]
            yield pa.RecordBatch.from_pylist(records)

    def find_shard_duplicates(records: pa.Table) -> pa.Table:
        merged = CountingQuotientFilter.merge(
            map(CountingQuotientFilter.from_record, records.to_pylist())
        )
        fingerprints, counts = merged.entries()
        return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})

    filters = df.select("fingerprint").mapInArrow(
        build_filters, f"shard bigint, {FILTER_DDL}"
    )
    return filters.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint bigint"
    )


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    The largest ``doc_id`` in each group of identical texts is kept. Null text is treated as empty, and long texts are
    compared in full. Duplicate rows each count towards ``group_size`` and appear in the output. Rows with a null id are
    excluded, other columns are ignored, and empty input produces empty output. Lowering ``fingerprint_bits`` increases
    the number of comparisons but does not change the result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).dropna(subset="doc_id")
    fingerprint = xxhash64(
        shiftrightunsigned(xxhash64("text"), 64 - fingerprint_bits)
    ).alias("fingerprint")
    fingerprints = materialize(texts.select("doc_id", fingerprint, text_digest()))

    duplicate_fingerprints = materialize(find_duplicate_fingerprints(fingerprints))
    candidates = filter_by_ids(
        texts,
        lookup_join(fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"),
    )
    verified = candidates.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    # Groups are formed on the full text but joined back by digest, to avoid shuffling the text again.
    groups = materialize(
        verified.select(fingerprint, text_digest(), "keep_id", "group_size")
    )

    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(fingerprints, groups, ["fingerprint", "digest"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one copy of each row kept by ``find_exact_duplicates``, plus rows with a null id, with all columns.

    Different texts that share an id are deduplicated independently, so every distinct text is retained.
    """
    duplicates = find_exact_duplicates(docs).where(col("group_size") > 1)
    return drop_duplicate_docs(
        docs, duplicates.withColumn("digest", unhex("text_sha256"))
    )
