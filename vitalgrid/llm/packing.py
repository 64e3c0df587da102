"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark builds a histogram of piece lengths, which has at most ``capacity`` rows, and the driver uses it to compute one
packing plan for the whole corpus. Spark then ranks the pieces within each length and joins them to the plan's slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from vitalgrid.llm.batches import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    flatten,
    offsets_to_parent_indices,
    rechunk_text_batches,
    unflatten,
    to_utf8_bytes,
)
from vitalgrid.llm.packing_plan import SequenceGroup, plan_sequences
from vitalgrid.llm.sharing import share
from vitalgrid.llm.tokenizing import build_tokenizer_encoder, append_end_id
from vitalgrid.operators.planning import get_shuffle_partitions
from vitalgrid.sources.scratch import materialize
from vitalgrid.sources.small_tables import collect_bounded, create_small_table

_SLOT_DDL = "length bigint, first_rank bigint, pieces bigint, copies bigint, first_sequence bigint, first_offset bigint"


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` ids; the first may be shorter.

    Returns one row per piece: ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length`` and packed ``ids``. A null or empty text yields one piece containing only the end id. Every input row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = share(docs.sparkSession, build_tokenizer_encoder(tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_text_batches(batches):
            ids, doc_offsets = append_end_id(
                *flatten(encoder.value.encode(chunk["text"]), TOKEN_ID_DTYPE), end_id
            )
            doc_piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
            doc_indices = offsets_to_parent_indices(doc_piece_offsets)
            piece_indices = np.arange(doc_piece_offsets[-1])
            remaining_pieces = doc_piece_offsets[doc_indices + 1] - piece_indices - 1
            split_offsets = np.append(
                0, doc_offsets[doc_indices + 1] - remaining_pieces * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": (piece_indices - doc_piece_offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "start": split_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(split_offsets),
                    "ids": unflatten(ids, split_offsets),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _assign_slots(plan: list[SequenceGroup]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_DDL`` rows that map rank ranges within each length to the plan's slots for that length."""
    next_rank, first_sequence = Counter(), 0
    for seq_group in plan:
        offset = 0
        for length, copies in seq_group.contents:
            yield length, next_rank[
                length
            ], seq_group.sequences * copies, copies, first_sequence, offset
            next_rank[length] += seq_group.sequences * copies
            offset += length * copies
        first_sequence += seq_group.sequences


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as an ``original`` struct, with its ``length`` and its ``rank`` among pieces of that length.

    To limit skew, each length is salted in proportion to its count so that no group exceeds a quarter of the average
    partition size. This gives at most four groups per shuffle partition, plus one per length.
    """
    spark = pieces.sparkSession
    group_size = sum(histogram.values()) // (4 * get_shuffle_partitions(spark)) + 1
    salt_counts = [
        (length, count // group_size + 1) for length, count in histogram.items()
    ]
    salted_df = (
        pieces.select(col("length").cast("bigint"), struct("*").alias("original"))
        .join(
            broadcast(
                create_small_table(spark, salt_counts, "length bigint, ways bigint")
            ),
            "length",
        )
        .select(
            "length",
            pmod(xxhash64("original.doc_id", "original.piece"), "ways").alias("salt"),
            "original",
        )
    )
    first_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_offsets = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", first_rank.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            "original.doc_id", "original.piece"
        )
    )
    numbered_df = salted_df.withColumn("number", row_number).join(
        broadcast(rank_offsets), ["length", "salt"]
    )
    return numbered_df.select(
        "original", "length", (col("before") + col("number") - 1).alias("rank")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    large_thresholds: Sequence[float] = (0.25, 0.35, 0.45),
    num_groups: int = 256,
) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and ``offset``, both contiguous from 0.

    Pieces longer than a threshold fraction of the capacity are rounded up within ``num_groups`` groups of equal
    cardinality and packed optimally; the rest are packed by best fit. A lower threshold optimises more pieces but also
    rounds more, so each of ``large_thresholds`` is tried. Pieces of equal length are assigned to slots based on a hash
    of ``doc_id`` and ``piece``.

    Duplicate rows get separate slots, and empty input gives empty output. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are replaced. A length that is null or outside 1 to ``capacity`` is an error.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        collect_bounded(
            materialized_df.groupBy("length").agg(F.count("*")),
            capacity,
            "different lengths",
        )
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    plans = [
        plan_sequences(histogram, capacity, large_threshold, num_groups)
        for large_threshold in large_thresholds
    ]
    best_plan = min(
        plans, key=lambda plan: sum(seq_group.sequences for seq_group in plan)
    )
    # A plan splits a sequence group at most a few times per length, so its size is bounded by the capacity.
    slots = create_small_table(pieces.sparkSession, _assign_slots(best_plan), _SLOT_DDL)

    ranked_df = _rank_within_length(materialized_df, histogram)
    joined_df = ranked_df.join(broadcast(slots), "length").withColumn(
        "turn", col("rank") - col("first_rank")
    )
    return joined_df.where(col("turn").between(0, col("pieces") - 1)).select(
        "original.*",
        expr("first_sequence + turn div copies").alias("sequence_id"),
        expr("first_offset + turn % copies * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
