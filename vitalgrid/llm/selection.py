"""Select or drop documents by id without shuffling the text of unaffected documents.

A bitmap of hashed ids, capped at ``MAX_BITMAP_BITS``, prefilters rows during the scan, and an exact join resolves false
positives. With too many ids the bitmap saturates and more rows reach the join, but the result is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from vitalgrid.llm.batches import to_utf8_bytes
from vitalgrid.llm.sharing import share
from vitalgrid.sources.scratch import materialize

MAX_BITMAP_BITS = 2**28
_BITS_PER_ID = 64


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` as ``digest``, used as a join key in place of the full text."""
    return unhex(sha2(to_utf8_bytes("text"), 256)).alias("digest")


def _might_contain_id(ids: DataFrame) -> Column:
    """Return a predicate that is true for every ``doc_id`` in ``ids``. False positives are possible."""
    num_bits = min(MAX_BITMAP_BITS, _BITS_PER_ID * (ids.count() + 1))
    bit_position = pmod(xxhash64(col("doc_id").cast("bigint")), lit(num_bits))
    positions_df = ids.select(bit_position.alias("place"))
    words = (
        positions_df.groupBy(expr("place div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    bitmap_bc = share(ids.sparkSession, bitmap)

    def is_set(bit_positions: pa.Array) -> pa.Array:
        word_index, bit_offset = np.divmod(bit_positions.to_numpy(), 64)
        return pa.array(bitmap_bc.value[word_index] >> bit_offset & 1 == 1)

    return arrow_udf(is_set, "boolean")(bit_position)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    ids = materialize(ids.select("doc_id"))
    return docs.where(_might_contain_id(ids)).join(ids, "doc_id", "left_semi")


def drop_duplicate_docs(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``duplicates``, which has ``doc_id``, ``digest`` and a ``kept`` flag for every copy.

    Flags are keyed by id and ``text_digest``, so different texts with the same id are handled independently. Rows with
    the same kept key are reduced to one. Rows with a null id and all columns are preserved.
    """
    join_keys = ["doc_id", "digest"]
    keep_flags_df = materialize(
        duplicates.groupBy(join_keys).agg(F.max("kept").alias("kept"))
    )
    is_candidate = col("doc_id").isNotNull() & _might_contain_id(keep_flags_df)
    candidates_df = docs.where(is_candidate).select(
        col("doc_id").cast("bigint"), text_digest(), struct("*").alias("doc")
    )
    deduplicated_df = candidates_df.join(
        keep_flags_df.where(~col("kept")), join_keys, "left_anti"
    ).dropDuplicates(join_keys)
    return docs.where(~is_candidate).unionByName(deduplicated_df.select("doc.*"))
