"""Running totals, row numbers and ranks over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from vitalgrid.operators.planning import (
    fits_broadcast_threshold,
    get_shuffle_partitions,
)
from vitalgrid.sources.scratch import materialize

_RANGE = "_range"
_BUCKET_BITS = 12


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` (cumulative sum) and ``total_<col>`` (group total) for each of ``sum_cols``.

    ``order_cols`` must be unique within a group. Large inputs are range-partitioned into evenly sized partitions;
    each task sums within its partition and adds the totals of the preceding partitions.
    """
    if fits_broadcast_threshold(df):
        return with_window_totals(df, group_cols, order_cols, sum_cols)
    # Materialize because range boundaries are sampled and both downstream reads must see the same ones.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    if fits_broadcast_threshold(partitioned_df):
        return with_window_totals(
            partitioned_df.drop(_RANGE), group_cols, order_cols, sum_cols
        )
    return _with_range_partitioned_totals(
        partitioned_df, group_cols, order_cols, sum_cols
    )


def with_window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the ``with_running_totals`` columns using a plain window. Each group must fit in one task."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in sum_cols
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in sum_cols],
    )


def _with_range_partitioned_totals(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute totals within each (range partition, group) segment, then add offsets from the group's other segments."""
    # A struct join key makes the join null-safe on the group columns.
    segment_key = struct(_RANGE, *group_cols).alias("_piece")
    segment_sums = partitioned_df.groupBy(_RANGE, *group_cols).agg(
        lit(1).alias("piece"), *[F.sum(name).alias(name) for name in sum_cols]
    )
    split_groups = with_window_totals(
        segment_sums, group_cols, [_RANGE], ["piece", *sum_cols]
    ).where(col("total_piece") > 1)
    segment_window = Window.partitionBy(*group_cols).orderBy(_RANGE)
    offsets = split_groups.select(
        segment_key,
        *[
            lag(f"running_{name}").over(segment_window).alias(f"_before_{name}")
            for name in sum_cols
        ],
        *[col(f"total_{name}").alias(f"_overall_{name}") for name in sum_cols],
    )

    num_partitions = get_shuffle_partitions(partitioned_df.sparkSession)
    local_totals = with_window_totals(
        partitioned_df.repartitionById(num_partitions, _RANGE),
        [_RANGE, *group_cols],
        order_cols,
        sum_cols,
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    joined = local_totals.select("*", segment_key).join(
        broadcast(offsets), "_piece", "left"
    )
    return joined.select(
        *partitioned_df.drop(_RANGE).columns,
        *[
            (zeroifnull(f"_before_{name}") + col(f"running_{name}")).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ],
        *[
            coalesce(f"_overall_{name}", f"total_{name}").alias(f"total_{name}")
            for name in sum_cols
        ],
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``. ``order_cols`` must be unique within a group."""
    running_counts = with_running_totals(
        df.withColumn("row", lit(1)), group_cols, order_cols, ["row"]
    )
    return running_counts.select(
        *df.columns, (col("running_row") + (start - 1)).alias(output_col)
    )


class RankedValue(NamedTuple):
    value: int
    smaller_rows: int


def find_values_at_ranks(
    df: DataFrame, key: Column, ranks: Iterable[int]
) -> dict[int, RankedValue]:
    """Find the values of a 64-bit integer key at the given 1-based ascending ranks. Out-of-range ranks are omitted.

    The data is not sorted. Each pass builds a histogram of at most 4,097 buckets and recurses into the buckets that
    contain a target rank, so a few single-column scans are enough regardless of the row count.
    """
    keys = df.select(key.cast("bigint").alias("key"))
    target_ranks = set(ranks)
    values_by_rank = {}

    def search_range(low: int, high: int, rank_offset: int) -> None:
        shift = max(0, (high - low).bit_length() - _BUCKET_BITS)
        buckets = (
            keys.where(col("key").between(low, high))
            .groupBy(shiftright("key", shift))
            .agg(
                F.min("key").alias("least"),
                F.max("key").alias("greatest"),
                count("*").alias("size"),
            )
            .select("least", "greatest", "size")
        )
        for min_key, max_key, size in sorted(buckets.collect()):
            bucket_ranks = [
                rank
                for rank in target_ranks
                if rank_offset < rank <= rank_offset + size
            ]
            if bucket_ranks and min_key < max_key:
                search_range(min_key, max_key, rank_offset)
            else:
                values_by_rank.update(
                    dict.fromkeys(bucket_ranks, RankedValue(min_key, rank_offset))
                )
            rank_offset += size

    search_range(-(2**63), 2**63 - 1, 0)
    return values_by_rank


def limit_by_key(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``key_col`` without moving them to a single partition.

    Rows with equal keys are assumed to be exact duplicates.
    """
    if limit < 1:
        raise ValueError("A sample needs at least one row.")
    cutoff = find_values_at_ranks(df, col(key_col), [limit]).get(limit)
    if cutoff is None:
        return df
    copies = explode(array_repeat(lit(True), limit - cutoff.smaller_rows)).alias(
        "_copy"
    )
    cutoff_rows = (
        df.where(col(key_col) == cutoff.value)
        .dropDuplicates([key_col])
        .select("*", copies)
        .drop("_copy")
    )
    return df.where(col(key_col) < cutoff.value).unionByName(cutoff_rows)
