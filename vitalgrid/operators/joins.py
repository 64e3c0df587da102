"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from vitalgrid.functions.arrays import array_literal
from vitalgrid.operators.planning import (
    fits_broadcast_threshold,
    get_shuffle_partitions,
)
from vitalgrid.sources.scratch import materialize

ROWS_PER_TASK = 50_000
MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_TASK = 25
_SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``df`` to ``lookup``, where ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The lookup is broadcast only if its measured size fits the broadcast threshold. Otherwise both sides are shuffled,
    and the hot keys of ``df`` are salted so that a task gets about ``rows_per_task`` rows of each.
    """
    keys = list(keys)
    if not fits_broadcast_threshold(lookup):
        lookup = materialize(lookup)
    if fits_broadcast_threshold(lookup):
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how, find_hot_keys(df, keys, rows_per_task))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> dict[int, int]:
    """Map the hash of each key with more than ``rows_per_task`` rows to the number of tasks that it needs.

    Row counts are estimated from a sample of the key columns. Only the ``MAX_HOT_KEYS`` most frequent keys are
    returned; any other key holds under 0.1% of the rows, and is joined without salting.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    num_tasks = ceil(count("*") / (rows_per_task * fraction)).alias("tasks")
    tasks_per_key = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys))
        .agg(num_tasks)
    )
    return dict(
        tasks_per_key.where(col("tasks") > 1)
        .orderBy(desc("tasks"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    """Run a shuffle join that salts each hot key and replicates its lookup rows for every salt value.

    The result does not depend on ``hot_keys``. The salt is derived from each row's source partition id:
    unlike a hash it separates identical rows, and unlike a random number it is stable across task retries.
    """
    if not hot_keys:
        return df.join(lookup, keys, how)
    if df.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(
            f"Both sides must have the same types for {keys}, or equal keys would hash differently."
        )
    key_hash = xxhash64(*keys)
    tasks_by_hash = map_from_arrays(
        array_literal(hot_keys, "bigint"), array_literal(hot_keys.values(), "int")
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_salts = when(
        key_hash.isin(*hot_keys), least(tasks_by_hash[key_hash], lit(num_partitions))
    ).otherwise(1)
    salted = df.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
