"""Discrete quantiles (no interpolation): quantile ``p`` of ``n`` values is the one at ascending rank ``ceil(p * n)``.

The exact and approximate variants both return, per group, ``readings`` (n), ``max_value`` and one column per named
probability in ``shares``. Nulls are ignored.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
)

from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.ordering import with_window_totals, with_running_totals
from vitalgrid.operators.planning import fits_broadcast_threshold
from vitalgrid.sources.scratch import materialize

# A bucket's width is about 0.1% of its values' magnitude. The full range of doubles maps to 1.5 million buckets.
BUCKETS_PER_LOG_UNIT = 1024


def _reaches_quantile(rank: Column, prob: Fraction) -> Column:
    return rank * prob.denominator >= col("total_count") * prob.numerator


def exact_quantiles(
    rows: DataFrame, group: Sequence[str], value: str, shares: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact quantiles from cumulative value counts. Unlike ``percentile_disc``, no task holds a large group."""
    values = rows.select(*group, value).dropna(subset=value)
    if fits_broadcast_threshold(values):
        counts = values.groupBy(*group, value).count()
    else:
        counts = _bucketed_value_counts(values, group, value, shares.values())
    ranked = with_running_totals(counts, group, [value], ["count"])
    rank = col("running_count")
    return ranked.groupBy(*group).agg(
        F.sum("count").alias("readings"),
        *[
            F.min(when(_reaches_quantile(rank, prob), col(value))).alias(name)
            for name, prob in shares.items()
        ],
        F.max(value).alias("max_value"),
    )


def _bucketed_value_counts(
    values: DataFrame, group: Sequence[str], value: str, shares: Iterable[Fraction]
) -> DataFrame:
    """Count values exactly in the buckets that contain a target rank, and collapse other buckets to their maximum.

    Even if all values are distinct, only the few in the target buckets are shuffled.
    """
    value_expr = col(value)
    bucket = floor(
        signum(value_expr) * log1p(F.abs(value_expr)) * BUCKETS_PER_LOG_UNIT
    ).alias("band")
    buckets = values.groupBy(*group, bucket).agg(
        F.max(value).alias(value),
        count("*").alias("count"),
        (F.min(value) < F.max(value)).alias("mixed"),
    )
    end_rank = col("running_count")
    rank_offset = col("running_count") - col("count")
    contains_quantile = functools.reduce(
        operator.or_,
        [
            _reaches_quantile(end_rank, prob) & ~_reaches_quantile(rank_offset, prob)
            for prob in shares
        ],
    )
    ranked = with_window_totals(buckets, group, ["band"], ["count"])
    flagged_buckets = materialize(
        ranked.withColumn("needs_detail", col("mixed") & contains_quantile)
    )

    coarse_counts = flagged_buckets.where(~col("needs_detail")).select(
        *group, value, "count"
    )
    # A struct join key makes the join null-safe on the group columns.
    join_key = struct(*group, bucket).alias("key")
    target_buckets = flagged_buckets.where("needs_detail").select(join_key)
    if target_buckets.isEmpty():
        return coarse_counts
    candidate_values = lookup_join(
        values.select("*", join_key), target_buckets, ["key"], "left_semi"
    )
    return coarse_counts.unionByName(candidate_values.groupBy(*group, value).count())


def approx_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    shares: Mapping[str, Fraction],
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate quantiles in one pass using a mergeable sketch.

    Each result is an observed value with a rank error of about n / accuracy.
    """
    sketch = percentile_approx(
        value, [float(prob) for prob in shares.values()], accuracy
    )
    return rows.groupBy(*group).agg(
        count(value).alias("readings"),
        *[sketch[index].alias(name) for index, name in enumerate(shares)],
        F.max(value).alias("max_value"),
    )
