"""Tests for the skew-handling operators that distribute a hot key or large group across tasks."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.support import get_query_plan, collect_sorted_rows
from vitalgrid.operators.joins import find_hot_keys, lookup_join, salted_join
from vitalgrid.operators.ordering import (
    limit_by_key,
    find_values_at_ranks,
    with_row_numbers,
    with_running_totals,
)
from vitalgrid.operators.quantiles import approx_quantiles, exact_quantiles
from vitalgrid.sources.small_tables import create_small_table

QUANTILE_LEVELS = {"low": Fraction(5, 100), "high": Fraction(95, 100)}


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    keys = [1] * 60 + [None] * 30 + [9] * 30 + [2, 3, 4]
    df = create_small_table(
        spark, [(key, "same") for key in keys], "key bigint, payload string"
    )
    lookup_df = create_small_table(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (7, "e")],
        "key bigint, found string",
    )
    hot_keys = find_hot_keys(df, ["key"], rows_per_task=10)
    assert sorted(hot_keys.values()) == [3, 3, 6]
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], how, hot_keys)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(1_200_000, numPartitions=8).select(
        when(col("id") % 3 > 0, col("id") % 5000).alias("id")
    )
    joined_df = lookup_join(skewed_df.fillna(0), spark.range(5000), ["id"])
    assert "Broadcast" not in get_query_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.25


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(spark.range(10**12), spark.range(100), ["id"])
    )


def test_running_totals_match_reference_implementation(spark, any_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"rare{step}"]), step, rng.randrange(9))
        for step in range(300)
    ]
    totals, running_totals = Counter(), {}
    for group, step, amount in reversed(rows):
        totals[group] += amount
        running_totals[step] = totals[group]
    df = create_small_table(spark, rows, "grp string, step int, amount int")
    result_df = with_running_totals(df, ["grp"], [desc("step")], ["amount"])
    assert collect_sorted_rows(result_df, "step", "running_amount", "total_amount") == [
        (step, running_totals[step], totals[group]) for group, step, _ in rows
    ]


def test_row_numbers_follow_byte_order_with_nulls_first(spark, any_size):
    sorted_values = [
        None,
        "",
        " a",
        "10",
        "9",
        "B",
        "a",
        "a ",
        "é",
        "\uffee",
        "\U0001f600",
    ]
    df = create_small_table(
        spark, [(text,) for text in reversed(sorted_values)], "text string"
    )
    assert collect_sorted_rows(
        with_row_numbers(df, "number", ["text"]), "number", "text"
    ) == list(enumerate(sorted_values))


def test_values_at_ranks_match_sorted_order(spark):
    rng = random.Random(2)
    keys = sorted(
        [
            -(2**63),
            2**63 - 1,
            *[5] * 50,
            *range(9000),
            *(rng.getrandbits(62) for _ in range(99)),
        ]
    )
    ranks = [1, 7, 30, 8000, len(keys)]
    df = create_small_table(spark, [(key,) for key in keys], "key bigint")
    assert find_values_at_ranks(df, col("key"), [0, *ranks, len(keys) + 1]) == {
        rank: (keys[rank - 1], keys.index(keys[rank - 1])) for rank in ranks
    }


@pytest.mark.parametrize("count", [1, 3, 5, 99])
def test_limit_by_key_counts_duplicate_rows(spark, count):
    rows = [(-4, "a"), (2, None), (2, None), (2, None), (2**40, "c")]
    assert (
        collect_sorted_rows(
            limit_by_key(
                create_small_table(spark, rows[::-1], "id bigint, text string"),
                "id",
                count,
            )
        )
        == rows[:count]
    )


def test_exact_quantiles_use_ceiling_rank(spark, any_size):
    rng = random.Random(3)
    groups = {
        size: sorted(float(rng.randrange(-90, 90)) for _ in range(size))
        for size in (1, 19, 20, 21, 60, 700)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    assert collect_sorted_rows(
        exact_quantiles(
            create_small_table(spark, rows, "size int, value double"),
            ["size"],
            "value",
            QUANTILE_LEVELS,
        )
    ) == [
        (
            size,
            size,
            *(
                values[math.ceil(level * size) - 1]
                for level in QUANTILE_LEVELS.values()
            ),
            values[-1],
        )
        for size, values in groups.items()
    ]


def test_exact_quantiles_handle_continuous_clustered_and_extreme_values(
    spark, nothing_is_small
):
    rng = random.Random(4)
    samplers = {
        None: lambda: rng.gauss(0, 0.01),
        "crowded": lambda: 7 + rng.random() * 1e-12,
        "extreme": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308),
        "vital": lambda: rng.gauss(80, 1),
    }
    groups = {
        name: sorted([-math.inf, math.inf, *(sampler() for _ in range(2998))])
        for name, sampler in samplers.items()
    }
    df = create_small_table(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value double",
    )
    expected = [
        (name, 3000, values[149], values[2849], math.inf)
        for name, values in groups.items()
    ]
    assert (
        collect_sorted_rows(exact_quantiles(df, ["name"], "value", QUANTILE_LEVELS))
        == expected
    )


@pytest.mark.parametrize("size", [1, 21, 300_000])
def test_approx_quantiles_are_within_rank_error_bound(spark, size):
    ranks_df = spark.range(size, numPartitions=16).select(
        (col("id") * 7919 % size + 1).alias("rank")
    )
    estimates = approx_quantiles(ranks_df, [], "rank", QUANTILE_LEVELS).first()
    assert estimates.readings == size
    for name, level in QUANTILE_LEVELS.items():
        assert (
            abs(estimates[name] - math.ceil(level * size))
            <= math.ceil(size / 10_000) + 1
        )
