"""Helpers for query planning and job execution."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

# Even with auto-broadcast disabled, joining a tiny config table should not shuffle the large side.
ALWAYS_SMALL_BYTES = 2**20


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, and so fits in a single task.

    This reads Spark's own size estimate and runs no job. The estimate assumes that filters drop nothing and that
    joins multiply, so a derived table may have to be materialized before it counts as small.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max(
        threshold, ALWAYS_SMALL_BYTES
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = map(inheritable_thread_target(spark), steps)
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Spark inlines a projected expression into every filter and lambda that uses it, but not a generator's output.
    """
    return rows.withColumn(output_col, explode(array(value)))
