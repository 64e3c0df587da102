"""Run streaming queries with exactly-once table updates for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalgrid.sources.scratch import short_lived_scratch


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval (for example, ``"1 minute"``).

    By default, a job processes all available files in one batch and returns, minimizing reads of its stored tables.
    """

    max_batch_bytes: int | None = None
    poll_every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_config: Pace,
) -> None:
    """Call ``process_batch(batch_df, change_id)`` for each micro-batch.

    Writes are idempotent: after a failure, Spark replays the same rows with the same ``change_id``, and tables skip
    changes already applied. Each batch is a static DataFrame, so batch operators and their skew handling can be reused.
    For the same reason, jobs persist state in their own tables rather than in the streaming state store.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(stream_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(run_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
