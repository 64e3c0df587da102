"""Incrementally compute epoch metrics from a training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.operators import metrics
from vitalgrid.sources.incremental import AppendTable, KeyedTable
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import SourceFolder
from vitalgrid.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_SAMPLE_DDL = (
    "log_id bigint, run_name string, epoch int, split string, label int, margin double"
)


def stream_epoch_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream a training log and update loss, accuracy and class AUC for each run, epoch and split."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_epoch_metrics"
    dedup_table = AppendTable(spark, f"{job_dir}/counted_samples", _SAMPLE_DDL)
    sums_table = KeyedTable(
        spark, f"{job_dir}/rows", metrics.METRIC_SUMS_DDL, metrics.GROUP
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        new_samples_df = dedup_table.append_unseen(batch_df, "log_id", change_id)
        sums_table.merge(
            metrics.compute_metrics(new_samples_df), metrics.pool_tallies, change_id
        )

    log_df = SourceFolder(spark, source_dir).stream("eval_logits", pace.max_batch_bytes)
    run_stream(
        metrics.filter_valid_samples(log_df).select(dedup_table.columns),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return metrics.pool_tallies(sums_table.read()).select(
        *metrics.GROUP, "samples", "loss", "accuracy", "class_auc"
    )
