"""Incrementally build visit sequences from streams of diagnoses, drugs and lab tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.operators import visits, vocabulary
from vitalgrid.plans.visits import load_or_fit_vocabulary
from vitalgrid.sources.incremental import KeyedTable
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import SourceFolder
from vitalgrid.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_visit_sequences(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each patient's visit sequence, encoded with the vocabulary saved in the output folder."""
    source = SourceFolder(spark, source_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    vocab = load_or_fit_vocabulary(source, output_dir)
    job_dir = f"{output_dir}/live_visit_sequences"
    history_table = KeyedTable(
        spark, f"{job_dir}/rows", visits.HISTORY_DDL, visits.PATIENT_KEYS
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        admissions_df = SourceFolder(spark, source_dir).table("admissions")
        visits_df = visits.group_codes_by_visit(
            vocabulary.encode(batch_df, vocab), admissions_df
        )
        history_table.merge(
            visits.build_visit_histories(visits_df), visits.pool_histories, change_id
        )

    codes_df = vocabulary.load_rolled_up_codes(
        lambda name: source.stream(name, pace.max_batch_bytes)
    ).drop("row_id")
    run_stream(codes_df, process_batch, f"{job_dir}/checkpoint", pace)
    return visits.sequences(history_table.read())
