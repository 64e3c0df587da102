"""Streaming jobs over chart events. The other source tables are reloaded for each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.models.base import score_matrices
from vitalgrid.models.recurrent import Recurrent
from vitalgrid.operators import binning
from vitalgrid.plans.features import (
    TEMPORAL_ONLY,
    FeatureState,
    HourlyInputs,
    load_clean_rows,
    load_staged_rows,
)
from vitalgrid.plans.scoring import load_pretrained_network
from vitalgrid.plans.staging import COMPACT_COLUMNS
from vitalgrid.sources.incremental import AppendTable, KeyedTable
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.schemas import STAGED_CHART
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import SourceFolder
from vitalgrid.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_CHART_COLUMNS = ("row_id", "hadm_id", "itemid", "charttime", "valuenum")
_READING_DDL = (
    "row_id bigint, hadm_id bigint, concept string, hour_bin int, value double"
)


def _read_chart_stream(source: SourceFolder, trigger_config: Pace) -> DataFrame:
    # Column pruning does not reach the scan from inside foreachBatch, so select the required columns here.
    return source.stream("chartevents", trigger_config.max_batch_bytes).select(
        *_CHART_COLUMNS
    )


def _clean_batch(batch_df: DataFrame, source_dir: str) -> DataFrame:
    return load_clean_rows(SourceFolder(batch_df.sparkSession, source_dir), batch_df)


def stream_stage_chart_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stage chart rows as they arrive, appending them to a stored table."""
    source = SourceFolder(spark, source_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_staged_chart"
    ddl = ", ".join(f"{name} {STAGED_CHART.types[name]}" for name in COMPACT_COLUMNS)
    staged_table = AppendTable(spark, f"{job_dir}/rows", ddl)

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        staged_table.append(
            load_staged_rows(SourceFolder(spark, source_dir), batch_df), change_id
        )

    run_stream(
        _read_chart_stream(source, pace), process_batch, f"{job_dir}/checkpoint", pace
    )
    return staged_table.read()


def stream_hourly_means(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update hourly means from a stream that may contain late or duplicate rows.

    Duplicates can arrive at any time, so processed readings are retained indefinitely, at a few bytes each.
    """
    source = SourceFolder(spark, source_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_hourly_means"
    dedup_table = AppendTable(spark, f"{job_dir}/counted_readings", _READING_DDL)
    means_table = KeyedTable(
        spark, f"{job_dir}/rows", binning.CELL_DDL, binning.CELL_KEYS
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        new_readings_df = dedup_table.append_unseen(
            _clean_batch(batch_df, source_dir), "row_id", change_id
        )
        means_table.merge(
            binning.aggregate_hourly_cells(new_readings_df),
            binning.pool_cells,
            change_id,
        )

    run_stream(
        _read_chart_stream(source, pace), process_batch, f"{job_dir}/checkpoint", pace
    )
    return means_table.read()


def stream_latest_measurements(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the latest hourly mean (the forward-fill value) for each admission and concept."""
    source = SourceFolder(spark, source_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_latest_measurements"
    latest_table = KeyedTable(
        spark, f"{job_dir}/rows", binning.CELL_DDL, ["hadm_id", "concept"]
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        cells_df = binning.get_latest_cells(
            binning.aggregate_hourly_cells(_clean_batch(batch_df, source_dir))
        )
        latest_table.merge(
            cells_df,
            lambda df: binning.get_latest_cells(binning.pool_cells(df)),
            change_id,
        )

    run_stream(
        _read_chart_stream(source, pace), process_batch, f"{job_dir}/checkpoint", pace
    )
    return latest_table.read()


def _load_or_fit_state(source: SourceFolder, path: str) -> FeatureState:
    """Load the feature state from ``path``, fitting it on the existing chart rows on the first run."""
    output = VersionedOutput(source.spark, path)
    if not any(output.finished()):
        with output.new_version() as version:
            FeatureState(HourlyInputs.of(load_clean_rows(source)).fit()).save(
                source.spark, version.path
            )
    return FeatureState.load(source.spark, output.current().path)


def stream_gru_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each admission's mortality score, rescoring only admissions with new rows."""
    source = SourceFolder(spark, source_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_gru_scores"
    state = _load_or_fit_state(source, f"{job_dir}/feature_state")
    layers = load_pretrained_network(source, TEMPORAL_ONLY, state)
    cells_table = KeyedTable(
        spark, f"{job_dir}/cells", binning.CELL_DDL, binning.CELL_KEYS
    )
    scores_table = KeyedTable(
        spark,
        f"{job_dir}/rows",
        "hadm_id bigint, readings bigint, score double",
        ["hadm_id"],
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        cells_table.merge(
            binning.aggregate_hourly_cells(_clean_batch(batch_df, source_dir)),
            binning.pool_cells,
            change_id,
        )
        updated_ids_df = (
            cells_table.rows_of_change(change_id).select("hadm_id").distinct()
        )
        matrices = state.build(
            binning.build_admission_series(cells_table.read(touching=updated_ids_df)),
            as_runs=True,
        )
        scores_table.upsert(score_matrices(matrices, Recurrent(), layers), change_id)

    run_stream(
        _read_chart_stream(source, pace), process_batch, f"{job_dir}/checkpoint", pace
    )
    return scores_table.read()
