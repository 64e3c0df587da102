"""Test each streaming job with out-of-order input chunks, restarts and one simulated crash after a write.

The last chunk is backdated by a month to simulate a backfill copied with its modification times preserved.
"""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_table,
    copy_tables,
    crash_after_versions,
    run_sql,
    settings,
    write_table,
)
from vitalgrid.plans import deliveries_sql, measurements_sql, scoring
from vitalgrid.plans.features import FeatureState, HourlyInputs, load_clean_rows
from vitalgrid.plans.visits import code_vocabulary
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.tables import SourceFolder
from vitalgrid.streaming import charts, deliveries, metrics, results_sql, visits
from vitalgrid.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(max_batch_bytes=1)


@pytest.fixture
def whole(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_in_pieces(spark, whole, tmp_path, output_dir):
    def run(job, *streamed_tables):
        source_dir = copy_tables(whole, tmp_path / "source", without=streamed_tables)

        def write_chunk(chunk_index, days_old=0):
            for name in streamed_tables:
                table = pq.read_table(whole / f"{name}.parquet")
                shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
                write_table(
                    source_dir,
                    name,
                    table.take(shuffled_indices[chunk_index::3]),
                    days_old,
                )

        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            write_chunk(0)
            job(spark, source_dir, output_dir, ONE_FILE_PER_BATCH)
            write_chunk(1)
            write_chunk(2, days_old=30)
            with crash_after_versions(1), pytest.raises(
                StreamingQueryException, match="crashed"
            ):
                job(spark, source_dir, output_dir, ONE_FILE_PER_BATCH)
            return job(spark, source_dir, output_dir, ONE_FILE_PER_BATCH)

    return run


def test_staged_rows(run_in_pieces, whole):
    staged_df = run_in_pieces(charts.stream_stage_chart_events, "chartevents")
    assert_matches_sql(staged_df, results_sql.STAGED_CHART_ROWS, whole)


def test_hourly_means(run_in_pieces, whole):
    means_df = run_in_pieces(charts.stream_hourly_means, "chartevents")
    assert_matches_sql(means_df, results_sql.DEDUPLICATED_HOURLY_MEANS, whole)


def test_latest_measurements(run_in_pieces, whole):
    latest_df = run_in_pieces(charts.stream_latest_measurements, "chartevents")
    assert_matches_sql(latest_df, results_sql.LATEST_MEASUREMENTS, whole)


def test_epoch_metrics(run_in_pieces, whole):
    assert_matches_sql(
        run_in_pieces(metrics.stream_epoch_metrics, "eval_logits"),
        results_sql.EPOCH_METRICS,
        whole,
    )


def test_merge_deliveries_handles_late_arriving_headers(
    spark, run_in_pieces, whole, output_dir
):
    latest_df = run_in_pieces(deliveries.stream_merge_deliveries, "chart_lines")
    assert_matches_sql(latest_df, results_sql.NEWEST_DELIVERED_ROWS, whole)
    quarantined_df = deliveries.open_quarantine_table(spark, output_dir).read()
    assert_matches_sql(quarantined_df, deliveries_sql.QUARANTINE_CHART_LINES, whole)


def test_visit_sequences(spark, run_in_pieces, whole, output_dir):
    code_vocabulary(spark, whole, output_dir)
    sequences_df = run_in_pieces(
        visits.stream_visit_sequences, "diagnoses_icd", "medications", "lab"
    )
    assert_matches_sql(sequences_df, results_sql.VISIT_SEQUENCES, whole)


def test_streaming_scores_match_batch_scores(spark, run_in_pieces, whole, output_dir):
    with VersionedOutput(
        spark, f"{output_dir}/live_gru_scores/feature_state"
    ).new_version() as version:
        FeatureState(
            HourlyInputs.of(load_clean_rows(SourceFolder(spark, whole))).fit()
        ).save(spark, version.path)
    stream_df = run_in_pieces(charts.stream_gru_scores, "chartevents")
    batch_df = scoring.gru_scores(spark, whole).select("hadm_id", "score")
    assert_same_table(
        stream_df.join(batch_df, "hadm_id", "left_semi").drop("readings").toArrow(),
        batch_df.toArrow(),
    )
    readings_sql = f"SELECT hadm_id, sum(readings)::BIGINT AS readings FROM ({measurements_sql.HOURLY_MEANS}) GROUP BY 1"
    assert_same_table(stream_df.drop("score").toArrow(), run_sql(readings_sql, whole))
