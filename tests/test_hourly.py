import bisect
import itertools
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import ward
from tests.support import (
    assert_same_table,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    write_files,
)
from vitalgrid.operators import matrices, scaling, sparse
from vitalgrid.plans import (
    audits,
    datasets,
    datasets_sql,
    measurements,
    measurements_sql,
    staging,
)
from vitalgrid.plans.features import FeatureState
from vitalgrid.sources.datasets import get_dataset_folder, load_dataset
from vitalgrid.sources.small_tables import create_small_table

HEART_RATE_100 = [10 / 140] * 3 + [40 / 140] * 45
EXPECTED_MATRICES = {
    100: [[rate, 1.0] for rate in HEART_RATE_100],
    101: [[60 / 140, 0.0]] * 48,
    200: [[0.5, 0.5]] * 48,
}


def assert_matrices(df, expected):
    actual = {row.hadm_id: row.sequence for row in df.collect()}
    assert actual.keys() == expected.keys()
    for hadm_id, matrix in expected.items():
        np.testing.assert_allclose(actual[hadm_id], matrix, atol=1e-6)


def test_staging_filters_by_cohort_and_time_window(spark, ward_dir):
    hour_bins = dict(
        collect_sorted_rows(
            staging.stage_chart_events(spark, ward_dir), "row_id", "hour_bin"
        )
    )
    assert hour_bins == {
        2: 0,
        3: 0,
        4: 3,
        5: 48,
        7: 2,
        8: 1,
        9: 5,
        10: 6,
        11: 10,
        12: 11,
        13: 12,
        14: 1,
        15: 1,
    }


def test_head_sample_is_taken_before_staging(spark, ward_dir):
    assert collect_sorted_rows(
        staging.stage_head_sample(spark, ward_dir, rows=4), "row_id"
    ) == [(2,), (3,), (4,)]


def test_audit_assigns_one_outcome_per_row(spark, ward_dir):
    assert dict(
        collect_sorted_rows(
            audits.chart_row_fates(spark, ward_dir), "fate", "chart_rows"
        )
    ) == {
        "unmapped_item": 1,
        "no_admission": 1,
        "no_time": 1,
        "outside_window": 2,
        "not_in_cohort": 2,
        "null_value": 1,
        "bad_number": 1,
        "out_of_range": 3,
        "kept": 8,
    }


def test_temporal_dataset_builds_matrices_and_saves_state(spark, ward_dir, tmp_path):
    assert_matrices(
        datasets.temporal_dataset(spark, ward_dir, tmp_path), EXPECTED_MATRICES
    )
    assert collect_sorted_rows(
        load_dataset(spark, tmp_path, "temporal_only"), "hadm_id", "label"
    ) == [(100, 0), (101, 1), (200, 0)]
    state = FeatureState.load(
        spark, get_dataset_folder(spark, tmp_path, "temporal_only")
    )
    assert [column[:3] for column in state.hourly] == [
        ("HEART_RATE", 60, 200),
        ("TEMP", 36, 40),
    ]


def test_state_is_fitted_on_train_split_only(spark, tmp_path):
    outlier_lines = (
        "21,200,211,2150-01-01 10:00:00,290,\n22,200,618,2150-01-01 10:00:00,20,\n"
    )
    folder = write_files(
        tmp_path,
        ward.HOURLY_FILES | {"CHARTEVENTS.csv": ward.CHARTEVENTS + outlier_lines},
    )
    assert_matrices(
        datasets.train_fitted_dataset(spark, folder),
        EXPECTED_MATRICES | {200: [[150 / 140, 0.5]] * 48},
    )


def test_sparse_dataset_restores_the_combined_matrices(spark, ward_dir, tmp_path):
    datasets.sparse_dataset(spark, ward_dir, tmp_path)
    sparse_df = load_dataset(spark, tmp_path, "temporal_and_static_sparse")
    static_features = {
        100: [0] * 25 + [8, 7, 1, 4],
        101: [1] + [0] * 24 + [9, 7, 1, 3],
        200: [0] * 25 + [10, 0, 6, 3],
    }
    expected = {
        hadm_id: [row + static_features[hadm_id] for row in matrix]
        for hadm_id, matrix in EXPECTED_MATRICES.items()
    }
    assert_matrices(sparse.to_dense(sparse_df), expected)
    with pytest.raises(SparkRuntimeException, match="differs"):
        sparse.to_dense(
            sparse_df.withColumn("cells", F.slice("cells", 2, 10**6))
        ).collect()


def test_sparse_round_trip_handles_any_sparsity_pattern(spark):
    def build_matrix(corners):
        return [list(corners[:2])] + [[0.0, 0.0]] * 46 + [list(corners[2:])]

    patterns = list(itertools.product([0.0, -0.0, 1e-12, -1.5, 2.0], repeat=4))
    dense_df = create_small_table(
        spark,
        enumerate(map(build_matrix, patterns)),
        "id int, sequence array<array<float>>",
    )
    sparse_df = sparse.to_sparse(dense_df.coalesce(1), width=2)
    assert sparse_df.first().cells == []
    expected = [
        build_matrix([0.0 if cell == 1e-12 else cell for cell in corners])
        for corners in patterns
    ]
    assert collect_sorted_rows(sparse.to_dense(sparse_df)) == list(enumerate(expected))


def test_run_resumes_from_staged_rows_without_raw_events(spark, ward_dir, tmp_path):
    output_dir = tmp_path / "out"
    staging.stage_chart_events(spark, ward_dir, output_dir)
    remaining_files = {
        name: text
        for name, text in ward.HOURLY_FILES.items()
        if name != "CHARTEVENTS.csv"
    }
    variants_df = datasets.hourly_datasets_run(
        spark, write_files(tmp_path / "rest", remaining_files), output_dir
    )
    assert_matrices(variants_df.where("variant = 'temporal_only'"), EXPECTED_MATRICES)
    assert collect_sorted_rows(
        datasets.hourly_datasets_run(spark, ward_dir, output_dir)
    ) == collect_sorted_rows(variants_df)
    assert len(list(output_dir.glob("staged_chart/v*"))) == 1


def test_staged_rows_are_compressed_and_read_back_unchanged(spark, tmp_path):
    readings = "".join(
        f'{100 + n},100,211,2150-01-01 05:00:00,{n % 90},"two\nlines"\n'
        for n in range(2000)
    )
    folder = write_files(
        tmp_path / "ward",
        ward.HOURLY_FILES | {"CHARTEVENTS.csv": ward.CHARTEVENTS + readings},
    )
    compressed_df = staging.stage_chart_events(spark, folder, tmp_path / "packed")
    uncompressed_df = staging.stage_chart_events(
        spark, folder, tmp_path / "plain", gzip=False
    )
    assert (
        collect_sorted_rows(compressed_df) == collect_sorted_rows(uncompressed_df)
        and compressed_df.count() > 2000
    )

    def get_total_bytes(pattern):
        return sum(path.stat().st_size for path in tmp_path.glob(pattern))

    assert (
        0
        < get_total_bytes("packed/staged_chart/*/*.csv.gz")
        < get_total_bytes("plain/staged_chart/*/*.csv") / 3
    )


def test_changed_inputs_are_restaged(spark, ward_dir, tmp_path):
    initial_count = staging.stage_chart_events(
        spark, ward_dir, tmp_path, resume=True
    ).count()
    write_files(Path(ward_dir), {"ICUSTAYS.csv": ward.ICUSTAYS + "300,5\n"})
    assert (
        staging.stage_chart_events(spark, ward_dir, tmp_path, resume=True).count()
        == initial_count + 1
    )


def test_empty_exports_produce_empty_datasets(spark, tmp_path):
    headers = {name: text.split()[0] + "\n" for name, text in ward.HOURLY_FILES.items()}
    assert (
        datasets.hourly_datasets_run(spark, write_files(tmp_path, headers)).count() == 0
    )


def test_scaling_handles_zero_range_and_zero_maximum(spark):
    values = [
        ("flat", 7.0),
        ("flat", 7.0),
        ("negative", -4.0),
        ("negative", -2.0),
        ("zero", -2.0),
        ("zero", 0.0),
    ]
    df = create_small_table(spark, values, "concept string, value double")
    quantile_scaled_df = scaling.scale_by_quantiles(df, scaling.fit_quantiles(df))
    assert [row[2] for row in collect_sorted_rows(quantile_scaled_df)] == [
        7,
        7,
        0,
        1,
        0,
        1,
    ]
    assert [row[2] for row in collect_sorted_rows(scaling.scale_by_maximum(df))] == [
        1,
        1,
        2,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "matrix", [[[1.0]] * 47, [[1.0]] * 47 + [[None]], [[1.0]] * 47 + [None], None]
)
def test_incomplete_matrix_fails_the_job(spark, matrix):
    df = create_small_table(
        spark, [(7, matrix)], "hadm_id bigint, sequence array<array<float>>"
    )
    with pytest.raises(SparkRuntimeException, match="admission 7"):
        df.select(matrices.validate_matrix(col("sequence"))).collect()


def test_null_fill_mean_fails_the_job(spark, tmp_path):
    FeatureState([matrices.MatrixColumn("K", 1.0, 2.0, None)]).save(spark, tmp_path)
    with pytest.raises(ValueError, match="null for K"):
        FeatureState.load(spark, tmp_path)


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    folder = data_dir / "sf0.1"
    values = (
        run_sql(measurements_sql.CLEAN_MEASUREMENTS, folder)
        .to_pandas()
        .groupby("concept")["value"]
        .apply(sorted)
    )
    estimates = measurements.approx_concept_quantiles(spark, str(folder)).collect()
    assert {row.concept: row.readings for row in estimates} == values.map(len).to_dict()
    for concept, count, *quantiles in estimates:
        rank_tolerance = math.ceil(count / 10_000) + 1
        for percentile, estimate in zip((5, 95), quantiles):
            min_rank = bisect.bisect_left(values[concept], estimate) + 1
            max_rank = bisect.bisect(values[concept], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= math.ceil(percentile * count / 100)
                <= max_rank + rank_tolerance
            )


def test_approx_dataset_is_exact_when_all_values_fit_in_sketch(spark, data_dir):
    folder = data_dir / "sf0.001"
    actual = datasets.approx_temporal_dataset(spark, str(folder)).toArrow()
    exact_quantiles = run_sql(measurements_sql.CONCEPT_QUANTILES, folder).sort_by(
        "concept"
    )
    expected = run_sql(datasets_sql.TEMPORAL_DATASET, folder)
    for name in ("q95", "q05"):
        expected = expected.add_column(
            2, name, pa.array([exact_quantiles[name].to_pylist()] * expected.num_rows)
        )
    assert_same_table(actual, expected)


def test_scan_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = get_query_plan(measurements.hourly_means(spark, str(data_dir / "sf0.001")))
    assert (
        "ReadSchema: struct<hadm_id:bigint,itemid:string,charttime:timestamp_ntz,valuenum:string>"
        in plan
    )
    assert "GreaterThanOrEqual(los,1.0)" in plan
    assert plan.count("RLIKE") == 1
