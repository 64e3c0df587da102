"""Compare every batch job that has an exact result with its DuckDB reference query, using dirty input data."""

import re

import pyarrow as pa
import pytest

from tests.dirt import create_dirty_copy
from tests.support import assert_matches_sql, assert_same_table, get_query_plan
from vitalgrid.plans import (
    admissions,
    admissions_sql,
    audits,
    audits_sql,
    corrections,
    corrections_sql,
    datasets,
    datasets_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    measurements,
    measurements_sql,
    sampling,
    sampling_sql,
    staging,
    staging_sql,
    visits,
    visits_sql,
)

SQL_BY_JOB = {
    staging.icu_cohort: staging_sql.ICU_COHORT,
    staging.stage_chart_events: staging_sql.STAGE_CHART_EVENTS,
    staging.stage_head_sample: staging_sql.STAGE_HEAD_SAMPLE,
    measurements.clean_measurements: measurements_sql.CLEAN_MEASUREMENTS,
    measurements.concept_quantiles: measurements_sql.CONCEPT_QUANTILES,
    measurements.quantile_scaled_measurements: measurements_sql.QUANTILE_SCALED_MEASUREMENTS,
    measurements.max_scaled_measurements: measurements_sql.MAX_SCALED_MEASUREMENTS,
    measurements.hourly_means: measurements_sql.HOURLY_MEANS,
    measurements.hourly_means_wide: measurements_sql.HOURLY_MEANS_WIDE,
    measurements.floor_binned_means: measurements_sql.FLOOR_BINNED_MEANS,
    measurements.filled_series: measurements_sql.FILLED_SERIES,
    measurements.forward_filled_series: measurements_sql.FORWARD_FILLED_SERIES,
    measurements.concept_fill_means: measurements_sql.CONCEPT_FILL_MEANS,
    measurements.hourly_cell_maps: measurements_sql.HOURLY_CELL_MAPS,
    measurements.hourly_profile_by_outcome: measurements_sql.HOURLY_PROFILE_BY_OUTCOME,
    admissions.history_features: admissions_sql.HISTORY_FEATURES,
    admissions.prior_diagnoses: admissions_sql.PRIOR_DIAGNOSES,
    admissions.patient_diagnosis_timeline: admissions_sql.PATIENT_DIAGNOSIS_TIMELINE,
    admissions.mortality_by_prior_diagnosis: admissions_sql.MORTALITY_BY_PRIOR_DIAGNOSIS,
    admissions.admission_age_groups: admissions_sql.ADMISSION_AGE_GROUPS,
    admissions.category_dictionary: admissions_sql.CATEGORY_DICTIONARY,
    admissions.static_features: admissions_sql.STATIC_FEATURES,
    admissions.mortality_by_category: admissions_sql.MORTALITY_BY_CATEGORY,
    datasets.temporal_dataset: datasets_sql.TEMPORAL_DATASET,
    datasets.combined_dataset: datasets_sql.COMBINED_DATASET,
    datasets.legacy_temporal_dataset: datasets_sql.LEGACY_TEMPORAL_DATASET,
    datasets.train_fitted_dataset: datasets_sql.TRAIN_FITTED_DATASET,
    datasets.sparse_dataset: datasets_sql.SPARSE_DATASET,
    visits.diagnosis_rollup: visits_sql.DIAGNOSIS_ROLLUP,
    visits.code_vocabulary: visits_sql.CODE_VOCABULARY,
    visits.extend_vocabulary: visits_sql.EXTEND_VOCABULARY,
    visits.encoded_codes: visits_sql.ENCODED_CODES,
    visits.visit_code_sets: visits_sql.VISIT_CODE_SETS,
    visits.visit_dataset: visits_sql.VISIT_DATASET,
    visits.padded_visit_sequences: visits_sql.PADDED_VISIT_SEQUENCES,
    deliveries.parse_chart_lines: deliveries_sql.PARSE_CHART_LINES,
    deliveries.quarantine_chart_lines: deliveries_sql.QUARANTINE_CHART_LINES,
    deliveries.infer_column_types: deliveries_sql.INFER_COLUMN_TYPES,
    deliveries.merge_chart_deliveries: deliveries_sql.MERGE_CHART_DELIVERIES,
    deliveries.refresh_hourly_means: deliveries_sql.REFRESH_HOURLY_MEANS,
    corrections.correct_stored_dataset: corrections_sql.CORRECTED_DATASET,
    audits.source_key_audit: audits_sql.SOURCE_KEY_AUDIT,
    audits.chart_item_usage: audits_sql.CHART_ITEM_USAGE,
    audits.chart_row_fates: audits_sql.CHART_ROW_FATES,
    audits.range_preset_comparison: audits_sql.RANGE_PRESET_COMPARISON,
    audits.vocabulary_coverage: audits_sql.VOCABULARY_COVERAGE,
    audits.validate_hourly_dataset: audits_sql.VALIDATE_HOURLY_DATASET,
    audits.dataset_shapes: audits_sql.DATASET_SHAPES,
    sampling.padded_visit_batches: sampling_sql.PADDED_VISIT_BATCHES,
    evaluation.predicted_classes: evaluation_sql.PREDICTED_CLASSES,
    evaluation.batch_metrics: evaluation_sql.BATCH_METRICS,
    evaluation.learning_curve: evaluation_sql.LEARNING_CURVE,
    evaluation.diverged_epochs: evaluation_sql.DIVERGED_EPOCHS,
    evaluation.choose_best_epoch: evaluation_sql.CHOOSE_BEST_EPOCH,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.precision_recall_f1: evaluation_sql.PRECISION_RECALL_F1,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.best_model_report: evaluation_sql.BEST_MODEL_REPORT,
    datasets.hourly_datasets_run: datasets_sql.BOTH_VARIANTS,
    visits.scan_split_folders: visits_sql.SPLIT_CODES,
}

CHART_SCAN_JOBS = [
    datasets.combined_dataset,
    audits.chart_row_fates,
    measurements.concept_quantiles,
]
SIZE_SENSITIVE_JOBS = [
    *CHART_SCAN_JOBS,
    admissions.prior_diagnoses,
    visits.visit_code_sets,
    evaluation.roc_curve,
    evaluation.batch_metrics,
]


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    return create_dirty_copy(data_dir / "sf0.01", tmp_path_factory.mktemp("dirty"))


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a query plan, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, folder, written_plans, job):
    result_df = job(spark, str(folder))
    assert_matches_sql(result_df, SQL_BY_JOB[job], folder)
    operators = " ".join(
        op
        for plan in [*written_plans, get_query_plan(result_df)]
        for op in get_plan_operators(plan)
    )
    assert not any(
        op in operators for op in ("Python", "CartesianProduct", "NestedLoopJoin")
    )
    # Only the sparse matrix round-trip check requires NumPy.
    assert ("MapInArrow" in operators) == (job is datasets.sparse_dataset)


@pytest.mark.parametrize("job", SIZE_SENSITIVE_JOBS)
def test_large_table_plan_matches_reference_sql(
    spark, folder, nothing_is_small, written_plans, job
):
    result_df = job(spark, str(folder))
    assert_matches_sql(result_df, SQL_BY_JOB[job], folder)
    # Only the totals of groups that span range boundaries may still be broadcast; there are two per range.
    plans = "".join([*written_plans, get_query_plan(result_df)])
    assert set(
        re.findall(r"BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)", plans)
    ) <= {"_piece"}
    assert plans.count("chartevents.parquet]") == (job in CHART_SCAN_JOBS)


def test_batch_matrices_are_built_after_final_shuffle(spark, folder, nothing_is_small):
    plan = get_query_plan(sampling.shuffled_batches(spark, str(folder)))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert any("series" in columns for columns in shuffle_inputs)
    assert "series" in shuffle_inputs[-1] and not any(
        "sequence" in columns for columns in shuffle_inputs
    )


def test_visits_are_numbered_and_sorted_in_one_shuffle(
    spark, folder, nothing_is_small, written_plans
):
    visits.visit_code_sets(spark, str(folder))
    (plan,) = (plan for plan in written_plans if "codes#" in plan)
    post_agg_operators = (
        " ".join(get_plan_operators(plan)).rpartition("ObjectHashAggregate")[2].split()
    )
    assert (post_agg_operators.count("Exchange"), post_agg_operators.count("Sort")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "other", [[[1.0, 2.001]], [[1.0, None]], [[1.0], [2.0]], [[2.0, 1.0]], [[1, 2]]]
)
def test_assert_same_table_detects_nested_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"id": [1], "m": [[[1.0, 2.0]]]}),
            pa.table({"id": [1], "m": [other]}),
        )
