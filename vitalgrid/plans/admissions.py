"""Admission-level features and reports: prior diagnoses and demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, posexplode, try_divide

from vitalgrid.operators import demographics, history, staging
from vitalgrid.plans.features import SourceFeatures, cohort, fit_demographics
from vitalgrid.presets import HISTORY_CODES
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.scratch import materialize, resolve_output_folder
from vitalgrid.sources.small_tables import create_small_table
from vitalgrid.sources.tables import SourceFolder, TableSource


def _load_diagnosis_tables(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = SourceFolder(spark, source_dir)
    return source.table("diagnoses_icd"), source.table("admissions")


def _build_age_groups(source: TableSource) -> DataFrame:
    ages = materialize(SourceFeatures(source).ages())
    return demographics.with_age_group(ages, demographics.fit_age_cuts(ages))


def history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag which of 25 common diagnoses each admission's patient received in strictly earlier admissions."""
    return history.history_flags(*_load_diagnosis_tables(spark, source_dir))


def prior_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the diagnosis codes recorded before each admission, and when each was first recorded."""
    return history.get_prior_codes(*_load_diagnosis_tables(spark, source_dir))


def patient_diagnosis_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect each patient's diagnoses into one list ordered by admission time."""
    return history.build_diagnosis_timelines(*_load_diagnosis_tables(spark, source_dir))


def mortality_by_prior_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each history flag's prevalence in the labelled cohort and the mortality rate of flagged admissions."""
    labels = staging.labels(cohort(SourceFolder(spark, source_dir)))
    has_flag = col("flag") == 1
    counts = (
        history_features(spark, source_dir)
        .join(labels, "hadm_id")
        .select("label", posexplode("flags").alias("flag_no", "flag"))
        .groupBy("flag_no")
        .agg(
            count("*").alias("admissions"),
            count_if(has_flag).alias("flagged"),
            count_if(has_flag & (col("label") == 1)).alias("deaths"),
        )
    )
    codes = create_small_table(
        spark, enumerate(HISTORY_CODES), "flag_no int, icd9_code string"
    )
    rates = {
        "prevalence": try_divide("flagged", "admissions"),
        "death_rate": try_divide("deaths", "flagged"),
    }
    return (
        codes.join(counts, "flag_no", "left")
        .fillna(0)
        .withColumns(rates)
        .drop("admissions")
    )


def admission_age_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each admission's age, exact age quintile and demographic categories."""
    return _build_age_groups(SourceFolder(spark, source_dir)).select(
        "hadm_id", "age", *demographics.ATTRIBUTES
    )


def approx_age_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket admissions into approximate age quintiles and include the estimated cut points in every row."""
    ages = materialize(SourceFeatures(SourceFolder(spark, source_dir)).ages())
    cut_points = demographics.fit_age_cuts(ages, exact=False)
    cut_points_expr = lit(cut_points).cast("array<int>").alias("cuts")
    return demographics.with_age_group(ages, cut_points).select(
        "hadm_id", "age", cut_points_expr, "age_group"
    )


def category_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the dictionary shared by the four demographic columns, and report which columns use each value."""
    return demographics.fit_dictionary(
        _build_age_groups(SourceFolder(spark, source_dir))
    )


def static_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode age group, ethnicity, marital status and insurance; save the age cut points and the dictionary."""
    features = SourceFeatures(SourceFolder(spark, source_dir))
    state = fit_demographics(features)
    with VersionedOutput(
        spark, f"{resolve_output_folder(spark, output_dir)}/demographic_state"
    ).new_version() as version:
        state.save(spark, version.path)
    return state.encoded_demographics(features)


def mortality_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the labelled cohort's admission count and mortality rate per demographic category."""
    source = SourceFolder(spark, source_dir)
    age_groups = _build_age_groups(source)
    labelled = age_groups.join(staging.labels(cohort(source)), "hadm_id")
    counts = (
        demographics.unpivot_categories(labelled, keep=["label"])
        .groupBy("attribute", "category")
        .agg(
            count("*").alias("admissions"), count_if(col("label") == 1).alias("deaths")
        )
    )
    encoded = demographics.with_code(
        counts, demographics.fit_dictionary(age_groups), "category", "code"
    )
    death_rate = (col("deaths") / col("admissions")).alias("death_rate")
    return encoded.select(
        "attribute", "code", "category", "admissions", "deaths", death_rate
    )
