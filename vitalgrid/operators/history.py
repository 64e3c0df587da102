"""Patient history as of each admission. Only strictly earlier admissions are used, to prevent data leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.planning import get_shuffle_partitions
from vitalgrid.presets import HISTORY_CODES

ADMISSIONS_PER_TASK = 1000


def get_dated_diagnoses(diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return ``(subject_id, icd9_code, admittime)`` for each coded diagnosis with a known admission time."""
    coded_diagnoses = diagnoses.where(col("icd9_code").isNotNull()).select(
        "subject_id", "hadm_id", "icd9_code"
    )
    admission_times = admissions.where(col("admittime").isNotNull()).select(
        "hadm_id", "admittime"
    )
    return lookup_join(coded_diagnoses, admission_times, ["hadm_id"]).drop("hadm_id")


def get_prior_codes(diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return ``(hadm_id, icd9_code, first_seen)`` for every code that the patient had before the admission.

    Each code is aggregated to its first occurrence before the join, which avoids a self-join of admissions.
    """
    first_occurrences = (
        get_dated_diagnoses(diagnoses, admissions)
        .groupBy("subject_id", "icd9_code")
        .agg(F.min("admittime").alias("first_seen"))
    )
    # The join fans each admission out to all its patient's codes, so use more partitions than the input size suggests.
    admission_times = admissions.select("hadm_id", "subject_id", "admittime")
    repartitioned = admission_times.repartition(
        get_shuffle_partitions(admissions.sparkSession), "hadm_id"
    )
    joined = lookup_join(
        repartitioned,
        first_occurrences,
        ["subject_id"],
        rows_per_task=ADMISSIONS_PER_TASK,
    )
    return joined.where(col("first_seen") < col("admittime")).select(
        "hadm_id", "icd9_code", "first_seen"
    )


def history_flags(
    diagnoses: DataFrame, admissions: DataFrame, codes: Sequence[str] = HISTORY_CODES
) -> DataFrame:
    """Return ``(hadm_id, flags)`` for every admission: 1.0 for each of ``codes`` diagnosed before it, else 0.0."""
    matching_diagnoses = get_dated_diagnoses(
        diagnoses.where(col("icd9_code").isin(*codes)), admissions
    )
    pivoted = (
        matching_diagnoses.groupBy("subject_id")
        .pivot("icd9_code", list(codes))
        .agg(F.min("admittime"))
    )
    patients = pivoted.selectExpr(
        "subject_id", "array(* EXCEPT (subject_id)) AS first_seen"
    )

    flags = transform(
        "first_seen",
        lambda first_seen: when(first_seen < col("admittime"), 1.0).otherwise(0.0),
    )
    joined = lookup_join(
        admissions.select("hadm_id", "subject_id", "admittime"),
        patients,
        ["subject_id"],
        "left",
    )
    return joined.select(
        "hadm_id", coalesce(flags, array_repeat(lit(0.0), len(codes))).alias("flags")
    )


def build_diagnosis_timelines(diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return ``(subject_id, entries)`` with one ``(admittime, icd9_code)`` entry per diagnosis row, in sorted order.

    Duplicates are shuffled as counts and expanded only in the final array.
    """
    counts = (
        get_dated_diagnoses(diagnoses, admissions)
        .groupBy("subject_id", "admittime", "icd9_code")
        .count()
    )
    run_struct = struct(
        struct("admittime", "icd9_code").alias("entry"),
        col("count").cast("int").alias("repeats"),
    )
    runs = sort_array(collect_list(run_struct))
    entries = flatten(
        transform(runs, lambda run: array_repeat(run["entry"], run["repeats"]))
    )
    return counts.groupBy("subject_id").agg(entries.alias("entries"))
