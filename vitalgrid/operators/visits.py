"""Aggregation of encoded codes into visits, and of visits into per-patient sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from vitalgrid.functions.arrays import max_width, pad_rows, row_widths
from vitalgrid.operators.joins import lookup_join

PATIENT_KEYS = ("split", "subject_id")
HISTORY_DDL = "split string, subject_id bigint, visits array<struct<admittime: timestamp_ntz, codes: array<int>>>"


def _collect_code_sets(dated_codes: DataFrame) -> DataFrame:
    # collect_set deduplicates ids, so a visit's size is bounded by the vocabulary regardless of the input row count.
    return dated_codes.groupBy(*PATIENT_KEYS, "admittime").agg(
        sort_array(collect_set("code_id")).alias("codes")
    )


def group_codes_by_visit(encoded: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return ``(split, subject_id, admittime, codes)``. A patient's admissions at the same time form one visit.

    A code is kept only if its split, patient id and admission id match an admission with a non-null ``admittime``.
    """
    admission_times = admissions.where(col("admittime").isNotNull()).select(
        col("folder").alias("split"), "subject_id", "hadm_id", "admittime"
    )
    return _collect_code_sets(
        lookup_join(encoded, admission_times, [*PATIENT_KEYS, "hadm_id"])
    )


def build_visit_histories(visits: DataFrame) -> DataFrame:
    """Return one row per patient with ``visits``, a chronological array of ``(admittime, codes)``."""
    sorted_visits = sort_array(collect_list(struct("admittime", "codes")))
    return visits.groupBy(*PATIENT_KEYS).agg(sorted_visits.alias("visits"))


def pool_histories(histories: DataFrame) -> DataFrame:
    """Merge partial visit histories into one per patient."""
    visits = histories.select(*PATIENT_KEYS, inline("visits"))
    return build_visit_histories(
        _collect_code_sets(visits.withColumn("code_id", explode("codes")))
    )


def sequences(histories: DataFrame) -> DataFrame:
    """Return the histories as ``(split, subject_id, sequence)``, dropping the visit timestamps."""
    return histories.select(*PATIENT_KEYS, col("visits.codes").alias("sequence"))


def build_labelled_sequences(histories: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return ``(split, subject_id, label, sequence)``. Unlabelled patients are kept with a null label."""
    labels = mortality.select(
        col("folder").alias("split"), "subject_id", col("mortality").alias("label")
    )
    return (
        sequences(histories)
        .join(labels, list(PATIENT_KEYS), "left")
        .select(*PATIENT_KEYS, "label", "sequence")
    )


def pad_to_max_width(dataset: DataFrame) -> DataFrame:
    """Replace ``sequence`` with a ``matrix`` padded to the widest visit in the dataset.

    ``widths`` holds the original lengths, so padding can be distinguished from code id 0.
    """
    sequence = col("sequence")
    width = dataset.agg(F.max(max_width(sequence))).first()[0] or 0
    return dataset.select(
        *dataset.drop("sequence").columns,
        size(sequence).alias("steps"),
        row_widths(sequence).alias("widths"),
        pad_rows(sequence, lit(width)).alias("matrix"),
    )
