"""Cohort selection and hourly binning of chart events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnan

from vitalgrid.functions.times import nearest_bin, seconds_since
from vitalgrid.operators.joins import lookup_join
from vitalgrid.presets import HOURS, MIN_STAY_DAYS


def qualifying_stays(stays: DataFrame, min_days: float = MIN_STAY_DAYS) -> DataFrame:
    """Count ICU stays of at least ``min_days`` per admission. Admissions with none are omitted."""
    # Exclude NaN explicitly because Spark orders it above every number.
    meets_min_stay = (col("los") >= min_days) & ~isnan("los")
    return (
        stays.where(meets_min_stay)
        .groupBy("hadm_id")
        .agg(count("*").alias("qualifying_stays"))
    )


def cohort(
    admissions: DataFrame, stays: DataFrame, min_days: float = MIN_STAY_DAYS
) -> DataFrame:
    """Filter admissions to those with at least one qualifying stay."""
    return admissions.join(qualifying_stays(stays, min_days), "hadm_id", "left_semi")


def outcomes(admissions: DataFrame) -> DataFrame:
    """Select the admission and patient ids, ``folder`` if present, and the in-hospital mortality flag as ``label``."""
    key_cols = [
        name
        for name in ("hadm_id", "subject_id", "folder")
        if name in admissions.columns
    ]
    return admissions.select(*key_cols, col("hospital_expire_flag").alias("label"))


def labels(admissions: DataFrame) -> DataFrame:
    """Return ``(hadm_id, label)`` for admissions with a non-null outcome."""
    return (
        outcomes(admissions).where(col("label").isNotNull()).select("hadm_id", "label")
    )


def seconds_since_admission() -> Column:
    return seconds_since(col("admittime"), col("charttime"))


def in_observation_window(hour_bin: Column) -> Column:
    """Check whether ``hour_bin`` is in the observation window.

    The window includes hour 48, which is used for scaling but has no matrix row.
    """
    return hour_bin.between(0, HOURS)


def enrich_chart(
    chart: DataFrame, rules: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Add ``concept`` and ``admittime`` to chart rows, dropping those with no matching item rule or admission."""
    mapped = lookup_join(chart, rules.select("itemid", "concept"), ["itemid"])
    return lookup_join(mapped, admissions.select("hadm_id", "admittime"), ["hadm_id"])


def bin_chart(chart: DataFrame, rules: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return the matched chart rows plus ``concept`` and ``hour_bin``, the nearest hour since admission."""
    hour_bin = nearest_bin(seconds_since_admission()).alias("hour_bin")
    return enrich_chart(chart, rules, admissions).select(
        *chart.columns, "concept", hour_bin
    )


def stage_chart(chart: DataFrame, rules: DataFrame, admissions: DataFrame) -> DataFrame:
    """Bin chart rows by hour and keep those in the observation window."""
    return bin_chart(chart, rules, admissions).where(
        in_observation_window(col("hour_bin"))
    )
