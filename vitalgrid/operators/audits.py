"""Data quality reports on what the feature jobs retain, drop and modify."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
    when,
)

from vitalgrid.functions.arrays import max_width, null_cells
from vitalgrid.functions.parsing import to_number
from vitalgrid.functions.times import nearest_bin
from vitalgrid.operators.cleaning import (
    convert_units,
    in_range,
    with_reading,
    with_rule,
)
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.planning import with_column_evaluated_once
from vitalgrid.operators.staging import (
    in_observation_window,
    qualifying_stays,
    seconds_since_admission,
)
from vitalgrid.presets import HOURS
from vitalgrid.sources.small_tables import create_small_table


def _fill_missing_counts(
    counts: DataFrame, key_column: str, names: Sequence[str]
) -> DataFrame:
    """Return a row for each of ``names``, filling missing counts with zero."""
    expected_keys = create_small_table(
        counts.sparkSession, [(name,) for name in names], f"{key_column} string"
    )
    return expected_keys.join(counts, key_column, "left").fillna(0)


def count_key_matches(
    sources: Mapping[str, DataFrame], admissions: DataFrame
) -> DataFrame:
    """Count each source table's rows that match an admission of the same patient, and its unmatched rows by reason."""
    has_admission = col("hadm_id").isNotNull()
    keys = functools.reduce(
        DataFrame.union,
        [
            df.select(
                lit(name).alias("source_table"),
                "hadm_id",
                when(has_admission, col("subject_id")),
            )
            for name, df in sources.items()
        ],
    ).toDF("source_table", "hadm_id", "subject_id")
    key_counts = keys.groupBy(*keys.columns).count()
    admission_lookup = admissions.select(
        "hadm_id", col("subject_id").alias("admitted_patient"), "admittime"
    )

    conditions = {
        "null_admission": ~has_admission,
        "unknown_admission": col("admitted_patient").isNull(),
        "other_patient": col("admitted_patient") != col("subject_id"),
        "no_admittime": col("admittime").isNull(),
        "matched": lit(True),
    }
    match_status = coalesce(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    classified = lookup_join(
        key_counts, admission_lookup, ["hadm_id"], "left"
    ).withColumn("verdict", match_status)
    totals = classified.groupBy("source_table").agg(
        F.sum("count").alias("total_rows"),
        *[
            F.sum(when(col("verdict") == name, col("count"))).alias(name)
            for name in conditions
        ],
    )
    return _fill_missing_counts(totals, "source_table", list(sources))


def summarize_item_usage(chart: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the concept and the row, numeric row and admission counts of each charted or mapped item."""
    per_admission = (
        chart.where(col("itemid").isNotNull())
        .groupBy("itemid", "hadm_id")
        .agg(
            count("*").alias("chart_rows"),
            count(to_number(col("valuenum"))).alias("numeric_rows"),
        )
    )
    usage = per_admission.groupBy("itemid").agg(
        F.sum("chart_rows").alias("chart_rows"),
        F.sum("numeric_rows").alias("numeric_rows"),
        count("hadm_id").alias("admissions"),
    )
    return rules.select("itemid", "concept").join(usage, "itemid", "full").fillna(0)


def count_rows_by_drop_reason(
    chart: DataFrame, rules: DataFrame, admissions: DataFrame, stays: DataFrame
) -> DataFrame:
    """Count chart rows by the first staging or cleaning filter that drops them."""
    admission_stays = admissions.select("hadm_id", "admittime").join(
        qualifying_stays(stays), "hadm_id", "left"
    )
    admission_lookup = admission_stays.select(
        "hadm_id", "admittime", col("qualifying_stays").isNotNull().alias("in_cohort")
    )
    enriched = with_rule(
        with_reading(lookup_join(chart, admission_lookup, ["hadm_id"], "left")),
        rules,
        how="left",
    )

    seconds = seconds_since_admission()
    reading = col("reading")
    rule = col("rule")
    drop_reason = (
        when(rule.isNull(), "unmapped_item")
        .when(col("in_cohort").isNull(), "no_admission")
        .when(seconds.isNull(), "no_time")
        .when(~in_observation_window(nearest_bin(seconds)), "outside_window")
        .when(~col("in_cohort"), "not_in_cohort")
        .when(col("valuenum").isNull(), "null_value")
        .when(reading.isNull(), "bad_number")
        .when(~in_range(reading, rule), "out_of_range")
        .otherwise("kept")
    )
    return enriched.groupBy(drop_reason.alias("fate")).agg(
        count("*").alias("chart_rows"), count_distinct("hadm_id").alias("admissions")
    )


def compare_rules(staged: DataFrame, rule_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``numeric_rows`` per concept, with the count (``<name>_rows``) and mean of those each rule set retains."""
    reading = col("reading")
    readings = with_reading(staged).where(reading.isNotNull())
    aggregations = [count("*").alias("numeric_rows")]
    for name, rules in rule_sets.items():
        readings = with_rule(readings, rules, name)
        value = when(in_range(reading, col(name)), convert_units(reading, col(name)))
        aggregations += [
            count(value).alias(f"{name}_rows"),
            avg(value).alias(f"{name}_mean"),
        ]
    return readings.groupBy("concept").agg(*aggregations)


def compute_code_coverage(codes: DataFrame) -> DataFrame:
    """Count, per split and domain, the rows and distinct codes that are unseen in the domain's train split."""
    code_counts = codes.groupBy("split", "domain", "code").count()
    # After aggregation a code has at most one row per split, so window partitions stay small.
    in_train = bool_or(col("split") == "train").over(
        Window.partitionBy("domain", "code")
    )
    is_null_code = col("code").isNull()
    is_unseen = ~is_null_code & ~col("in_train")
    return (
        code_counts.withColumn("in_train", in_train)
        .groupBy("split", "domain")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_null_code, col("count")).otherwise(0)).alias("null_rows"),
            F.sum(when(is_unseen, col("count")).otherwise(0)).alias("unseen_rows"),
            count("code").alias("distinct_codes"),
            count_if(is_unseen).alias("unseen_codes"),
        )
    )


def count_matrix_defects(matrices: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Count matrices with missing hours, null cells and missing labels for each ``stage``."""
    sequence = col("sequence")
    matrix_stats = with_column_evaluated_once(
        matrices,
        "shape",
        struct(size(sequence).alias("hours"), null_cells(sequence).alias("nulls")),
    )
    counts = matrix_stats.groupBy("stage").agg(
        count("*").alias("admissions"),
        count_if(col("shape.hours") != HOURS).alias("short_matrices"),
        F.sum("shape.nulls").alias("null_cells"),
        count_if(col("shape.nulls") > 0).alias("matrices_with_nulls"),
        count_if(col("label").isNull()).alias("missing_labels"),
    )
    defect_count = col("short_matrices") + col("null_cells") + col("missing_labels")
    return _fill_missing_counts(counts, "stage", stages).withColumn(
        "passed", defect_count == 0
    )


def summarize_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the sample count, label counts, sequence length range and maximum width of each non-empty dataset."""
    sequence = col("sequence")
    sample_stats = [
        df.select(
            lit(name).alias("dataset"),
            "label",
            size(sequence).alias("steps"),
            max_width(sequence).alias("width"),
        )
        for name, df in datasets.items()
    ]
    return (
        functools.reduce(DataFrame.union, sample_stats)
        .groupBy("dataset")
        .agg(
            count("*").alias("samples"),
            count_if(col("label") == 1).alias("deaths"),
            count_if(col("label").isNull()).alias("unlabelled"),
            F.min("steps").alias("min_steps"),
            F.max("steps").alias("max_steps"),
            F.max("width").alias("max_width"),
        )
    )
