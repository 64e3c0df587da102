"""Data quality reports on the source tables, cleaning rules and output datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.operators import audits, cleaning, matrices, staging, vocabulary
from vitalgrid.operators.planning import run_concurrently
from vitalgrid.plans.datasets import store_variants
from vitalgrid.plans.features import (
    VARIANTS,
    HourlyInputs,
    load_clean_rows,
    load_staged_rows,
)
from vitalgrid.plans.visits import VISITS, split_source, visit_dataset
from vitalgrid.presets import SPLITS
from vitalgrid.sources.datasets import load_dataset
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import SourceFolder

_TABLES_KEYED_BY_ADMISSION = (
    "chartevents",
    "icustays",
    "diagnoses_icd",
    "medications",
    "lab",
)


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, per source table, the rows that a join to admissions would drop or attribute to the wrong patient."""
    source = SourceFolder(spark, source_dir)
    tables = {name: source.table(name) for name in _TABLES_KEYED_BY_ADMISSION}
    return audits.count_key_matches(tables, source.table("admissions"))


def chart_item_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each chart item's frequency and mapped concept, to help identify unmapped synonyms."""
    source = SourceFolder(spark, source_dir)
    return audits.summarize_item_usage(
        source.table("chartevents"), source.table("item_rules")
    )


def chart_row_fates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count all chart rows by drop reason: the first selection or cleaning rule, if any, that filters them out."""
    load_table = SourceFolder(spark, source_dir).table
    return audits.count_rows_by_drop_reason(
        load_table("chartevents"),
        load_table("item_rules"),
        load_table("admissions"),
        load_table("icustays"),
    )


def range_preset_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare, per concept, the rows retained by the full range rules and by the legacy preset."""
    source = SourceFolder(spark, source_dir)
    rules = source.table("item_rules")
    return audits.compare_rules(
        load_staged_rows(source),
        {"kept": rules, "legacy": cleaning.to_legacy_rules(rules)},
    )


def vocabulary_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each split's out-of-vocabulary rate against the training vocabulary."""
    return audits.compute_code_coverage(
        vocabulary.load_rolled_up_codes(split_source(spark, source_dir).table)
    )


def validate_hourly_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the hourly matrices for missing hours, null cells and missing labels after each imputation stage."""
    source = SourceFolder(spark, source_dir)
    inputs = HourlyInputs.of(load_clean_rows(source))
    labelled_series = inputs.series.join(
        staging.outcomes(source.table("admissions")), "hadm_id"
    )
    return audits.count_matrix_defects(
        matrices.matrices_by_stage(labelled_series, inputs.fit()), matrices.STAGES
    )


def dataset_shapes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly and visit datasets, reload each by name, and report the dimensions needed for training."""
    output_dir = resolve_output_folder(spark, output_dir)
    source = SourceFolder(spark, source_dir)
    _, visits = run_concurrently(
        spark,
        lambda: store_variants(source, load_clean_rows(source), output_dir),
        lambda: visit_dataset(spark, source_dir, output_dir),
    )

    datasets = {
        variant: load_dataset(spark, output_dir, variant) for variant in VARIANTS
    }
    datasets |= {
        f"{VISITS}_{split}": load_dataset(
            spark, output_dir, VISITS, split, visits.schema
        )
        for split in SPLITS
    }
    return audits.summarize_datasets(datasets)
