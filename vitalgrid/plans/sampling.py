"""Jobs that split samples and pack them into training batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from vitalgrid.operators import sampling, staging
from vitalgrid.operators.sampling import BATCH_SIZE
from vitalgrid.plans.datasets import fit_variant
from vitalgrid.plans.features import TEMPORAL_ONLY
from vitalgrid.plans.visits import visit_dataset
from vitalgrid.sources.scratch import materialize
from vitalgrid.sources.tables import SourceFolder


def _load_labelled_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.outcomes(SourceFolder(spark, source_dir).table("admissions")).where(
        col("label").isNotNull()
    )


def split_admissions(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Randomly split the labelled admissions into train, validation and test sets, exactly 60/20/20."""
    labelled = _load_labelled_admissions(spark, source_dir)
    split = sampling.fit_split(labelled, "hadm_id", sampling.THREE_WAY, seed)
    return labelled.select("hadm_id", "label", split.alias("split"))


def split_by_patient(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Split the labelled admissions exactly 80/20 by patient, so that no patient appears in both splits."""
    labelled = _load_labelled_admissions(spark, source_dir)
    patients = materialize(labelled.select("subject_id").distinct())
    split = sampling.fit_split(patients, "subject_id", sampling.TWO_WAY, seed)
    return labelled.select("hadm_id", "subject_id", "label", split.alias("split"))


def shuffled_batches(
    spark: SparkSession, source_dir: str, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Shuffle the hourly dataset and pack it into batches with aligned labels and lengths."""
    dataset = fit_variant(SourceFolder(spark, source_dir), TEMPORAL_ONLY)
    sort_key = sampling.draw("hadm_id", "shuffle", seed)
    batches = sampling.pack_batches(
        dataset.sparse, "hadm_id", sort_key, batch_size, densify=dataset.densify
    )
    return batches.select(
        "batch_no",
        size("ids").alias("batch_size"),
        col("ids").alias("hadm_ids"),
        "labels",
        "lengths",
        "sequences",
    )


def padded_visit_batches(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Save the visit dataset and return padded batches of each split's labelled patients, ordered by id."""
    labelled = visit_dataset(spark, source_dir, output_dir).where(
        col("label").isNotNull()
    )
    batches = sampling.pack_batches(
        labelled, "subject_id", col("subject_id"), batch_size, group=["split"]
    )
    return sampling.pad_batches(batches).withColumnRenamed("ids", "subject_ids")
