"""Jobs that build code vocabularies and per-patient sequences of encoded visits.

``source_dir`` contains either ``train``, ``validation`` and ``test`` folders, or tables with a ``folder`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, lit, row_number

from vitalgrid.functions.codes import main_code
from vitalgrid.operators import visits, vocabulary
from vitalgrid.sources.datasets import new_dataset_version, write_rows
from vitalgrid.sources.outputs import VersionedOutput, load_table, save_table
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import TableSource, open_splits, split_dirs

VISITS = "visits"


def split_source(spark: SparkSession, source_dir: str) -> TableSource:
    """Open all three splits under ``source_dir`` as a single table source."""
    return open_splits(spark, *split_dirs(spark, source_dir))


def _load_split_codes(source: TableSource, split: str) -> DataFrame:
    return vocabulary.load_rolled_up_codes(source.table).where(col("split") == split)


def fit_train_vocabulary(source: TableSource) -> DataFrame:
    """Fit the vocabulary on the train split."""
    return vocabulary.fit_vocabulary(_load_split_codes(source, "train"))


def _build_visits(source: TableSource, vocab: DataFrame) -> DataFrame:
    encoded = vocabulary.encode(vocabulary.load_rolled_up_codes(source.table), vocab)
    return visits.group_codes_by_visit(encoded, source.table("admissions"))


def visit_sequences(source: TableSource, vocab: DataFrame) -> DataFrame:
    """Return ``(split, subject_id, label, sequence)`` for each patient with at least one visit code in ``vocab``."""
    return visits.build_labelled_sequences(
        visits.build_visit_histories(_build_visits(source, vocab)),
        source.table("mortality"),
    )


def scan_split_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the three code tables across all splits, tagging rows with split and domain and keeping raw codes."""
    return vocabulary.union_code_tables(split_source(spark, source_dir).table)


def diagnosis_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll diagnosis codes up to their main category, counting rows and distinct codes, admissions and patients."""
    code = col("icd9_code")
    return (
        split_source(spark, source_dir)
        .table("diagnoses_icd")
        .where(code.isNotNull())
        .groupBy(main_code(code).alias("main_code"))
        .agg(
            count("*").alias("diagnosis_rows"),
            count_distinct(code).alias("full_codes"),
            count_distinct("hadm_id").alias("admissions"),
            count_distinct("subject_id").alias("patients"),
        )
    )


def _save_train_vocabulary(source: TableSource, output_dir: str) -> DataFrame:
    return save_table(
        fit_train_vocabulary(source).withColumn("added", lit(False)),
        f"{output_dir}/vocabulary",
    )


def load_or_fit_vocabulary(source: TableSource, output_dir: str) -> DataFrame:
    """Load the vocabulary under ``output_dir``, fitting and saving it first if it does not exist."""
    path = f"{output_dir}/vocabulary"
    if not any(VersionedOutput(source.spark, path).finished()):
        _save_train_vocabulary(source, output_dir)
    return load_table(source.spark, path)


def code_vocabulary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a shared vocabulary with contiguous ids for the train split's diagnosis, drug and lab codes."""
    return _save_train_vocabulary(
        split_source(spark, source_dir), resolve_output_folder(spark, output_dir)
    ).drop("added")


def extend_vocabulary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split: str = "validation",
) -> DataFrame:
    """Append another split's new codes to the saved vocabulary, flagged as ``added``. Existing ids are preserved."""
    source = split_source(spark, source_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    vocab = load_or_fit_vocabulary(source, output_dir)
    new_entries = vocabulary.build_new_entries(vocab, _load_split_codes(source, split))
    return save_table(
        vocab.unionByName(new_entries.withColumn("added", lit(True))),
        f"{output_dir}/vocabulary",
    )


def encoded_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the codes of all splits with the train vocabulary, dropping out-of-vocabulary codes."""
    source = split_source(spark, source_dir)
    return vocabulary.encode(
        vocabulary.load_rolled_up_codes(source.table), fit_train_vocabulary(source)
    )


def visit_code_sets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one row per visit with its distinct code ids, partitioned by split and sorted by patient and time."""
    source = split_source(spark, source_dir)
    # Range-partition so that the window and the output ordering share a single shuffle and sort.
    partitioned = _build_visits(
        source, fit_train_vocabulary(source)
    ).repartitionByRange(*visits.PATIENT_KEYS)
    visit_no = (
        row_number()
        .over(Window.partitionBy(*visits.PATIENT_KEYS).orderBy("admittime"))
        .alias("visit_no")
    )
    sort_keys = [*visits.PATIENT_KEYS, "admittime"]
    sorted_df = partitioned.select(*sort_keys, visit_no, "codes").sortWithinPartitions(
        *sort_keys
    )
    return save_table(
        sorted_df,
        f"{resolve_output_folder(spark, output_dir)}/visit_code_sets",
        partition_by="split",
    )


def build_visit_dataset(
    spark: SparkSession,
    train_dir: str,
    validation_dir: str,
    test_dir: str,
    output_dir: str,
) -> DataFrame:
    """Build labelled visit sequences from three split folders and save them with the train vocabulary."""
    source = open_splits(spark, train_dir, validation_dir, test_dir)
    with new_dataset_version(spark, output_dir, VISITS) as version:
        fit_train_vocabulary(source).write.parquet(f"{version.path}/vocabulary")
        vocab = spark.read.schema(vocabulary.VOCABULARY_DDL).parquet(
            f"{version.path}/vocabulary"
        )
        saved_sequences = write_rows(
            visit_sequences(source, vocab), version, partition_by="split"
        )
    return saved_sequences


def visit_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save labelled visit sequences for the three splits under ``source_dir``."""
    return build_visit_dataset(
        spark, *split_dirs(spark, source_dir), resolve_output_folder(spark, output_dir)
    )


def padded_visit_sequences(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the visit dataset and return its ragged sequences as matrices padded to a common width."""
    return visits.pad_to_max_width(visit_dataset(spark, source_dir, output_dir))
