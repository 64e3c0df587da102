"""Jobs that select the ICU cohort and stage its chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalgrid.operators import staging
from vitalgrid.operators.ordering import limit_by_key
from vitalgrid.plans.features import load_staged_rows
from vitalgrid.sources.csv_files import read_written_csv, write_csv
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.schemas import STAGED_CHART, TABLES, TableSchema
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import SourceFolder

SAMPLE_ROWS = 500_000
COMPACT_COLUMNS = (
    "row_id",
    "hadm_id",
    "itemid",
    "charttime",
    "valuenum",
    "concept",
    "hour_bin",
)
_STAGING_INPUTS = ("chartevents", "item_rules", "admissions", "icustays")


def _save_csv(
    rows: DataFrame, path: str, schema: TableSchema, label: str = "", gzip: bool = False
) -> DataFrame:
    with VersionedOutput(rows.sparkSession, path).new_version(label) as version:
        write_csv(rows.select(*schema.types), version.path, gzip)
    return read_written_csv(rows.sparkSession, version.path, schema)


def icu_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the admissions with an ICU stay of at least one day, including admission time and label."""
    source = SourceFolder(spark, source_dir)
    admissions = source.table("admissions").select(
        "hadm_id", "subject_id", "admittime", col("hospital_expire_flag").alias("label")
    )
    return admissions.join(
        staging.qualifying_stays(source.table("icustays")), "hadm_id"
    )


def stage_chart_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    gzip: bool = True,
) -> DataFrame:
    """Stage the cohort's concept-mapped chart rows from the first 48 hours as CSV, and read them back.

    With ``resume``, completed output is reused if the input fingerprint is unchanged or the raw chart table no
    longer exists. Each file is read by a single task regardless of compression, so ``gzip`` does not reduce
    parallelism.
    """
    source = SourceFolder(spark, source_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/staged_chart"
    fingerprint = source.fingerprint(*_STAGING_INPUTS)
    previous_version = (
        next(VersionedOutput(spark, path).finished(), None) if resume else None
    )
    if previous_version and (
        previous_version.label == fingerprint or not source.has("chartevents")
    ):
        return read_written_csv(spark, previous_version.path, STAGED_CHART)
    return _save_csv(
        load_staged_rows(source), path, STAGED_CHART, label=fingerprint, gzip=gzip
    )


def stage_head_sample(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Write the first chart rows by ``row_id`` to CSV as a development sample, and stage only that sample."""
    source = SourceFolder(spark, source_dir)
    head = limit_by_key(source.table("chartevents"), "row_id", rows)
    sample = _save_csv(
        head,
        f"{resolve_output_folder(spark, output_dir)}/chart_sample",
        TABLES["chartevents"],
    )
    return load_staged_rows(source, sample).select(*COMPACT_COLUMNS)
