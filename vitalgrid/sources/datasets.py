"""Named datasets under an output folder. Each version stores the ``rows`` and the fitted state that produced them."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from vitalgrid.sources.outputs import VersionedOutput, Version

# Each row holds a whole matrix. The Parquet reader decodes up to 4,096 rows per batch but never more than one
# row group, so small row groups limit memory use.
SAMPLES_PER_ROW_GROUP = 512


def _output(spark: SparkSession, output_dir: str, name: str) -> VersionedOutput:
    return VersionedOutput(spark, f"{output_dir}/datasets/{name}")


def new_dataset_version(
    spark: SparkSession, output_dir: str, name: str
) -> AbstractContextManager[Version]:
    """Return a context manager that yields a new dataset version and makes it current on success."""
    return _output(spark, output_dir, name).new_version()


def write_rows(
    rows: DataFrame, version: Version, partition_by: str | None = None
) -> DataFrame:
    """Write one row per sample (ID, label and sequence) and return a DataFrame backed by the written files."""
    path = f"{version.path}/rows"
    rows.write.option("parquet.block.row.count.limit", SAMPLES_PER_ROW_GROUP).parquet(
        path, partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def get_dataset_folder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the folder containing the dataset's current rows and fitted state."""
    return _output(spark, output_dir, name).current().path


def load_dataset(
    spark: SparkSession,
    output_dir: str,
    name: str,
    split: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load a dataset, or one of its splits, without scanning any others. Pass ``schema`` if it may be empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(f"{get_dataset_folder(spark, output_dir, name)}/rows")
    return df if split is None else df.where(col("split") == split)
