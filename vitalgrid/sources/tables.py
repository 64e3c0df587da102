"""Locate and read source tables stored in a folder as Parquet tables or CSV exports."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from vitalgrid import presets
from vitalgrid.sources import files
from vitalgrid.sources.csv_files import read_csv
from vitalgrid.sources.schemas import TABLES
from vitalgrid.sources.small_tables import create_small_table

SUFFIXES = (".parquet", ".csv", ".csv.gz", ".csv.bz2")
LISTING_DDL = "path string, length bigint, modified timestamp"
# By default, a file stream ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"


class TableSource(Protocol):
    """Interface for reading source tables by name."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame: ...


class SourceFolder:
    """A folder of tables, each a file or directory named ``<name>.parquet`` or ``<name>.csv`` (case-insensitive).

    Each instance opens a table once and reuses the DataFrame, so it does not pick up files added later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._entries = {
            entry.lower(): entry for entry in files.list_names(spark, self.folder)
        }
        self._opened: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        return any(name + suffix in self._entries for suffix in SUFFIXES)

    def path(self, name: str) -> str:
        for suffix in SUFFIXES:
            if name + suffix in self._entries:
                return f"{self.folder}/{self._entries[name + suffix]}"
        raise FileNotFoundError(f"{self.folder} holds no {name}.parquet or {name}.csv.")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. A missing ``item_rules`` table falls back to the built-in rules."""
        if name == "item_rules" and not self.has(name):
            return create_small_table(
                self.spark, presets.item_rule_rows(), TABLES[name].ddl
            )
        if name not in self._opened:
            self._opened[name] = self.rows_in(name, [self.path(name)])
        return self._opened[name]

    def rows_in(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a table's rows from the given paths."""
        schema = TABLES[name]
        if not self._is_parquet(name):
            return read_csv(self.spark, paths, schema)
        df = self.spark.read.schema(schema.ddl).parquet(*map(files.literal, paths))
        uris = df._jdf.inputFiles()
        # Spark reads missing columns as null, so validate the schemas of the first and last files.
        for path in {unquote(uris[index]) for index in (0, -1) if len(uris)}:
            file_columns = [
                column.lower()
                for column in files.read_parquet_column_names(self.spark, path)
            ]
            if (
                missing_columns := schema.types.keys()
                - schema.within(file_columns, path).types
            ):
                df = df.drop(*missing_columns)
        return df

    def _is_parquet(self, name: str) -> bool:
        return self.path(name).lower().endswith(".parquet")

    def stream(self, name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream, picking up new files regardless of their modification time."""
        path = self.path(name)
        if not self._is_parquet(name):
            raise ValueError(f"Only Parquet tables can be streamed, not {path}.")
        reader = self.spark.readStream.schema(self.table(name).schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # A file stream accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{files.literal(path[:-1])}[{path[-1]}]")

    def listing(self, *names: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modified`` time of the tables' files without reading their contents."""
        patterns = [files.literal(self.path(name)) for name in names]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(patterns)
        )
        return files_df.select(
            "path", "length", col("modificationTime").alias("modified")
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the tables' file ``listing``, skipping tables that do not exist."""
        return (
            self.listing(*filter(self.has, names))
            .agg(F.hex(bit_xor(xxhash64("*"))))
            .first()[0]
            or "empty"
        )


class SplitFolders:
    """Unions each table across per-split source folders, with the split name in the ``folder`` column."""

    def __init__(self, spark: SparkSession, folders: Mapping[str, str]):
        self.spark = spark
        self._sources = {
            split: SourceFolder(spark, folder) for split, folder in folders.items()
        }

    def table(self, name: str) -> DataFrame:
        split_dfs = [
            source.table(name).withColumn("folder", lit(split))
            for split, source in self._sources.items()
        ]
        return functools.reduce(DataFrame.unionByName, split_dfs)


def open_splits(
    spark: SparkSession, train_dir: str, validation_dir: str, test_dir: str
) -> TableSource:
    """Open three split folders as one source. All three may be the same if its rows have a ``folder`` column."""
    folders = [
        str(folder).rstrip("/") for folder in (train_dir, validation_dir, test_dir)
    ]
    if len(set(folders)) == 1:
        return SourceFolder(spark, folders[0])
    if len(set(folders)) < len(folders):
        raise ValueError(
            "Two splits share a folder, so their samples would be the same."
        )
    return SplitFolders(spark, dict(zip(presets.SPLITS, folders)))


def split_dirs(spark: SparkSession, source_dir: str) -> list[str]:
    """Return the train, validation and test subfolders, or ``source_dir`` for every split if any is missing."""
    if set(presets.SPLITS) <= set(files.list_names(spark, str(source_dir))):
        return [f"{source_dir}/{split}" for split in presets.SPLITS]
    return [source_dir] * len(presets.SPLITS)
