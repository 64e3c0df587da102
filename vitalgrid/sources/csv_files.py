"""Read and write CSV files with headers, mapping columns to a declared schema by name.

An unquoted empty field is null and ``""`` is the empty string, so string values round-trip without loss.
"""

from __future__ import annotations

import csv
import functools
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, trim

from vitalgrid.sources import files
from vitalgrid.sources.csv_records import CsvFile, index_files, read_records
from vitalgrid.sources.schemas import TableSchema
from vitalgrid.sources.small_tables import create_small_table

# Spark's CSV reader cannot split a multiline file across tasks, so cap the number of rows per output file.
ROWS_PER_FILE = 500_000

# Spark parses nullValue (the empty string by default) as null even when quoted. Using two Unicode
# noncharacters, which are reserved for internal use, means only unquoted empty fields become null.
_READ_OPTIONS = {"escape": '"', "nullValue": "\ufdd0\ufdd1"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write ``df`` to a new folder of CSV files with headers, optionally gzip-compressed."""
    string_df = df.selectExpr(*[f"string(`{name}`) AS `{name}`" for name in df.columns])
    string_df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **(_GZIP_OPTIONS if gzip else {})
    ).csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: TableSchema
) -> DataFrame:
    """Read CSV files or folders, using each file's header to map its columns to ``schema``.

    Header case, column order and extra columns are ignored. Values that fail to cast become null, and blank
    lines and repeated headers are skipped. Large files are split across tasks, even if they have multiline fields.
    """
    file_groups = defaultdict(list)
    for file in index_files(spark, [paths] if isinstance(paths, str) else paths):
        file_groups[file.header, file.has_open_lines].append(file)
    dfs = [
        _read_same_header_files(spark, csv_files, schema)
        for csv_files in file_groups.values()
    ] or [create_small_table(spark, [], schema.ddl)]
    common_columns = [
        name for name in schema.types if all(name in df.columns for df in dfs)
    ]
    return functools.reduce(DataFrame.union, [df.select(common_columns) for df in dfs])


def read_written_csv(
    spark: SparkSession, folder: str, schema: TableSchema
) -> DataFrame:
    """Read ``write_csv`` output matching ``schema``. The files are small and well-formed, so one pass is enough."""
    column_names = list(schema.types)
    raw_df = spark.read.csv(
        files.literal(folder),
        _positional_ddl(column_names),
        header=True,
        multiLine=True,
        **_READ_OPTIONS,
    )
    return _bind_to_schema(raw_df, column_names, schema)


def _positional_ddl(column_names: Sequence[str]) -> str:
    return ", ".join(f"field_{index} string" for index in range(len(column_names)))


def _bind_to_schema(
    raw_df: DataFrame, column_names: list[str], schema: TableSchema
) -> DataFrame:
    def build_cast_expr(name: str, data_type: str) -> str:
        source_expr = (
            f"field_{column_names.index(name)}" if name in column_names else "NULL"
        )
        return f"try_cast({source_expr} AS {data_type}) AS {name}"

    return raw_df.selectExpr(
        *[build_cast_expr(name, data_type) for name, data_type in schema.types.items()]
    )


def _read_same_header_files(
    spark: SparkSession, csv_files: list[CsvFile], schema: TableSchema
) -> DataFrame:
    path = unquote(csv_files[0].uri)
    header = csv_files[0].header
    if "\r" in header:
        raise ValueError(f"The lines of {path} must end in a line feed.")
    column_names = [name.strip().lower() for name in next(csv.reader([header]), [])]
    read_schema = schema.within(column_names, path)
    record = col("record")
    records_df = read_records(spark, csv_files).where(
        (trim(record) != "") & (record != header)
    )
    raw_df = records_df.select(
        inline(array(from_csv(record, _positional_ddl(column_names), _READ_OPTIONS)))
    )
    return _bind_to_schema(raw_df, column_names, read_schema)
