"""Transfer small tables of bounded size, such as settings and fitted state, between Python and Spark."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalgrid.sources import files

_parse_ddl = functools.lru_cache(maxsize=256)(StructType.fromDDL)


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from Python rows. Using Arrow provides size statistics and avoids starting a Python worker."""
    schema = _parse_ddl(ddl)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, folder: str
) -> None:
    """Write Python rows to a new Parquet table. This triggers no Spark job, so it is cheap to call every epoch."""
    buffer = pa.BufferOutputStream()
    pq.write_table(_to_arrow_table(rows, _parse_ddl(ddl)), buffer)
    files.write_bytes(spark, f"{folder}/part-0.parquet", buffer.getvalue().to_pybytes())


def read_small_table(spark: SparkSession, folder: str) -> list[Row]:
    """Read the rows of a Parquet table written by ``write_small_table``."""
    file_names = [
        name for name in files.list_names(spark, folder) if name.endswith(".parquet")
    ]
    if not file_names:
        raise FileNotFoundError(f"{folder} holds no table.")
    tables = (
        pq.ParquetFile(
            pa.BufferReader(files.read_bytes(spark, f"{folder}/{name}"))
        ).read()
        for name in file_names
    )
    return [Row(**record) for table in tables for record in table.to_pylist()]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows
