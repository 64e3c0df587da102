"""Helpers for building small source folders and for comparing results with DuckDB."""

from __future__ import annotations

import itertools
import os
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalgrid.sources import files
from vitalgrid.sources.schemas import TABLES


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_after_versions(count: int):
    """Raise ``InterruptedError`` right after ``count`` versions have been committed, counted across all outputs."""
    original_touch = files.touch
    commit_counter = itertools.count(1)

    def commit_then_crash(session, path):
        original_touch(session, path)
        if next(commit_counter) == count:
            raise InterruptedError("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "touch", commit_then_crash)
        yield


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_table(
    folder: Path, table_name: str, rows: list[dict] | pa.Table, days_old: int = 0
) -> None:
    """Append one Parquet file to a source table. Columns missing from a row are written as null."""
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name].ddl))
        )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (time.time() - days_old * 86400,) * 2)


def copy_tables(
    source_dir: Path, target_dir: Path, without: tuple[str, ...] = ()
) -> Path:
    """Copy all source tables except those in ``without``, which the test supplies itself."""
    for table_name in TABLES.keys() - without:
        write_table(
            target_dir, table_name, pq.read_table(source_dir / f"{table_name}.parquet")
        )
    return target_dir


def write_files(folder: Path, file_contents: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in file_contents.items():
        (folder / name).write_text(text.lstrip("\n"), encoding="utf-8", newline="")
    return str(folder)


def pairwise_auc(labels, scores) -> float:
    """Compute the exact AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = scores[labels == 1][:, None]
    negative_scores = scores[labels == 0]
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + 0.5 * (positive_scores == negative_scores)
        )
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string. Thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_map(actual.type):
        entries_type = pa.list_(
            pa.struct({"key": actual.type.key_type, "value": actual.type.item_type})
        )
        actual, expected = (
            pa.array(map(sorted, array.to_pylist()), entries_type)
            for array in (actual, expected)
        )
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_struct(actual.type):
        assert [field.name for field in actual.type] == [
            field.name for field in expected.type
        ]
        for field in actual.type:
            _assert_same_values(
                f"{name}.{field.name}",
                actual.field(field.name),
                expected.field(field.name),
            )
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} is not {expected.type}"
        if pa.types.is_floating(actual.type):
            tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
            values = [
                array.to_numpy(zero_copy_only=False) for array in (actual, expected)
            ]
            np.testing.assert_allclose(*values, rtol=tolerance, atol=1e-9, err_msg=name)
        else:
            assert actual.equals(expected), f"{name}: values differ"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_matches_sql(df: DataFrame, sql: str, folder: Path) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, folder))
