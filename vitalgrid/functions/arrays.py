"""Shape and padding helpers for matrices stored as arrays of rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_repeat,
    concat,
    expr,
    flatten,
    from_json,
    lit,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_literal(elements: Iterable, element_type: str) -> Column:
    """Build a possibly empty array literal from one JSON string, since ``lit`` makes a JVM call per element."""
    return from_json(lit(json.dumps(list(elements))), f"array<{element_type}>")


def transpose(col_name: str, num_rows: int, width: int) -> Column:
    """Transpose ``col_name`` from an array of ``width`` columns, each of length ``num_rows``, to an array of rows."""
    # Unrolling the row expression is several times faster than a nested lambda evaluated once per cell.
    row_sql = ", ".join(f"bound[{index}][step]" for index in range(width))
    return expr(
        f"transform(array({col_name}), bound -> transform(sequence(0, {num_rows - 1}), step -> array({row_sql})))[0]"
    )


def row_widths(matrix: Column) -> Column:
    """Return the length of each row."""
    return transform(matrix, lambda row: size(row))


def max_width(matrix: Column) -> Column:
    """Return the length of the longest row."""
    return array_max(row_widths(matrix))


def null_cells(matrix: Column) -> Column:
    """Count the null cells in a matrix."""
    return size(F.filter(flatten(matrix), lambda cell: cell.isNull()))


def has_no_missing_values(matrix: Column) -> Column:
    """Return whether a float matrix has no nulls or NaNs, using a single code-generated loop."""
    # array_contains returns null rather than false if there is no match and the array contains a null.
    return array_contains(flatten(matrix), lit(float("nan")).cast("float")).eqNullSafe(
        False
    )


def append_to_rows(matrix: Column, values: Column) -> Column:
    """Append ``values`` to every row."""
    return let(values, lambda bound: transform(matrix, lambda row: concat(row, bound)))


def pad_rows(matrix: Column, width: Column) -> Column:
    """Right-pad each row with zeros to ``width``. Longer rows are not truncated."""
    return transform(
        matrix, lambda row: concat(row, array_repeat(lit(0), width - size(row)))
    )


def pad_matrix(matrix: Column, num_rows: Column, width: Column) -> Column:
    """Right-pad each row with zeros to ``width``, then append rows of zeros to reach ``num_rows``."""
    return concat(
        pad_rows(matrix, width),
        array_repeat(array_repeat(lit(0), width), num_rows - size(matrix)),
    )
