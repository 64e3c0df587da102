"""Sparse hourly time series, stored as a non-empty array of ``(hour_bin, value)`` points sorted by hour.

Gaps are filled by repeating each point over the hours it covers, which avoids a dense row grid, a window and a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from vitalgrid.presets import HOURS


def _next_point_hour(points: Column, index: Column) -> Column:
    """Return the hour of the next point, or ``HOURS`` if there is none."""
    return coalesce(get(points, index + 1)["hour_bin"], lit(HOURS))


def _hours_covered(points: Column, point: Column, index: Column) -> Column:
    """Count the hours from a point to the next one. The first point also covers all preceding hours."""
    return _next_point_hour(points, index) - when(index == 0, 0).otherwise(
        point["hour_bin"]
    )


def _null_array(length: Column) -> Column:
    return array_repeat(lit(None).cast("double"), length)


def empty_series() -> Column:
    """Return an all-null hourly series."""
    return _null_array(lit(HOURS))


def unfilled(points: Column) -> Column:
    """Expand the points to a dense hourly array, with null for hours that have no observation."""

    def pad_with_nulls(point: Column, index: Column) -> Column:
        return concat(
            array(point["value"]),
            _null_array(_next_point_hour(points, index) - point["hour_bin"] - 1),
        )

    return concat(
        _null_array(points[0]["hour_bin"]), flatten(transform(points, pad_with_nulls))
    )


def forward_filled(points: Column) -> Column:
    """Expand the points to a forward-filled hourly array. Hours before the first observation are null."""

    def repeat_value(point: Column, index: Column) -> Column:
        return array_repeat(
            point["value"], _next_point_hour(points, index) - point["hour_bin"]
        )

    return concat(
        _null_array(points[0]["hour_bin"]), flatten(transform(points, repeat_value))
    )


def filled(
    points: Column, entry: Callable[[Column], Column] = lambda point: point["value"]
) -> Column:
    """Forward-fill, then backfill, the points into an hourly array. ``entry`` maps a point to its array element."""
    return flatten(
        transform(
            points,
            lambda point, index: array_repeat(
                entry(point), _hours_covered(points, point, index)
            ),
        )
    )


def make_run(value: Column, hours: Column | int = HOURS) -> Column:
    """Build a run-length struct representing ``value`` repeated for ``hours`` consecutive hours."""
    return struct(value.alias("value"), lit(hours).alias("hours"))


def fill_as_runs(points: Column, entry: Callable[[Column], Column]) -> Column:
    """Return the run-length encoding of ``filled(points, entry)``, with one run per point."""
    return transform(
        points,
        lambda point, index: make_run(
            entry(point), _hours_covered(points, point, index)
        ),
    )


def filled_mean(points: Column) -> Column:
    """Compute the mean of ``filled(points)`` without building the dense array."""
    weighted_values = transform(
        points,
        lambda point, index: point["value"] * _hours_covered(points, point, index),
    )
    return aggregate(weighted_values, lit(0.0), lambda acc, x: acc + x) / HOURS
