"""Average measurements into cells, and collect cells into time series.

Averaging runs first and uses map-side partial aggregation, so however many rows an admission has, at most
48 per concept reach the ``collect_list`` steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    map_from_entries,
    max_by,
    sort_array,
    struct,
)

from vitalgrid.presets import HOURS

CELL_KEYS = ("hadm_id", "concept", "hour_bin")
CELL_DDL = (
    "hadm_id bigint, concept string, hour_bin int, mean_value double, readings bigint"
)


def compute_binned_means(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``mean_value`` and the ``readings`` count, grouped by ``keys``."""
    return measurements.groupBy(*keys).agg(
        avg("value").alias("mean_value"), count("*").alias("readings")
    )


def aggregate_hourly_cells(measurements: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate measurements into one cell per admission, concept and observed hour from 0 to 47."""
    return compute_binned_means(
        measurements.where(col("hour_bin") < HOURS), [*CELL_KEYS, *extra_keys]
    )


def pool_cells(cells: DataFrame, *extra: Column) -> DataFrame:
    """Merge each cell's partial means into a mean weighted by reading count; ``extra`` adds aggregations."""
    weighted_mean = F.sum(col("mean_value") * col("readings")) / F.sum("readings")
    return cells.groupBy(*CELL_KEYS).agg(
        weighted_mean.alias("mean_value"), F.sum("readings").alias("readings"), *extra
    )


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the cell with the latest hour for each admission and concept."""
    return cells.groupBy("hadm_id", "concept").agg(
        F.max("hour_bin").alias("hour_bin"),
        max_by("mean_value", "hour_bin").alias("mean_value"),
        max_by("readings", "hour_bin").alias("readings"),
    )


def build_concept_series(
    cells: DataFrame, value_column: str = "mean_value"
) -> DataFrame:
    """Return ``(hadm_id, concept, points, readings)``, with observed ``(hour_bin, value)`` points sorted by hour."""
    points = sort_array(
        collect_list(struct("hour_bin", col(value_column).alias("value")))
    )
    # Partial aggregation does not shrink lists, so shuffle first, by admission so later groupings reuse the shuffle.
    by_concept = cells.repartition("hadm_id").groupBy("hadm_id", "concept")
    return by_concept.agg(points.alias("points"), F.sum("readings").alias("readings"))


def build_admission_series(
    cells: DataFrame, value_column: str = "mean_value"
) -> DataFrame:
    """Return ``(hadm_id, series, readings)``, where ``series`` maps each measured concept to its points."""
    series = map_from_entries(collect_list(struct("concept", "points"))).alias("series")
    return (
        build_concept_series(cells, value_column)
        .groupBy("hadm_id")
        .agg(series, F.sum("readings").alias("readings"))
    )
