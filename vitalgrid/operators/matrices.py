"""Build each admission's dense feature matrix (48 hours by concepts) from its observed series.

Series stay sparse and unscaled through every shuffle and join. Scaling, filling, imputation and densification happen in
the final projection, so the dense form exists only where it is written. Models consume run-length encoded matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    lit,
    map_keys,
    posexplode,
    raise_error,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

from vitalgrid.functions import series as fills
from vitalgrid.functions.arrays import (
    has_no_missing_values,
    append_to_rows,
    array_literal,
    transpose,
)
from vitalgrid.operators.ordering import with_running_totals
from vitalgrid.operators.scaling import quantile_scaled
from vitalgrid.presets import HOURS
from vitalgrid.sources.small_tables import collect_bounded, create_small_table

MAX_COLUMNS = 10_000
STAGES = ("averaged", "filled", "imputed")


class MatrixColumn(NamedTuple):
    """Fitted parameters of one concept: its scaling quantiles, and the scaled mean to impute if it was never measured."""

    concept: str
    q05: float
    q95: float
    fill_mean: float


def _compute_concept_statistics(series: DataFrame, quantiles: DataFrame) -> DataFrame:
    per_concept = (
        series.select(posexplode("series").alias("position", "concept", "points"))
        .groupBy("concept")
        .agg(
            avg(fills.filled_mean(col("points"))).alias("raw_mean"),
            count("*").alias("admissions_with"),
            F.sum(size("points")).alias("observed_cells"),
            # Every admission has exactly one series at position 0, so these counts sum to the number of admissions.
            count_if(col("position") == 0).alias("first_series"),
        )
    )
    fill_mean = quantile_scaled(col("raw_mean"), col("q05"), col("q95"))
    return per_concept.join(quantiles, "concept").withColumn("fill_mean", fill_mean)


def fit_columns(series: DataFrame, quantiles: DataFrame) -> list[MatrixColumn]:
    """Fit one column per concept in ``series``, sorted in byte order. Fill means weight all admissions equally."""
    concept_stats = _compute_concept_statistics(series, quantiles).select(
        *MatrixColumn._fields
    )
    columns = sorted(
        MatrixColumn(*row)
        for row in collect_bounded(concept_stats, MAX_COLUMNS, "concepts")
    )
    validate_columns(columns)
    return columns


def validate_columns(columns: Sequence[MatrixColumn]) -> None:
    """Raise ``ValueError`` if any column is missing its quantiles or fill mean."""
    incomplete = [column.concept for column in columns if None in column]
    if incomplete:
        raise ValueError(
            f"The quantiles or the fill mean are null for {', '.join(incomplete)}."
        )


def build_imputation_report(series: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Report each column's position, its fill mean, and the number of admissions imputed with that mean."""
    concept_stats = _compute_concept_statistics(series, quantiles).withColumn(
        "column", lit(1)
    )
    return with_running_totals(
        concept_stats, [], ["concept"], ["column", "first_series"]
    ).select(
        "concept",
        (col("running_column") - 1).cast("int").alias("column_no"),
        "fill_mean",
        "admissions_with",
        (col("total_first_series") - col("admissions_with")).alias(
            "admissions_imputed"
        ),
        "observed_cells",
    )


def _concept_array(columns: Sequence[MatrixColumn]) -> Column:
    return array_literal((column.concept for column in columns), "string")


def has_any_column(columns: Sequence[MatrixColumn]) -> Column:
    """Return whether an admission has a series for at least one of ``columns``."""
    return arrays_overlap(map_keys("series"), _concept_array(columns))


def scaled_cells(cells: DataFrame, columns: Sequence[MatrixColumn]) -> DataFrame:
    """Return scaled ``(hadm_id, hour_bin, column_no, value)`` cells for the concepts in ``columns``."""
    scale_rows = [
        (column.concept, index, column.q05, column.q95)
        for index, column in enumerate(columns)
    ]
    scales = create_small_table(
        cells.sparkSession,
        scale_rows,
        "concept string, column_no int, q05 double, q95 double",
    )
    value = (
        quantile_scaled(col("mean_value"), col("q05"), col("q95"))
        .cast("float")
        .alias("value")
    )
    return cells.join(broadcast(scales), "concept").select(
        "hadm_id", "hour_bin", "column_no", value
    )


def _map_columns(
    columns: Sequence[MatrixColumn], expand_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``expand_fn(points, fitted)`` to each column; ``points`` is null if the concept was never measured."""
    fitted = array_literal(
        (column._asdict() for column in columns),
        "struct<concept: string, q05: double, q95: double, fill_mean: double>",
    )
    points = transform(
        _concept_array(columns), lambda concept: try_element_at("series", concept)
    )
    return zip_with(points, fitted, expand_fn)


def _with_matrix(
    df: DataFrame,
    columns: Sequence[MatrixColumn],
    expand_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``series`` with ``sequence``; ``expand_fn(points, fitted)`` returns the 48 cells of one column."""
    column_major = df.withColumn("by_column", _map_columns(columns, expand_fn))
    matrix = transpose("by_column", HOURS, len(columns))
    typed_matrix = matrix if columns else matrix.cast("array<array<float>>")
    return column_major.withColumn("sequence", typed_matrix).drop("series", "by_column")


def _make_scaler(fitted: Column) -> Callable[[Column], Column]:
    return lambda point: quantile_scaled(
        point["value"], fitted["q05"], fitted["q95"]
    ).cast("float")


def _fill_and_impute(points: Column, fitted: Column) -> Column:
    return coalesce(
        fills.filled(points, _make_scaler(fitted)),
        array_repeat(fitted["fill_mean"].cast("float"), HOURS),
    )


def _fill_and_impute_runs(points: Column, fitted: Column) -> Column:
    imputed = array(fills.make_run(fitted["fill_mean"].cast("float")))
    return coalesce(fills.fill_as_runs(points, _make_scaler(fitted)), imputed)


def _raise_unless_valid(is_valid: Column, matrix: Column) -> Column:
    error_message = format_string(
        "The matrix of admission %d has a missing hour, or a null or NaN cell.",
        "hadm_id",
    )
    return when(is_valid, matrix).otherwise(raise_error(error_message))


def validate_matrix(matrix: Column) -> Column:
    """Return the matrix, or raise an error naming the admission if it has a missing hour or a null or NaN cell."""
    return _raise_unless_valid(
        (size(matrix) == HOURS) & has_no_missing_values(matrix), matrix
    )


def _with_run_length_sequence(
    df: DataFrame, columns: Sequence[MatrixColumn]
) -> DataFrame:
    runs = flatten(_map_columns(columns, _fill_and_impute_runs))
    if "static" in df.columns:
        runs = concat(runs, transform("static", lambda value: fills.make_run(value)))
    matrices = df.withColumn("sequence", runs).drop("series", "static")
    runs = col("sequence")
    return matrices.withColumn(
        "sequence",
        _raise_unless_valid(has_no_missing_values(array(runs["value"])), runs),
    )


def build_matrices(
    df: DataFrame, columns: Sequence[MatrixColumn], as_runs: bool = False
) -> DataFrame:
    """Replace ``series`` with ``sequence``: scaled, forward-filled, backfilled, and imputed for missing concepts.

    If present, the float array ``static`` is appended to every hour. Concepts not in ``columns`` are ignored.
    With ``as_runs``, the cells are run-length encoded as ``(value, hours)`` in column-major order, so that matrix size
    scales with the number of observations. Training and inference accept both formats.
    """
    if as_runs:
        return _with_run_length_sequence(df, columns)
    matrices = _with_matrix(df, columns, _fill_and_impute)
    if "static" in df.columns:
        matrices = matrices.withColumn(
            "sequence", append_to_rows(col("sequence"), col("static"))
        ).drop("static")
    return matrices.withColumn("sequence", validate_matrix(col("sequence")))


def matrices_by_stage(df: DataFrame, columns: Sequence[MatrixColumn]) -> DataFrame:
    """Return three rows per admission, with its ``sequence`` at each ``stage``: averaged, filled and imputed."""

    def expand_for_stage(points: Column, fitted: Column) -> Column:
        stage = col("stage")
        stage_values = when(stage == "averaged", fills.unfilled(points)).otherwise(
            fills.filled(points)
        )
        unimputed = coalesce(stage_values, fills.empty_series()).cast("array<float>")
        return when(stage == "imputed", _fill_and_impute(points, fitted)).otherwise(
            unimputed
        )

    return _with_matrix(
        df.withColumn("stage", explode(array_literal(STAGES, "string"))),
        columns,
        expand_for_stage,
    )
