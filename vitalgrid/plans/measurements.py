"""Jobs that expose each intermediate step between staged chart rows and feature matrices as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    flatten,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    transform,
    try_element_at,
    when,
)

from vitalgrid.functions import series as fills
from vitalgrid.functions.arrays import array_literal
from vitalgrid.functions.times import HOUR_SECONDS, floor_bin
from vitalgrid.operators import binning, cleaning, matrices, scaling, staging
from vitalgrid.operators.planning import with_column_evaluated_once
from vitalgrid.plans.features import (
    HourlyInputs,
    load_clean_rows,
    cohort,
    materialize_measurements,
)
from vitalgrid.presets import HOURS
from vitalgrid.sources.outputs import save_table
from vitalgrid.sources.scratch import materialize, resolve_output_folder
from vitalgrid.sources.tables import SourceFolder


def _load_clean_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_clean_rows(SourceFolder(spark, source_dir))


def _build_scaled_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    measurements = materialize_measurements(_load_clean_measurements(spark, source_dir))
    quantiles = scaling.fit_quantiles(measurements)
    return scaling.scale_by_quantiles(
        binning.aggregate_hourly_cells(measurements), quantiles, "mean_value"
    )


def clean_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the cohort's readings as numbers, drop out-of-range values, and convert Fahrenheit to Celsius."""
    return _load_clean_measurements(spark, source_dir).select(
        "row_id", "hadm_id", "itemid", "concept", "hour_bin", "value"
    )


def concept_quantiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each concept's exact 5th and 95th percentiles and its maximum."""
    quantiles = scaling.fit_quantiles(
        materialize(
            _load_clean_measurements(spark, source_dir).select("concept", "value")
        )
    )
    return save_table(
        quantiles, f"{resolve_output_folder(spark, output_dir)}/concept_quantiles"
    )


def approx_concept_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each concept's 5th and 95th percentiles in one pass, with a relative rank error of 1e-4."""
    return scaling.fit_quantiles(
        _load_clean_measurements(spark, source_dir), exact=False
    ).drop("max_value")


def quantile_scaled_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scale every measurement so that its concept's 5th percentile is 0 and its 95th is 1."""
    measurements = materialize_measurements(
        _load_clean_measurements(spark, source_dir), "row_id"
    )
    return scaling.scale_by_quantiles(measurements, scaling.fit_quantiles(measurements))


def max_scaled_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scale every measurement by its concept's maximum."""
    return scaling.scale_by_maximum(
        materialize_measurements(_load_clean_measurements(spark, source_dir), "row_id")
    )


def hourly_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average the unscaled measurements by admission, concept and hour."""
    return binning.aggregate_hourly_cells(_load_clean_measurements(spark, source_dir))


def hourly_means_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot scaled hourly means to one row per admission and concept, with columns ``h0`` to ``h47``."""
    measurements = materialize_measurements(_load_clean_measurements(spark, source_dir))
    # Keep hour 48 so that a concept observed only in that hour still produces a row.
    cells = binning.compute_binned_means(measurements, binning.CELL_KEYS)
    scaled = scaling.scale_by_quantiles(
        cells, scaling.fit_quantiles(measurements), "mean_value"
    )
    series = with_column_evaluated_once(
        binning.build_concept_series(scaled, "scaled"),
        "hours",
        fills.unfilled(col("points")),
    )
    return series.selectExpr(
        "hadm_id", "concept", *[f"hours[{hour}] AS h{hour}" for hour in range(HOURS)]
    )


def floor_binned_means(
    spark: SparkSession, source_dir: str, bin_hours: int = 12
) -> DataFrame:
    """Average measurements over each full admission, in fixed-width bins aligned to the admission time."""
    source = SourceFolder(spark, source_dir)
    rules = source.table("item_rules")
    enriched = staging.enrich_chart(source.table("chartevents"), rules, cohort(source))
    binned = enriched.where(col("charttime") >= col("admittime")).withColumn(
        "bin_no", floor_bin(staging.seconds_since_admission(), bin_hours * HOUR_SECONDS)
    )
    return binning.compute_binned_means(
        cleaning.clean_readings(binned, rules), ["hadm_id", "concept", "bin_no"]
    )


def filled_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill and then backward-fill each scaled series, recording each value's provenance in ``origin``."""
    series = binning.build_concept_series(
        _build_scaled_cells(spark, source_dir), "scaled"
    )
    filled_points = fills.filled(col("points"), lambda point: point)
    exploded = series.select(
        "hadm_id", "concept", posexplode(filled_points).alias("hour_bin", "point")
    )
    hour = col("hour_bin")
    observed_hour = col("point.hour_bin")
    origin = (
        when(hour == observed_hour, "observed")
        .when(hour > observed_hour, "forward")
        .otherwise("backward")
    )
    return exploded.select(
        "hadm_id", "concept", "hour_bin", "point.value", origin.alias("origin")
    )


def forward_filled_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill unscaled hourly means, with no backward fill to avoid leaking future measurements."""
    series = binning.build_concept_series(hourly_means(spark, source_dir))
    return series.select(
        "hadm_id", "concept", fills.forward_filled(col("points")).alias("series")
    )


def concept_fill_means(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each concept's imputation mean, with the number of admissions missing that concept."""
    inputs = HourlyInputs.of(_load_clean_measurements(spark, source_dir))
    report = matrices.build_imputation_report(
        inputs.series, scaling.fit_quantiles(inputs.measurements)
    )
    return save_table(
        report, f"{resolve_output_folder(spark, output_dir)}/concept_fill_means"
    )


def hourly_cell_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a map of filled cells per admission, keyed by ``<concept>_<hour>``, and look up ``Lactate_47``."""
    suffixes = array_literal((f"_{hour}" for hour in range(HOURS)), "string")
    keys = transform(
        map_keys("series"),
        lambda concept: transform(suffixes, lambda s: concat(concept, s)),
    )
    values = transform(map_values("series"), lambda points: fills.filled(points))
    return (
        binning.build_admission_series(_build_scaled_cells(spark, source_dir), "scaled")
        .select(
            "hadm_id", map_from_arrays(flatten(keys), flatten(values)).alias("cells")
        )
        .withColumn(
            "last_lactate", try_element_at("cells", lit(f"Lactate_{HOURS - 1}"))
        )
    )


def hourly_profile_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each concept's hourly means by mortality label, weighting admissions equally."""
    source = SourceFolder(spark, source_dir)
    return (
        binning.aggregate_hourly_cells(load_clean_rows(source))
        .join(staging.labels(source.table("admissions")), "hadm_id")
        .groupBy("label", "concept", "hour_bin")
        .agg(count("*").alias("admissions"), avg("mean_value").alias("mean_value"))
    )
