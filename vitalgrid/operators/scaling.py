"""Per-concept feature scaling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.quantiles import approx_quantiles, exact_quantiles

QUANTILE_PROBABILITIES = {"q05": Fraction(5, 100), "q95": Fraction(95, 100)}


def fit_quantiles(measurements: DataFrame, exact: bool = True) -> DataFrame:
    """Compute ``(concept, readings, q05, q95, max_value)`` over individual measurements."""
    quantile_fn = exact_quantiles if exact else approx_quantiles
    return quantile_fn(measurements, ["concept"], "value", QUANTILE_PROBABILITIES)


def quantile_scaled(value: Column, q05: Column, q95: Column) -> Column:
    """Map ``q05`` to 0 and ``q95`` to 1, without clipping. Values are unchanged if the two quantiles are equal."""
    return when(q05 == q95, value).otherwise((value - q05) / (q95 - q05))


def scale_by_quantiles(
    df: DataFrame, quantiles: DataFrame, value_col: str = "value"
) -> DataFrame:
    """Add ``scaled``. The transform is linear, so scaling a mean gives the mean of the scaled values."""
    joined = lookup_join(df, quantiles.select("concept", "q05", "q95"), ["concept"])
    return joined.select(
        *df.columns,
        quantile_scaled(col(value_col), col("q05"), col("q95")).alias("scaled"),
    )


def scale_by_maximum(measurements: DataFrame) -> DataFrame:
    """Add ``scaled``: the value divided by its concept's signed maximum, or 0.0 if the maximum is 0."""
    maxima = measurements.groupBy("concept").agg(F.max("value").alias("max_value"))
    scaled = when(col("max_value") == 0, 0.0).otherwise(col("value") / col("max_value"))
    return lookup_join(measurements, maxima, ["concept"]).select(
        *measurements.columns, scaled.alias("scaled")
    )
