"""Parse charted values, validate their ranges, and convert them to one standard unit per concept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from vitalgrid.functions.parsing import to_number
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.planning import with_column_evaluated_once
from vitalgrid.presets import LEGACY_UNCHECKED_CONCEPTS


def with_reading(chart: DataFrame) -> DataFrame:
    """Add ``reading``: ``valuenum`` parsed as a number, or null if it is not numeric."""
    return with_column_evaluated_once(chart, "reading", to_number(col("valuenum")))


def with_rule(
    chart: DataFrame, rules: DataFrame, output_column: str = "rule", how: str = "inner"
) -> DataFrame:
    """Add the valid range and unit conversion of each row's item as one struct column."""
    rule = struct("lo", "hi", "lo_closed", "hi_closed", "unit_offset", "unit_factor")
    return lookup_join(
        chart, rules.select("itemid", rule.alias(output_column)), ["itemid"], how
    )


def in_range(reading: Column, rule: Column) -> Column:
    """Return whether a raw reading is within its rule's bounds. A null bound leaves that side unbounded."""
    meets_lower_bound = (
        rule["lo"].isNull()
        | (reading > rule["lo"])
        | (rule["lo_closed"] & (reading == rule["lo"]))
    )
    meets_upper_bound = (
        rule["hi"].isNull()
        | (reading < rule["hi"])
        | (rule["hi_closed"] & (reading == rule["hi"]))
    )
    return meets_lower_bound & meets_upper_bound


def convert_units(reading: Column, rule: Column) -> Column:
    """Convert a raw reading to its concept's standard unit."""
    return (reading + rule["unit_offset"]) * rule["unit_factor"]


def clean_readings(chart: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter to rows with a numeric, in-range reading, and add the unit-converted reading as ``value``."""
    reading, rule = col("reading"), col("rule")
    numeric_readings = with_reading(chart).where(reading.isNotNull())
    valid_readings = with_rule(numeric_readings, rules).where(in_range(reading, rule))
    return valid_readings.select(
        *chart.columns, convert_units(reading, rule).alias("value")
    )


def to_legacy_rules(rules: DataFrame) -> DataFrame:
    """Return the looser rules used to build older datasets: no unit conversion, and no bounds on nine concepts."""
    is_range_checked = ~col("concept").isin(*LEGACY_UNCHECKED_CONCEPTS)
    return rules.withColumns(
        {
            "lo": when(is_range_checked, col("lo")),
            "hi": when(is_range_checked, col("hi")),
            "unit_offset": lit(0.0),
            "unit_factor": lit(1.0),
        }
    )
