"""Elapsed time relative to an anchor. Timestamps are timezone-naive, and results ignore the session time zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, signum, unix_timestamp

HOUR_SECONDS = 3600
YEAR_SECONDS = Decimal("365.242") * 86400


def seconds_since(anchor: Column, timestamp: Column) -> Column:
    """Return the seconds from ``anchor`` to ``timestamp``, truncating both to whole seconds first."""
    return unix_timestamp(timestamp) - unix_timestamp(anchor)


def exact_seconds_since(anchor: Column, timestamp: Column) -> Column:
    """Return the seconds from ``anchor`` to ``timestamp`` with microsecond precision."""
    return (timestamp - anchor).cast("decimal(20, 6)")


def nearest_bin(seconds: Column, bin_seconds: int = HOUR_SECONDS) -> Column:
    """Return the nearest bin index, rounding half away from zero. Bin 0 is centred on the anchor."""
    return ((seconds + signum(seconds) * (bin_seconds / 2)) / bin_seconds).try_cast(
        "int"
    )


def floor_bin(seconds: Column, bin_seconds: int) -> Column:
    """Return the bin index, rounding down. Bin 0 starts at the anchor."""
    return floor(seconds / bin_seconds).try_cast("int")


def age_in_years(birth_time: Column, as_of: Column) -> Column:
    """Return the age rounded to the nearest year, with no upper cap."""
    return F.round(exact_seconds_since(birth_time, as_of) / lit(YEAR_SECONDS)).cast(
        "int"
    )
