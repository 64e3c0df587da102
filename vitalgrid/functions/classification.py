"""Expressions for binary classification and count ratios. The margin is the class 1 logit minus the class 0 logit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    nullif,
    try_divide,
    when,
)

_DIGIT_BASE = 10**12
_DIGITS = 5


def predicted_class(margin: Column) -> Column:
    """Return the class with the larger logit, or 0 on a tie."""
    return (margin > 0).cast("int")


def probability(margin: Column) -> Column:
    """Return the probability of class 1, computed as the sigmoid of the margin."""
    return 1 / (1 + exp(-margin))


def cross_entropy(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of ``label`` in a numerically stable form that stays finite for large margins."""
    wrong_class_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for fractions between 0 and 1, since floating-point rounding could create or break ties.

    The key holds the first 60 decimal places. Distinct fractions with denominators below 10**26 differ in the first 52.
    """
    remainder = numerator.cast("decimal(26, 0)")
    denominator = nullif(denominator, lit(0)).cast("decimal(26, 0)")
    digits = []
    for _ in range(_DIGITS):
        scaled_remainder = remainder * _DIGIT_BASE
        digits.append(call_function("div", scaled_remainder, denominator))
        remainder = scaled_remainder % denominator
    return array(*digits)
