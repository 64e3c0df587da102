"""Bucket ages into groups, and encode all demographic categories with one shared dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    when,
)

from vitalgrid.functions.times import age_in_years
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.ordering import with_row_numbers
from vitalgrid.operators.quantiles import approx_quantiles, exact_quantiles

# Age quintile labels from youngest to oldest, and the placeholder for a missing marital status.
AGE_GROUPS = ("very-young", "young", "normal", "old", "very-old")
UNKNOWN_MARITAL = "UNKNOWN_MARITAL"

ATTRIBUTES = ("age_group", "ethnicity", "marital_status", "insurance")
UNSEEN_CODE = -1


def compute_admission_ages(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return age at admission, ethnicity, marital status and insurance for every admission of a known patient."""
    return lookup_join(
        admissions, patients.select("subject_id", "dob"), ["subject_id"]
    ).select(
        "hadm_id",
        age_in_years(col("dob"), col("admittime")).alias("age"),
        "ethnicity",
        coalesce("marital_status", lit(UNKNOWN_MARITAL)).alias("marital_status"),
        "insurance",
    )


def fit_age_cuts(ages: DataFrame, exact: bool = True) -> list[int]:
    """Return the distinct age quintile cut points in ascending order, or an empty list if no age is known."""
    probabilities = {
        f"cut_{index}": Fraction(index, len(AGE_GROUPS))
        for index in range(1, len(AGE_GROUPS))
    }
    quantile_fn = exact_quantiles if exact else approx_quantiles
    cut_points = (
        quantile_fn(ages, [], "age", probabilities).select(*probabilities).first()
    )
    return sorted(set(cut_points) - {None})


def with_age_group(ages: DataFrame, cut_points: Sequence[int]) -> DataFrame:
    """Add ``age_group``. An age equal to a cut point falls in the upper group, and a null age gets a null group."""
    age = col("age")
    bucket_index = sum(
        ((age >= cut_point).cast("int") for cut_point in cut_points),
        when(age.isNotNull(), 0),
    )
    return ages.withColumn("age_group", get(lit(list(AGE_GROUPS)), bucket_index))


def unpivot_categories(demographics: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one ``(attribute, category)`` row per admission and demographic column."""
    return demographics.unpivot(list(keep), list(ATTRIBUTES), "attribute", "category")


def fit_dictionary(demographics: DataFrame) -> DataFrame:
    """Return ``(code, category, used_in)`` for the distinct values of all four ``ATTRIBUTES``.

    Codes are assigned in byte order, nulls first.
    """
    categories = (
        unpivot_categories(demographics)
        .groupBy("category")
        .agg(sort_array(collect_set("attribute")).alias("used_in"))
    )
    return with_row_numbers(categories, "code", ["category"]).select(
        col("code").cast("int"), "category", "used_in"
    )


def with_code(
    df: DataFrame, dictionary: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    """Add the dictionary code of ``input_column``, using ``UNSEEN_CODE`` for values not in the dictionary."""
    # Wrap the join key in an array to make the join null-safe: nulls inside arrays compare equal.
    codes = dictionary.select(
        array("category").alias("_category"), col("code").alias(output_column)
    )
    joined = lookup_join(
        df.withColumn("_category", array(input_column)), codes, ["_category"], "left"
    )
    return joined.select(
        *df.columns, coalesce(output_column, lit(UNSEEN_CODE)).alias(output_column)
    )


def encode_demographics(demographics: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(hadm_id, features)``, where ``features`` holds the dictionary codes of the four ``ATTRIBUTES``."""
    for attribute in ATTRIBUTES:
        demographics = with_code(
            demographics, dictionary, attribute, f"{attribute}_code"
        )
    features = array(*[f"{attribute}_code" for attribute in ATTRIBUTES]).cast(
        "array<double>"
    )
    return demographics.select("hadm_id", features.alias("features"))
