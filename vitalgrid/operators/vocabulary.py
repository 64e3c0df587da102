"""A shared vocabulary of contiguous ids for diagnosis, drug and lab codes."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from vitalgrid.functions.codes import main_code
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.ordering import with_row_numbers

# Source table and code column for each domain, in id assignment order.
DOMAINS = {
    "diagnosis": ("diagnoses_icd", "icd9_code"),
    "drug": ("medications", "drg_code"),
    "lab": ("lab", "itemid"),
}
VOCABULARY_DDL = "domain string, code string, code_id int"


def union_code_tables(load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Load and union the three code tables as ``(split, domain, row_id, subject_id, hadm_id, code)``."""
    domain_dfs = [
        load_table(table_name).select(
            col("folder").alias("split"),
            lit(domain).alias("domain"),
            "row_id",
            "subject_id",
            "hadm_id",
            col(code_col).alias("code"),
        )
        for domain, (table_name, code_col) in DOMAINS.items()
    ]
    return functools.reduce(DataFrame.union, domain_dfs)


def load_rolled_up_codes(load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the code tables and roll each diagnosis code up to its main category."""
    code = col("code")
    return union_code_tables(load_table).withColumn(
        "code", when(col("domain") == "diagnosis", main_code(code)).otherwise(code)
    )


def _distinct_codes(codes: DataFrame) -> DataFrame:
    return codes.where(col("code").isNotNull()).select("domain", "code").distinct()


def _assign_code_ids(entries: DataFrame, first_id: int) -> DataFrame:
    ranked = entries.withColumn(
        "domain_no", array_position(lit(list(DOMAINS)), col("domain"))
    )
    numbered = with_row_numbers(
        ranked, "code_id", ["domain_no", "code"], start=first_id
    )
    return numbered.select("domain", "code", col("code_id").cast("int"))


def fit_vocabulary(codes: DataFrame) -> DataFrame:
    """Assign zero-based ids to the distinct codes, ordered by domain and then by code in byte order."""
    return _assign_code_ids(_distinct_codes(codes), 0)


def build_new_entries(vocabulary: DataFrame, codes: DataFrame) -> DataFrame:
    """Return entries for the codes missing from ``vocabulary``, with ids starting after its current maximum."""
    next_id = vocabulary.agg(coalesce(F.max("code_id") + 1, lit(0))).first()[0]
    return _assign_code_ids(
        _distinct_codes(codes).join(vocabulary, ["domain", "code"], "left_anti"),
        next_id,
    )


def encode(codes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``code`` with ``code_id``, dropping rows with a null or out-of-vocabulary code."""
    encoded = lookup_join(
        codes, vocabulary.select("domain", "code", "code_id"), ["domain", "code"]
    )
    return encoded.select(*codes.drop("code").columns, "code_id")
