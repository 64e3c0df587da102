"""Column expressions for diagnosis codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring, when


def main_code(icd9_code: Column) -> Column:
    """Extract the ICD-9 category: the first four characters for external causes (``E`` codes), otherwise the first three."""
    return substring(icd9_code, 1, when(icd9_code.startswith("E"), 4).otherwise(3))
