"""Source table schemas. Codes are typed as strings to preserve leading zeros, case and whitespace."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class TableSchema:
    """Column names and types, and the columns that a source may omit.

    ``optional`` columns are pass-through columns and are read as null when missing. ``on_demand`` columns affect
    results, so a missing one is omitted from the table and only jobs that use it fail, with an error naming it.
    """

    types: dict[str, str]
    optional: tuple[str, ...] = ()
    on_demand: tuple[str, ...] = ()

    def within(self, source_columns: Collection[str], path: str) -> TableSchema:
        """Return the read schema for the lowercase ``source_columns``, raising if required columns are missing."""
        missing = [
            name for name in self.types if name not in (*source_columns, *self.optional)
        ]
        if missing_required := [name for name in missing if name not in self.on_demand]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}.")
        return TableSchema(
            {
                name: data_type
                for name, data_type in self.types.items()
                if name not in missing
            }
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


TABLES = {
    "chartevents": TableSchema(
        {
            "row_id": "bigint",
            "subject_id": "bigint",
            "hadm_id": "bigint",
            "icustay_id": "bigint",
            "itemid": "string",
            "charttime": TIMESTAMP_TYPE,
            "storetime": TIMESTAMP_TYPE,
            "valuenum": "string",
            "valueuom": "string",
            "value_text": "string",
        },
        optional=("subject_id", "icustay_id", "storetime", "valueuom", "value_text"),
    ),
    "chart_lines": TableSchema(
        {
            "line_id": "bigint",
            "file_name": "string",
            "delivered_at": TIMESTAMP_TYPE,
            "line_no": "bigint",
            "line_text": "string",
        }
    ),
    # The label is the only outcome column declared, which prevents target leakage from other outcome columns.
    "admissions": TableSchema(
        {
            "hadm_id": "bigint",
            "subject_id": "bigint",
            "admittime": TIMESTAMP_TYPE,
            "insurance": "string",
            "marital_status": "string",
            "ethnicity": "string",
            "hospital_expire_flag": "int",
            "folder": "string",
        },
        on_demand=(
            "insurance",
            "marital_status",
            "ethnicity",
            "hospital_expire_flag",
            "folder",
        ),
    ),
    "patients": TableSchema({"subject_id": "bigint", "dob": TIMESTAMP_TYPE}),
    "icustays": TableSchema(
        {"subject_id": "bigint", "hadm_id": "bigint", "los": "double"},
        on_demand=("subject_id",),
    ),
    "diagnoses_icd": TableSchema(
        {
            "row_id": "bigint",
            "subject_id": "bigint",
            "hadm_id": "bigint",
            "icd9_code": "string",
            "folder": "string",
        },
        optional=("row_id",),
        on_demand=("folder",),
    ),
    "medications": TableSchema(
        {
            "row_id": "bigint",
            "subject_id": "bigint",
            "hadm_id": "bigint",
            "drg_code": "string",
            "folder": "string",
        },
        optional=("row_id",),
        on_demand=("folder",),
    ),
    "lab": TableSchema(
        {
            "row_id": "bigint",
            "subject_id": "bigint",
            "hadm_id": "bigint",
            "itemid": "string",
            "folder": "string",
        },
        optional=("row_id",),
        on_demand=("folder",),
    ),
    "mortality": TableSchema(
        {"subject_id": "bigint", "mortality": "int", "folder": "string"},
        on_demand=("folder",),
    ),
    "eval_logits": TableSchema(
        {
            "log_id": "bigint",
            "run_name": "string",
            "epoch": "int",
            "split": "string",
            "batch_no": "int",
            "hadm_id": "bigint",
            "label": "int",
            "logit_0": "double",
            "logit_1": "double",
        }
    ),
    "item_rules": TableSchema(
        {
            "itemid": "string",
            "concept": "string",
            "lo": "double",
            "hi": "double",
            "lo_closed": "boolean",
            "hi_closed": "boolean",
            "unit_offset": "double",
            "unit_factor": "double",
        }
    ),
    "gru_weights": TableSchema(
        {
            "layer_key": "string",
            "model_name": "string",
            "layer": "string",
            "weights": "array<array<double>>",
            "bias": "array<double>",
        }
    ),
}

STAGED_CHART = TableSchema(
    {**TABLES["chartevents"].types, "concept": "string", "hour_bin": "int"}
)
