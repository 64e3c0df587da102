"""Generate a dirty copy of the test tables, with synthetic edge-case values and deliberately corrupted lines."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import write_table
from vitalgrid.sources.schemas import TABLES

DIRTY_TEXTS = [
    None,
    "",
    " ",
    "a\r\nb",
    "\\N",
    '"',
    "a,b",
    "#",
    "é",
    "e\u0301",
    "\uffee",
    "E\U0001f600\U0001f601xy",
    "OTHER",
]
DIRTY_READINGS = [
    None,
    "",
    "1e400",
    "-0",
    "5.",
    ".5",
    "1f",
    "0x10",
    "1\n",
    "\t5",
    "-3",
    "+.5e+1",
    "inf",
]
DIRTY_LABELS = [None, 2, -1]
DIRTY_LOGITS = [None, math.nan, math.inf, 1e150, -1e150, -0.0, 745.0]


def _perturb_timestamp(time: datetime | None) -> list:
    return [
        None,
        *(time + timedelta(microseconds=offset) for offset in (-1, 1, 999_999) if time),
    ]


def _corrupt_line(line: str) -> list:
    substitutions = [(",", ',""'), ("0", '"'), (":00", ":60"), (",", ",+")]
    return [
        " ",
        line + ",",
        line + "\r",
        line + "e999",
        *(line.replace(old, new, 1) for old, new in substitutions),
    ]


# Per column: a list of candidate replacement values, or a function that derives them from the original value.
REPLACEMENTS = {
    "chartevents": {
        "hadm_id": [None],
        "itemid": [None, "211 ", "0211"],
        "charttime": _perturb_timestamp,
        "storetime": _perturb_timestamp,
        "valuenum": DIRTY_READINGS,
        "value_text": DIRTY_TEXTS,
    },
    "chart_lines": {"line_text": _corrupt_line},
    "admissions": {
        "admittime": _perturb_timestamp,
        "hospital_expire_flag": DIRTY_LABELS,
        **dict.fromkeys(("ethnicity", "insurance", "marital_status"), DIRTY_TEXTS),
    },
    "patients": {"dob": [None, datetime(1500, 2, 28), datetime(2300, 1, 1)]},
    "icustays": {"los": [None, math.nan, math.inf, 1.0, 0.9999999999]},
    "diagnoses_icd": {"icd9_code": DIRTY_TEXTS},
    "medications": {"drg_code": DIRTY_TEXTS},
    "lab": {"itemid": DIRTY_TEXTS},
    "mortality": {"mortality": DIRTY_LABELS},
    "eval_logits": {
        "label": DIRTY_LABELS,
        "logit_0": DIRTY_LOGITS,
        "logit_1": DIRTY_LOGITS,
    },
}
TABLES_ALLOWING_DUPLICATES = ("chartevents", "diagnoses_icd", "lab", "eval_logits")
CORRUPTION_RATE = 0.06


def _corrupt_row(row: dict, replacements: dict) -> dict:
    # Seed with the row ID so that duplicate rows are corrupted identically.
    rng = random.Random(next(iter(row.values())))
    for column, candidates in replacements.items():
        if rng.random() < CORRUPTION_RATE and row.get("line_no") != 1:
            row[column] = rng.choice(
                candidates(row[column]) if callable(candidates) else candidates
            )
    return row


def create_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    """Copy each table with some values corrupted. Where duplicates are allowed, skew it so one row is a third of it."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            _corrupt_row(row, REPLACEMENTS.get(name, {})) for row in table.to_pylist()
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += [rows[0]] * (len(rows) // 2)
        write_table(target_dir, name, pa.Table.from_pylist(rows, table.schema))
    return target_dir
