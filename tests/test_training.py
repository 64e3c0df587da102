import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tests.support import (
    pairwise_auc,
    write_table,
)
from vitalgrid.models import visit_codes
from vitalgrid.plans import scoring
from vitalgrid.sources.schemas import TABLES


def read_latest_output(output_dir, pattern) -> pd.DataFrame:
    """Read the latest version of an experiment's output table."""
    return pd.read_parquet(max(output_dir.glob(f"models/*/{pattern}")))


def compute_split_auc(scores: pd.DataFrame, split: str) -> float:
    split_scores = scores[scores.split == split]
    return pairwise_auc(split_scores.label, split_scores.score)


@pytest.mark.parametrize(
    "job",
    [
        scoring.saved_model_scores,
    ],
)
def test_empty_input_produces_no_scores_or_model(spark, tmp_path, job):
    for name in TABLES:
        write_table(tmp_path / "source", name, [])
    scores_df = job(spark, tmp_path / "source", tmp_path / "out")
    assert scores_df.count() == 0 and {("label", "int"), ("score", "double")} <= set(
        scores_df.dtypes
    )
    assert not (tmp_path / "out" / "models").exists()
