import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import ward
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    settings,
    write_files,
    write_table,
)
from vitalgrid.models import visit_codes
from vitalgrid.plans import datasets_sql, scoring
from vitalgrid.sources.small_tables import create_small_table


def reference_logits(weights: dict, matrix: list) -> list:
    """Run the GRU forward pass in pure Python and return the two logits for each hourly time step."""

    def linear(name, vector):
        rows = zip(weights[name]["weights"], weights[name]["bias"])
        return [
            bias + sum(weight * value for weight, value in zip(row, vector))
            for row, bias in rows
        ]

    def relu(vector):
        return [max(value, 0) for value in vector]

    state, logits = [0.0] * 4, []
    for features in matrix:
        x_proj, h_proj = linear(
            "gru_input", relu(linear("dense2", relu(linear("dense1", features))))
        ), linear("gru_hidden", state)
        for unit in range(4):
            reset, update = (
                1 / (1 + math.exp(-x_proj[index] - h_proj[index]))
                for index in (unit, unit + 4)
            )
            state[unit] = (1 - update) * math.tanh(
                x_proj[unit + 8] + reset * h_proj[unit + 8]
            ) + update * state[unit]
        logits.append(linear("dense4", relu(linear("dense3", state))))
    return logits


def load_model_weights(folder, model_name):
    rows = pq.read_table(folder / "gru_weights.parquet").to_pylist()
    return {row["layer"]: row for row in rows if row["model_name"] == model_name}


def test_scores_match_reference_implementation(spark, data_dir):
    folder = data_dir / "sf0.001"
    weights = load_model_weights(folder, "temporal_only")
    scores_by_admission = {
        row.hadm_id: row for row in scoring.gru_scores(spark, str(folder)).collect()
    }
    samples = run_sql(datasets_sql.TEMPORAL_DATASET, folder).to_pylist()
    assert len(scores_by_admission) == len(samples) > 0
    for sample in samples:
        logit_0, logit_1 = reference_logits(weights, sample["sequence"])[-1]
        expected = (
            sample["label"],
            logit_0,
            logit_1,
            1 / (1 + math.exp(logit_0 - logit_1)),
        )
        assert scores_by_admission[sample["hadm_id"]][1:] == pytest.approx(
            expected, abs=1e-7
        )


def test_scores_by_length_match_reference_implementation(spark, data_dir):
    folder = data_dir / "sf0.001"
    weights = load_model_weights(folder, "temporal_and_static")
    scores_by_admission = {
        row.hadm_id: row.scores
        for row in scoring.gru_scores_by_length(spark, str(folder)).collect()
    }
    samples = run_sql(datasets_sql.COMBINED_DATASET, folder).to_pylist()
    assert len(scores_by_admission) == len(samples) > 0
    for sample in samples:
        expected = [
            1 / (1 + math.exp(logit_0 - logit_1))
            for logit_0, logit_1 in reference_logits(weights, sample["sequence"])
        ]
        assert scores_by_admission[sample["hadm_id"]] == pytest.approx(
            expected, abs=1e-7
        )


@pytest.mark.parametrize("cells_per_batch", [1, 3, 10_000])
def test_whole_admissions_are_scored_at_full_sequence_length(
    spark, data_dir, tmp_path, cells_per_batch
):
    late_events = "21,101,676,2151-03-25 08:00:00,38,hour 2000\n22,200,618,2150-02-01 00:00:00,20,a concept without a column\n"
    unlabelled_files = {
        "ADMISSIONS.csv": ward.ADMISSIONS.replace("0,validation", ",validation")
    }
    write_files(
        tmp_path,
        ward.HOURLY_FILES
        | unlabelled_files
        | {"CHARTEVENTS.csv": ward.CHARTEVENTS + late_events},
    )
    write_table(
        tmp_path,
        "gru_weights",
        pq.read_table(data_dir / "sf0.001" / "gru_weights.parquet"),
    )
    matrices = {
        (100, 0): [[rate / 140, 1] for rate in [10] * 3 + [40] * 45 + [140, 30]],
        (101, 1): [[60 / 140, 0]] * 2000 + [[60 / 140, 0.5]],
        (200, None): [[0.5, 0.5]] * 11,
    }
    weights = load_model_weights(data_dir / "sf0.001", "temporal_only")
    expected = [
        (*key, len(matrix), *reference_logits(weights, matrix)[-1])
        for key, matrix in matrices.items()
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(cells_per_batch)}
    ):
        scores_df = scoring.score_whole_admissions(spark, str(tmp_path))
    assert collect_sorted_rows(scores_df.drop("score")) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_48_hour_admission_scores_match_fixed_window_scores(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores_df = (
        scoring.score_whole_admissions(spark, folder)
        .where("length = 48 AND label IS NOT NULL")
        .drop("length")
    )
    assert scores_df.count() > 0
    assert_same_table(
        scores_df.toArrow(),
        scoring.gru_scores(spark, folder)
        .join(scores_df, "hadm_id", "left_semi")
        .toArrow(),
    )


def create_samples_df(spark, matrices, labels):
    rows = [
        (
            hadm_id,
            "validation" if hadm_id % 4 == 0 else "train",
            int(label),
            matrix.tolist(),
        )
        for hadm_id, (label, matrix) in enumerate(zip(labels, matrices))
    ]
    return create_small_table(
        spark,
        rows,
        "hadm_id bigint, split string, label int, sequence array<array<float>>",
    )


def test_each_code_maps_to_unique_feature_index(spark):
    num_codes = 270_000
    samples_df = spark.range(0, num_codes, 1000, 2).selectExpr(
        "int(id % 2000 = 0) AS label",
        "array(sequence(int(id), int(id + 999))) AS sequence",
    )
    vectorizer, classifier = visit_codes.fit(samples_df, num_codes).stages
    feature_rows = vectorizer.transform(
        samples_df.selectExpr("cast(sequence[0] AS array<string>) AS codes")
    ).collect()
    assert (
        len({index for row in feature_rows for index in row.features.indices})
        == classifier.numFeatures
        == num_codes
    )
