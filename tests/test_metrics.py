import math

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    pairwise_auc,
    collect_sorted_rows,
    write_table,
)
from vitalgrid.operators import metrics
from vitalgrid.plans import evaluation, evaluation_sql


def write_eval_logits(folder, groups: dict[tuple, list[tuple]]) -> str:
    """Write the ``eval_logits`` table with every row duplicated.

    ``groups`` maps ``(run_name, epoch, split)`` to its ``(label, logit_0, logit_1)`` rows.
    """
    columns = ("run_name", "epoch", "split", "label", "logit_0", "logit_1")
    rows = [
        dict(zip(columns, group_key + row))
        for group_key, group_rows in groups.items()
        for row in group_rows
    ]
    rows_with_ids = [
        row | {"log_id": i, "hadm_id": i, "batch_no": i // 4}
        for i, row in enumerate(rows)
    ]
    write_table(folder, "eval_logits", rows_with_ids * 2)
    return str(folder)


def make_rows_with_recalls(
    true_negatives, num_negatives, true_positives, num_positives
):
    negative_rows = [(0, 0.0, float(n >= true_negatives)) for n in range(num_negatives)]
    return negative_rows + [
        (1, 0.0, float(n < true_positives)) for n in range(num_positives)
    ]


def test_report_on_ten_samples(spark, tmp_path):
    scores = {0: [0.1, 0.2, 0.3, 0.4, 0.5, 0.7], 1: [0.4, 0.45, 0.8, 0.9]}
    rows = [
        (label, math.log(1 - score), math.log(score))
        for label in scores
        for score in scores[label]
    ]
    folder = write_eval_logits(tmp_path, {("run", 1, "validation"): rows})
    (report,) = collect_sorted_rows(evaluation.best_model_report(spark, folder))
    assert report[3:] == pytest.approx(
        (10, 0.513643, 70, 2 / 3, 0.8125, 5 / 7, 5 / 6, 10 / 13, 2 / 3, 0.5, 4 / 7)
    )
    confusion_counts = collect_sorted_rows(
        evaluation.confusion_matrix(spark, folder), "label", "prediction", "samples"
    )
    assert confusion_counts == [(0, 0, 5), (0, 1, 1), (1, 0, 2), (1, 1, 2)]


def test_batch_metrics_and_roc_curve_on_six_samples(spark, tmp_path):
    rows = [
        (1, 0.0, 2.0),
        (0, 0.0, 2.0),
        (1, 0.0, 1.0),
        (0, 0.0, -1.0),
        (1, 0.0, 0.0),
        (0, 1.0, 0.0),
    ]
    folder = write_eval_logits(tmp_path, {("run", 1, "train"): rows})
    roc_points = collect_sorted_rows(
        evaluation.roc_curve(spark, folder).drop(*metrics.GROUP)
    )
    assert roc_points == [
        (-1, 3, 3, 1, 1),
        (0, 3, 1, 1, 1 / 3),
        (1, 2, 1, 2 / 3, 1 / 3),
        (2, 1, 1, 1 / 3, 1 / 3),
    ]

    first_loss = (0.126928 + 2.126928 + 2 * 0.313262) / 4
    second_loss = (0.693147 + 0.313262) / 2
    assert [
        row[3:] for row in collect_sorted_rows(evaluation.batch_metrics(spark, folder))
    ] == [
        pytest.approx((0, 4, first_loss, 75, first_loss, 75)),
        pytest.approx(
            (1, 2, second_loss, 50, (4 * first_loss + 2 * second_loss) / 6, 400 / 6)
        ),
    ]


def test_only_non_finite_train_logits_indicate_divergence(spark, tmp_path):
    valid = (0, 0.0, 1.0)
    incomplete = (2, 0.0, 1.0)
    non_finite = (None, math.nan, None)
    groups = {
        ("r", 1, "train"): [valid] * 4 + [incomplete, non_finite],
        ("r", 2, "test"): [(1, math.inf, 0.0), valid],
    }
    epochs = collect_sorted_rows(
        evaluation.diverged_epochs(spark, write_eval_logits(tmp_path, groups))
    )
    assert epochs == [("r", 1, 6, 1, 1, 1, True), ("r", 2, 2, 1, 0, None, False)]


def test_single_task_and_distributed_metrics_match(spark, nothing_is_small):
    df = spark.range(3000).selectExpr(
        "int(id % 2) AS part", "int(id % 3 = 0) AS label", "id % 37 - 9D AS margin"
    )
    single_task, distributed = (
        collect_sorted_rows(metrics.compute_metrics_with_auc(df, ["part"], row_count))
        for row_count in (3000, 10**9)
    )
    assert single_task == [pytest.approx(row) for row in distributed]


def test_best_epoch_detects_exact_ties_and_skips_ineligible_epochs(spark, tmp_path):
    # Epochs 2 and 3 must tie, even though 0.1 + 0.2 exceeds 0.3 + 0 in double precision.
    groups = {
        ("tied", 1, "validation"): make_rows_with_recalls(1, 10, 1, 10),
        ("tied", 2, "validation"): make_rows_with_recalls(3, 10, 0, 10),
        ("tied", 3, "validation"): make_rows_with_recalls(1, 10, 2, 10),
        ("tied", 4, "validation"): make_rows_with_recalls(5, 5, 0, 0),
        ("tied", 5, "train"): make_rows_with_recalls(5, 5, 5, 5),
        ("always_wrong", 1, "validation"): make_rows_with_recalls(0, 2, 0, 2),
    }
    assert collect_sorted_rows(
        evaluation.choose_best_epoch(spark, write_eval_logits(tmp_path, groups))
    ) == [("tied", 2, 0.15)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (evaluation.predicted_classes, evaluation_sql.PREDICTED_CLASSES),
        (evaluation.learning_curve, evaluation_sql.LEARNING_CURVE),
        (evaluation.diverged_epochs, evaluation_sql.DIVERGED_EPOCHS),
        (evaluation.precision_recall_f1, evaluation_sql.PRECISION_RECALL_F1),
        (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_on_edge_case_logits(spark, tmp_path, job, sql):
    non_finite = [(1, math.nan, None), (None, 0.0, math.inf), (0, -math.inf, 0.0)]
    incomplete = [(None, 0.0, 1.0), (2, 0.0, 1.0), (1, None, 1.0)]
    valid = [
        (0, 0.0, -0.0),
        (1, 0.0, 0.0),
        (1, 1e300, -1e300),
        (0, 7.0, 7.0),
        (0, -900.0, 900.0),
    ]
    groups = {
        ("r", 1, "train"): valid + incomplete + non_finite,
        ("r", 2, "test"): non_finite + valid[:1],
    }
    assert_matches_sql(job(spark, write_eval_logits(tmp_path, groups)), sql, tmp_path)


def test_approx_auc_is_within_tolerance_across_margin_distributions(spark, tmp_path):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.05).astype(int)
    signal = rng.normal(labels)
    margins = {
        "huge": signal * 1e200,
        "crowded": 5 + signal * 1e-12,
        "tied": signal.round(),
        "few": signal[:30],
    }
    groups = {
        (name, 1, "test"): [(y, 0.0, m) for y, m in zip(labels, values)]
        for name, values in margins.items()
    }
    groups["one_class", 1, "test"] = [(0, 0.0, 1.0)]
    results = {
        row.run_name: row
        for row in evaluation.approx_roc_auc(
            spark, write_eval_logits(tmp_path, groups)
        ).collect()
    }
    assert results["one_class"][3:] == (0, 1, None)
    for name, values in margins.items():
        y_true = labels[: len(values)]
        assert (results[name].positives, results[name].negatives) == (
            y_true.sum(),
            len(y_true) - y_true.sum(),
        )
        assert results[name].auc == pytest.approx(
            pairwise_auc(y_true, values), abs=0.002
        )
