"""Evaluation reports computed from the logits logged to the ``eval_logits`` table during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalgrid.functions.classification import (
    cross_entropy,
    predicted_class,
    probability,
)
from vitalgrid.operators import metrics
from vitalgrid.operators.joins import lookup_join
from vitalgrid.sources.outputs import save_table
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import SourceFolder


def _load_eval_logits(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceFolder(spark, source_dir).table("eval_logits")


def _samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.samples(_load_eval_logits(spark, source_dir))


def predicted_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each sample's predicted class, mortality probability and loss from its logits."""
    margin = col("margin")
    return _samples(spark, source_dir).select(
        "log_id",
        *metrics.GROUP,
        "hadm_id",
        "label",
        predicted_class(margin).alias("prediction"),
        probability(margin).alias("score"),
        cross_entropy(margin, col("label")).alias("loss"),
    )


def batch_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report loss and accuracy per batch, with running means weighted by batch size."""
    return metrics.compute_batch_metrics(_samples(spark, source_dir))


def learning_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute loss, accuracy and the exact AUCs of predicted classes and scores for every run, epoch and split."""
    return metrics.select_learning_curve(
        metrics.compute_metrics_with_auc(_samples(spark, source_dir))
    )


def diverged_epochs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the epochs where training produced NaN or infinite logits and report the first affected batch."""
    return metrics.detect_divergence(_load_eval_logits(spark, source_dir))


def choose_best_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each run's epoch with the highest validation ``class_auc``, provided it is greater than 0."""
    return metrics.select_best_epochs(
        metrics.compute_metrics(_samples(spark, source_dir))
    ).where(col("class_auc") > 0)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the confusion matrix as counts and as proportions of each true class."""
    return metrics.build_confusion_matrix(
        metrics.compute_metrics(_samples(spark, source_dir))
    )


def precision_recall_f1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report precision, recall and F1 for each class (survival and death)."""
    return metrics.class_scores(metrics.compute_metrics(_samples(spark, source_dir)))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the full ROC curve for every run, epoch and split."""
    return metrics.compute_roc_points(_samples(spark, source_dir))


def approx_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the ROC AUC for every run, epoch and split from a bounded-size summary."""
    return metrics.compute_approx_auc(_samples(spark, source_dir))


def best_model_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all metrics for every split at each run's best validation epoch."""
    best_epochs = choose_best_epoch(spark, source_dir).select("run_name", "epoch")
    logits = lookup_join(
        _load_eval_logits(spark, source_dir),
        best_epochs,
        ["run_name", "epoch"],
        "left_semi",
    )
    report = metrics.build_metrics_report(
        metrics.compute_metrics_with_auc(metrics.samples(logits))
    )
    return save_table(
        report, f"{resolve_output_folder(spark, output_dir)}/best_model_report"
    )
