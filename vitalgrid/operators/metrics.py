"""Loss, accuracy, AUC and per-class metrics computed from logged logits.

``samples`` validates and deduplicates a log. ``compute_metrics`` and ``compute_metrics_with_auc`` aggregate samples
to one row of counts per run, epoch and split, from which the other metrics are derived without another scan.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from vitalgrid.functions.classification import (
    cross_entropy,
    fraction_sort_key,
    predicted_class,
    ratio_or_zero,
)
from vitalgrid.functions.parsing import is_finite
from vitalgrid.operators.ordering import with_window_totals, with_running_totals

GROUP = ("run_name", "epoch", "split")
CLASSES = {0: "alive", 1: "dead"}
SKETCH_POINTS = 1000
METRIC_SUMS_DDL = (
    "run_name string, epoch int, split string, "
    "alive_as_alive bigint, alive_as_dead bigint, dead_as_alive bigint, dead_as_dead bigint, loss_sum double"
)
METRICS_DDL = (
    f"{METRIC_SUMS_DDL}, score_auc double, alive bigint, dead bigint, hits bigint, samples bigint, "
    "loss double, accuracy double, class_auc double"
)
MAX_SAMPLES_PER_TASK = 500_000


def deduplicate_log(log_df: DataFrame) -> DataFrame:
    """Drop duplicate log rows."""
    # Duplicates match on every column. Including the string columns as keys keeps this a hash aggregate, not a sort.
    return log_df.dropDuplicates(["log_id", "run_name", "split"])


def filter_valid_samples(log_df: DataFrame) -> DataFrame:
    """Keep rows with label 0 or 1 and two finite logits, and add their ``margin``."""
    is_valid = (
        col("label").isin(*CLASSES)
        & is_finite(col("logit_0"))
        & is_finite(col("logit_1"))
    )
    return log_df.where(is_valid).withColumn("margin", col("logit_1") - col("logit_0"))


def samples(log_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated samples of a log."""
    return deduplicate_log(filter_valid_samples(log_df))


def _confusion_column_name(label: int, prediction: int) -> str:
    return f"{CLASSES[label]}_as_{CLASSES[prediction]}"


def _confusion_count(label: int, prediction: int) -> Column:
    return col(_confusion_column_name(label, prediction))


def _support(label: int) -> Column:
    return col(CLASSES[label])


def _with_class_weights(df: DataFrame) -> DataFrame:
    return df.withColumns({"negatives": 1 - col("label"), "positives": col("label")})


@functools.cache
def _metric_sum_exprs() -> tuple[Column, ...]:
    """Build the aggregate expressions for ``METRIC_SUMS_DDL``.

    Cached because training needs them after every epoch and each takes many JVM calls to build.
    """
    margin = col("margin")
    weights = {0: col("negatives"), 1: col("positives")}
    confusion_counts = [
        F.sum(when(predicted_class(margin) == pred, weight).otherwise(0)).alias(
            _confusion_column_name(label, pred)
        )
        for label, weight in weights.items()
        for pred in CLASSES
    ]
    loss = sum(
        when(weight > 0, weight * cross_entropy(margin, lit(label))).otherwise(0.0)
        for label, weight in weights.items()
    )
    return *confusion_counts, F.sum(loss).alias("loss_sum")


def _aggregate_weighted_metrics(
    weighted_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate metrics over rows that each hold the ``negatives`` and ``positives`` counts for one ``margin``."""
    return _with_derived_metrics(
        weighted_df.groupBy(*group_cols).agg(*_metric_sum_exprs(), *extra_aggs)
    )


def _with_derived_metrics(sums: DataFrame) -> DataFrame:
    return sums.selectExpr(
        "*",
        "alive_as_alive + alive_as_dead AS alive",
        "dead_as_alive + dead_as_dead AS dead",
        "alive_as_alive + dead_as_dead AS hits",
    ).selectExpr(
        "*",
        "alive + dead AS samples",
        "loss_sum / (alive + dead) AS loss",
        "100 * hits / (alive + dead) AS accuracy",
        "(try_divide(alive_as_alive, alive) + try_divide(dead_as_dead, dead)) / 2 AS class_auc",
    )


def compute_metrics(df: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Compute confusion counts, ``samples``, mean ``loss``, ``accuracy`` (in percent) and ``class_auc`` per group.

    ``class_auc`` is the AUC of the predicted classes, which is the mean of the two recalls; null if a class is absent.
    """
    return _aggregate_weighted_metrics(_with_class_weights(df), group_cols)


def pool_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial ``compute_metrics`` results. Only the columns in ``METRIC_SUMS_DDL`` are required."""
    sum_cols = [
        *(_confusion_column_name(label, pred) for label in CLASSES for pred in CLASSES),
        "loss_sum",
    ]
    return _with_derived_metrics(
        tallies.groupBy(*GROUP).agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def _class_counts_by_margin(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    by_margin = _with_class_weights(df).groupBy(*group_cols, "margin")
    return by_margin.agg(
        F.sum("negatives").alias("negatives"), F.sum("positives").alias("positives")
    )


def _cumulative_counts_by_threshold(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts = _class_counts_by_margin(df, group_cols)
    return with_running_totals(
        counts, group_cols, [desc("margin")], ["negatives", "positives"]
    )


def _auc_expr() -> Column:
    """Return the fraction of (positive, negative) pairs where the positive has the larger margin; ties count as 0.5."""
    positives_above = col("running_positives") - col("positives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("negatives") * positives_above), num_pairs)


def compute_metrics_with_auc(
    df: DataFrame,
    group_cols: Sequence[str] = GROUP,
    sample_count: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Return the ``compute_metrics`` columns plus ``score_auc``, the exact AUC of the margins.

    If ``sample_count`` is at most ``MAX_SAMPLES_PER_TASK``, a single task ranks the rows, which saves several stages.
    With ``num_partitions`` above 1, the first group column must hold a zero-based partition id. ``sample_count``
    then applies per partition, and each partition is ranked by its own task.
    """
    if sample_count is not None and sample_count <= MAX_SAMPLES_PER_TASK:
        partitioned_df = (
            df.repartition(1)
            if num_partitions == 1
            else df.repartitionById(num_partitions, group_cols[0])
        )
        counts = _class_counts_by_margin(partitioned_df, group_cols)
        thresholds = with_window_totals(
            counts, group_cols, [desc("margin")], ["negatives", "positives"]
        )
    else:
        thresholds = _cumulative_counts_by_threshold(df, group_cols)
    return _aggregate_weighted_metrics(
        thresholds, group_cols, _auc_expr().alias("score_auc")
    )


def compute_roc_points(df: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Compute each group's ROC curve: one point per distinct margin, counting the samples at or above it."""
    return _cumulative_counts_by_threshold(df, group_cols).select(
        *group_cols,
        col("margin").alias("threshold"),
        col("running_positives").alias("true_positives"),
        col("running_negatives").alias("false_positives"),
        try_divide("running_positives", "total_positives").alias("tpr"),
        try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def compute_approx_auc(df: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Compute exact class counts and an ``auc`` within 0.002 of the exact value, without sorting the samples.

    Each class is approximated by evenly spaced quantiles of its margins. The error is a rank error, so it does not
    depend on the scale or density of the margins.
    """
    probabilities = lit((np.arange(SKETCH_POINTS) + 0.5) / SKETCH_POINTS)
    sketches = df.groupBy(*group_cols, "label").agg(
        count("*").alias("size"),
        percentile_approx("margin", probabilities, 5 * SKETCH_POINTS).alias("margins"),
    )
    points = _with_class_weights(sketches.withColumn("margin", explode("margins")))
    counts = points.groupBy(*group_cols, "margin").agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives")],
        *[
            F.max(col(name) * col("size")).alias(f"all_{name}")
            for name in ("positives", "negatives")
        ],
    )
    # Each group has at most 2 * SKETCH_POINTS rows here, so a plain window is safe.
    margin_window = Window.partitionBy(*group_cols).orderBy(desc("margin"))
    return (
        counts.withColumn("running_positives", F.sum("positives").over(margin_window))
        .groupBy(*group_cols)
        .agg(
            F.max("all_positives").alias("positives"),
            F.max("all_negatives").alias("negatives"),
            _auc_expr().alias("auc"),
        )
    )


def select_learning_curve(tallies: DataFrame) -> DataFrame:
    """Select the learning curve columns from the output of ``compute_metrics_with_auc``."""
    return tallies.select(
        *GROUP, "samples", "loss", "accuracy", "class_auc", "score_auc"
    )


def compute_batch_metrics(df: DataFrame) -> DataFrame:
    """Compute loss and accuracy per batch, and their running means weighted by batch size."""
    batch_metrics = compute_metrics(df, [*GROUP, "batch_no"]).select(
        *GROUP, "batch_no", "samples", "loss", "accuracy", "loss_sum", "hits"
    )
    running_samples = col("running_samples")
    return with_running_totals(
        batch_metrics, GROUP, ["batch_no"], ["samples", "loss_sum", "hits"]
    ).select(
        *batch_metrics.drop("loss_sum", "hits").columns,
        (col("running_loss_sum") / running_samples).alias("running_loss"),
        (100.0 * col("running_hits") / running_samples).alias("running_accuracy"),
    )


def build_confusion_matrix(tallies: DataFrame) -> DataFrame:
    """Return four rows per group: each (label, prediction) pair with its count and its share of the true class."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(pred).alias("prediction"),
            _confusion_count(label, pred).alias("samples"),
            try_divide(_confusion_count(label, pred), _support(label)).alias("share"),
        )
        for label in CLASSES
        for pred in CLASSES
    ]
    return tallies.select(*GROUP, inline(array(*cells)))


def _class_metric_exprs(label: int, prefix: str = "") -> list[Column]:
    true_positives = _confusion_count(label, label)
    predicted = _confusion_count(0, label) + _confusion_count(1, label)
    return [
        ratio_or_zero(true_positives, predicted).alias(f"{prefix}precision"),
        ratio_or_zero(true_positives, _support(label)).alias(f"{prefix}recall"),
        ratio_or_zero(2 * true_positives, predicted + _support(label)).alias(
            f"{prefix}f1"
        ),
    ]


def class_scores(tallies: DataFrame) -> DataFrame:
    """Return two rows per group: support, precision, recall and F1 with each class treated as the positive class."""
    class_structs = [
        struct(
            lit(label).alias("label"),
            _support(label).alias("support"),
            *_class_metric_exprs(label),
        )
        for label in CLASSES
    ]
    return tallies.select(*GROUP, inline(array(*class_structs)))


def build_metrics_report(tallies: DataFrame) -> DataFrame:
    """Return all metrics in one row per group, given the output of ``compute_metrics_with_auc``."""
    class_metrics = [
        metric
        for label, name in CLASSES.items()
        for metric in _class_metric_exprs(label, f"{name}_")
    ]
    return tallies.select(
        "run_name",
        "split",
        "epoch",
        "samples",
        "loss",
        "accuracy",
        "class_auc",
        "score_auc",
        *class_metrics,
    )


def select_best_epochs(tallies: DataFrame) -> DataFrame:
    """Select each run's epoch with the highest validation ``class_auc``, compared as exact fractions.

    Ties go to the earliest epoch. Epochs in which a class is absent are excluded.
    """
    alive, dead = (_support(label).cast("decimal(13, 0)") for label in CLASSES)
    auc_key = fraction_sort_key(
        _confusion_count(0, 0) * dead + _confusion_count(1, 1) * alive, 2 * alive * dead
    ).alias("merit")
    eligible = tallies.where(
        (col("split") == "validation") & col("class_auc").isNotNull()
    )
    best = max_by(
        struct("epoch", "class_auc"),
        struct(auc_key, (-col("epoch")).alias("earliness")),
    )
    return (
        eligible.groupBy("run_name")
        .agg(best.alias("best"))
        .select("run_name", "best.*")
    )


def detect_divergence(log_df: DataFrame) -> DataFrame:
    """Count non-finite and otherwise invalid rows per run and epoch, and find the first diverged training batch."""
    has_non_finite_logit = coalesce(
        ~is_finite(col("logit_0")) | ~is_finite(col("logit_1")), lit(False)
    )
    is_complete = (
        col("logit_0").isNotNull()
        & col("logit_1").isNotNull()
        & col("label").isin(*CLASSES)
    )
    epoch_stats = (
        deduplicate_log(log_df)
        .groupBy("run_name", "epoch")
        .agg(
            count("*").alias("logged_rows"),
            count_if(has_non_finite_logit).alias("broken_rows"),
            count_if(~has_non_finite_logit & ~coalesce(is_complete, lit(False))).alias(
                "incomplete_rows"
            ),
            F.min(
                when(has_non_finite_logit & (col("split") == "train"), col("batch_no"))
            ).alias("first_broken_batch"),
        )
    )
    return epoch_stats.withColumn("diverged", col("first_broken_batch").isNotNull())
