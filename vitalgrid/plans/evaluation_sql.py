"""DuckDB SQL queries for the evaluation reports on logged logits."""

_SAMPLES = """
log AS (SELECT DISTINCT * FROM eval_logits),
samples AS (
    SELECT *, logit_1 - logit_0 AS margin, (logit_1 > logit_0)::INTEGER AS prediction,
           greatest(logit_0, logit_1) AS larger,
           ln(exp(logit_0 - larger) + exp(logit_1 - larger)) + (larger - if(label = 1, logit_1, logit_0)) AS loss
    FROM log WHERE label IN (0, 1) AND isfinite(logit_0) AND isfinite(logit_1)
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM samples WINDOW rising AS (PARTITION BY run_name, epoch, split ORDER BY margin)
),
tallies AS (
    SELECT run_name, epoch, split, count(*) AS samples, avg(loss) AS loss,
           100 * avg((prediction = label)::INTEGER) AS accuracy,
           count(*) FILTER (label = 0) AS alive, count(*) FILTER (label = 0 AND prediction = 0) AS alive_hits,
           count(*) FILTER (label = 1) AS dead, count(*) FILTER (label = 1 AND prediction = 1) AS dead_hits,
           sum(mid_rank) FILTER (label = 1) AS dead_ranks
    FROM ranked GROUP BY ALL
),
curve AS (
    SELECT run_name, epoch, split, samples, loss, accuracy,
           (alive_hits * dead + dead_hits * alive) / nullif(2 * alive * dead, 0) AS class_auc,
           (dead_ranks - dead * (dead + 1) / 2) / nullif(alive * dead, 0) AS score_auc
    FROM tallies
),
best AS (
    SELECT run_name, epoch, class_auc FROM curve WHERE split = 'validation' AND class_auc > 0
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY class_auc DESC, epoch) = 1
),
class_ratios AS (
    SELECT run_name, epoch, split, positive, count(*) FILTER (label = positive) AS support,
           coalesce(avg((label = positive)::INTEGER) FILTER (prediction = positive), 0) AS "precision",
           coalesce(avg((prediction = positive)::INTEGER) FILTER (label = positive), 0) AS recall
    FROM (SELECT *, unnest([0, 1]) AS positive FROM samples) GROUP BY ALL
),
class_scores AS (
    SELECT run_name, epoch, split, positive AS label, support, "precision", recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM class_ratios
)"""

PREDICTED_CLASSES = f"""
WITH {_SAMPLES}
SELECT log_id, run_name, epoch, split, hadm_id, label, prediction, 1 / (1 + exp(-margin)) AS score, loss FROM samples
"""

BATCH_METRICS = f"""
WITH {_SAMPLES},
batches AS (
    SELECT run_name, epoch, split, batch_no, count(*) AS samples, avg(loss) AS loss,
           100 * avg((prediction = label)::INTEGER) AS accuracy
    FROM samples GROUP BY ALL
)
SELECT *, sum(loss * samples) OVER so_far / sum(samples) OVER so_far AS running_loss,
       sum(accuracy * samples) OVER so_far / sum(samples) OVER so_far AS running_accuracy
FROM batches WINDOW so_far AS (PARTITION BY run_name, epoch, split ORDER BY batch_no)
"""

LEARNING_CURVE = f"WITH {_SAMPLES} SELECT * FROM curve"

DIVERGED_EPOCHS = """
WITH judged AS (
    SELECT DISTINCT *, coalesce(NOT isfinite(logit_0) OR NOT isfinite(logit_1), false) AS broken,
           logit_0 IS NULL OR logit_1 IS NULL OR label IS NULL OR label NOT IN (0, 1) AS lacking
    FROM eval_logits
)
SELECT run_name, epoch, count(*) AS logged_rows, count(*) FILTER (broken) AS broken_rows,
       count(*) FILTER (lacking AND NOT broken) AS incomplete_rows,
       min(batch_no) FILTER (broken AND split = 'train') AS first_broken_batch,
       bool_or(broken AND split = 'train') AS diverged
FROM judged GROUP BY ALL
"""

CHOOSE_BEST_EPOCH = f"WITH {_SAMPLES} SELECT * FROM best"

CONFUSION_MATRIX = f"""
WITH {_SAMPLES}
SELECT run_name, epoch, split, truth AS label, guess AS prediction,
       count(*) FILTER (s.label = truth AND s.prediction = guess) AS samples,
       avg((s.prediction = guess)::INTEGER) FILTER (s.label = truth) AS share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS guess FROM samples) s
GROUP BY run_name, epoch, split, truth, guess
"""

PRECISION_RECALL_F1 = f"WITH {_SAMPLES} SELECT * FROM class_scores"

ROC_CURVE = f"""
WITH {_SAMPLES}
SELECT DISTINCT run_name, epoch, split, margin AS threshold,
       (sum(label) OVER falling)::BIGINT AS true_positives, (sum(1 - label) OVER falling)::BIGINT AS false_positives,
       sum(label) OVER falling / nullif(sum(label) OVER whole, 0) AS tpr,
       sum(1 - label) OVER falling / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM samples
WINDOW whole AS (PARTITION BY run_name, epoch, split), falling AS (whole ORDER BY margin DESC)
"""

BEST_MODEL_REPORT = f"""
WITH {_SAMPLES}
SELECT run_name, split, epoch, samples, loss, accuracy, class_auc, score_auc,
       alive.precision AS alive_precision, alive.recall AS alive_recall, alive.f1 AS alive_f1,
       dead.precision AS dead_precision, dead.recall AS dead_recall, dead.f1 AS dead_f1
FROM curve SEMI JOIN best USING (run_name, epoch)
JOIN (SELECT * FROM class_scores WHERE label = 0) alive USING (run_name, epoch, split)
JOIN (SELECT * FROM class_scores WHERE label = 1) dead USING (run_name, epoch, split)
"""
