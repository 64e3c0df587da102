"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

No negative labels are required. Unlabelled text contains a known fraction of toxic documents (the class prior), so the
negative-class risk is estimated as the unlabelled loss minus the prior-weighted loss on positives. Overfitting can push
this estimate below zero, in which case training takes a gradient ascent step on it. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log, min_by, xxhash64

from vitalgrid.llm.batches import flatten, map_chunks, to_utf8_bytes
from vitalgrid.llm.examples import sample_per_label
from vitalgrid.llm.features import (
    SparseRows,
    collect_features,
    count_terms,
    sigmoid,
    build_term_hasher,
)
from vitalgrid.llm.sharing import share
from vitalgrid.llm.word_cache import WordCache
from vitalgrid.sources.scratch import materialize

HASH_BITS = 22
# Prefixes let the inflections and compounds of a word share features.
PREFIX_LENGTHS = (4, 5, 6)

_MIN_DOC_FREQUENCY = 3
_MIN_REPEATED_TERM_DOCS = 2
_MIN_PRECISION = 1 / 3
_MIN_G_STATISTIC = 3
_HALF_CONFIDENCE_G_STATISTIC = 10
_SKETCH_TERMS = 6
_BYTES_PER_RATE = 1000
_SMOOTHING_BYTES = 300
_LEARNING_RATE = 0.1
_PENALTY = 5e-5


def _per_thousand_bytes(counts: SparseRows, texts: pa.Array) -> np.ndarray:
    smoothed_sizes = np.diff(flatten(texts)[1]) + _SMOOTHING_BYTES
    return counts.values * _BYTES_PER_RATE / smoothed_sizes[counts.rows]


def _compute_term_rates(hasher: WordCache, texts: pa.Array) -> SparseRows:
    """Compute log-scaled term counts per thousand bytes, so incidental matches in long texts do not accumulate."""
    counts = count_terms(hasher.encode(texts))
    return counts._replace(values=np.log1p(_per_thousand_bytes(counts, texts)))


def _extract_term_indicators(hasher: WordCache, texts: pa.Array) -> pa.Array:
    """Return each text's distinct terms, followed by its frequently repeated terms offset by ``2**HASH_BITS``.

    Many texts contain a term by chance but few repeat it often, so repetition is informative even with few examples.
    """
    counts = count_terms(hasher.encode(texts))
    repeated_terms = counts.where(
        (counts.values > 1) & (_per_thousand_bytes(counts, texts) >= 1)
    )
    indicators = np.insert(
        counts.columns,
        counts.bounds()[repeated_terms.rows + 1],
        repeated_terms.columns + 2**HASH_BITS,
    )
    return pa.ListArray.from_arrays(
        counts.bounds() + repeated_terms.bounds(), indicators.astype(np.int32)
    )


@dataclass
class ToxicityModel:
    """A linear model over hashed term rates. ``columns`` holds the ascending feature indices for ``weights``."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, rates: SparseRows) -> np.ndarray:
        """Return the toxicity score of each row. Rows must contain only the model's columns."""
        weights = self.weights[np.searchsorted(self.columns, rates.columns)]
        return sigmoid(self.bias + rates.sums(weights * rates.values))


def _select_discriminative_terms(
    examples: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select terms that are sufficiently overrepresented in positive documents to predict toxicity.

    Each term is returned with the confidence (0 to 1) of its stronger indicator, which is low if chance could explain
    it. Near-duplicates are collapsed by their smallest term hashes; otherwise every word of a heavily duplicated toxic
    text would appear discriminative.
    """
    hasher_bc = share(
        examples.sparkSession, build_term_hasher(HASH_BITS, PREFIX_LENGTHS)
    )
    indicators = map_chunks(
        lambda texts: _extract_term_indicators(hasher_bc.value, texts),
        "array<int>",
        col("text"),
    )
    indicators_df = examples.select("doc_id", "label", indicators.alias("clues"))
    by_sketch = indicators_df.groupBy(
        "label", xxhash64(F.slice("clues", 1, _SKETCH_TERMS))
    )
    deduplicated_df = materialize(
        by_sketch.agg(min_by("clues", "doc_id").alias("clues")).select("label", "clues")
    )
    label_counts = F.sum("label").alias("in_toxic"), F.sum(1 - col("label")).alias(
        "in_mixed"
    )
    num_positive, num_unlabelled = deduplicated_df.agg(*label_counts).first()
    if not (num_positive and num_unlabelled):
        return np.empty(0, np.int64), np.empty(0)

    positive_freq = col("in_toxic")
    unlabelled_freq = col("in_mixed") + 0.5
    precision = (
        prior * (positive_freq / num_positive) / (unlabelled_freq / num_unlabelled)
    )
    pooled_rate = (positive_freq + unlabelled_freq) / (num_positive + num_unlabelled)
    g_statistic = 2 * (
        positive_freq * log(positive_freq / num_positive / pooled_rate)
        + unlabelled_freq * log(unlabelled_freq / num_unlabelled / pooled_rate)
    )
    is_significant = (positive_freq >= _MIN_DOC_FREQUENCY) & (
        g_statistic >= _MIN_G_STATISTIC
    )
    is_repeated = (positive_freq >= _MIN_REPEATED_TERM_DOCS) & (
        col("clue") >= 2**HASH_BITS
    )
    selected_terms = (
        deduplicated_df.select("label", explode("clues").alias("clue"))
        .groupBy("clue")
        .agg(*label_counts)
        .where((is_significant | is_repeated) & (precision >= _MIN_PRECISION))
        .groupBy((col("clue") % 2**HASH_BITS).alias("term"))
        .agg(
            F.max(g_statistic / (g_statistic + _HALF_CONFIDENCE_G_STATISTIC)).alias(
                "trust"
            )
        )
        .toArrow()
        .sort_by("term")
    )
    return selected_terms["term"].to_numpy(), selected_terms["trust"].to_numpy()


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the sigmoid-loss risk with respect to each margin.

    If the estimated negative-class risk is below zero, return the negated gradient of that term instead.
    """
    scores = sigmoid(margins)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    is_overfitting = negative_weights @ scores < 0
    return (
        scores
        * (1 - scores)
        * (-negative_weights if is_overfitting else negative_weights - positive_weights)
    )


def _train(
    features: SparseRows,
    is_positive: np.ndarray,
    columns: np.ndarray,
    confidence: np.ndarray,
    prior: float,
    steps: int,
) -> ToxicityModel:
    """Minimise the risk with Adam. Weights are clipped at zero, so no term can lower a text's toxicity score."""
    weight_indices = np.searchsorted(columns, features.columns)
    # Scale down low-confidence terms so their weights grow more slowly and are regularised more strongly.
    features = features._replace(values=features.values * confidence[weight_indices])

    parameters = np.append(np.zeros(len(columns)), np.log(prior / (1 - prior)))
    mean, variance = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1):
        margin_grads = compute_risk_gradients(
            parameters[-1]
            + features.sums(parameters[weight_indices] * features.values),
            is_positive,
            prior,
        )
        weight_grads = np.bincount(
            weight_indices, margin_grads[features.rows] * features.values, len(columns)
        )
        gradient = np.append(
            weight_grads + _PENALTY * prior * parameters[:-1], margin_grads.sum()
        )
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.999**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return ToxicityModel(columns, parameters[:-1] * confidence, parameters[-1])


def fit_toxicity_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    examples_per_label: int = 8000,
    steps: int = 400,
) -> ToxicityModel:
    """Fit a model using documents whose ``doc_id`` is in ``positive_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. At most ``examples_per_label`` documents are sampled from
    each of the two sets. If no discriminative terms are found, the model scores every document as ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    labels_df = positive_ids.select("doc_id", lit(1).alias("label")).union(
        docs.select("doc_id", lit(0))
    )
    sampled_df = sample_per_label(
        docs.select("doc_id", "text"), labels_df, examples_per_label
    )
    examples_df = materialize(
        sampled_df.withColumn("text", to_utf8_bytes("doc.text")).drop("doc")
    )
    columns, confidence = _select_discriminative_terms(examples_df, prior)
    if not len(columns):
        return ToxicityModel(columns, confidence, np.log(prior / (1 - prior)))
    hasher_bc = share(
        docs.sparkSession, build_term_hasher(HASH_BITS, PREFIX_LENGTHS, columns)
    )
    features, labels, _ = collect_features(
        examples_df,
        lambda texts: _compute_term_rates(hasher_bc.value, texts),
        col("text"),
    )
    return _train(features, labels == 1, columns, confidence, prior, steps)


def _toxicity_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_and_hasher_bc = share(
        spark, (model, build_term_hasher(HASH_BITS, PREFIX_LENGTHS, model.columns))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        classifier, hasher = model_and_hasher_bc.value
        return pa.array(classifier.scores(_compute_term_rates(hasher, texts)))

    return map_chunks(score_batch, "double", to_utf8_bytes("text"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, where higher means more likely to be toxic.

    Null or empty texts get the model's lowest score, long texts are scored in full, and duplicate rows are preserved
    with identical scores. Other columns pass through, but an existing ``output_col`` is overwritten.
    """
    return docs.withColumn(output_col, _toxicity_score_column(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs.where(_toxicity_score_column(docs.sparkSession, model) < threshold)
