"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each feature (hashed term, text statistic or metadata value) has a linear weight and a small latent factor vector, and
every pair of features interacts through the dot product of their vectors. The pairwise interactions sum to
((sum of x v)^2 - sum of (x v)^2) / 2, so scoring is linear in a document's feature count. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, rint, xxhash64
from pyspark.sql.types import NumericType, StructType

from vitalgrid.llm.batches import map_chunks, to_utf8_bytes
from vitalgrid.llm.examples import sample_per_label
from vitalgrid.llm.features import (
    SparseRows,
    collect_features,
    count_terms,
    sigmoid,
    build_term_hasher,
)
from vitalgrid.llm.sharing import share

# Byte classes whose relative frequencies describe a text's composition.
BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@\\^_`|~",
    b"\"'()-[]{}",
    bytes(range(0x80, 0x100)),
)
NUM_TEXT_STATISTICS = len(BYTE_CLASSES) + 6

_BATCH_ROWS = 128
_LEARNING_RATE = 0.1
_DECAY = 1e-4
_STATISTIC_LIMIT = 4


def _extract_layout_features(text: bytes) -> list[float]:
    """Return the square root of each byte class's relative frequency, followed by the fraction of duplicate lines."""
    lines = [line for line in text.split(b"\n") if line]
    frequencies = [
        1 - len(text.translate(None, byte_class)) / len(text) if text else 0.0
        for byte_class in BYTE_CLASSES
    ]
    return [
        *(frequency**0.5 for frequency in frequencies),
        1 - len(set(lines)) / len(lines) if lines else 0.0,
    ]


class Featurizer:
    """Hash terms and metadata into ``2 ** hash_bits`` shared columns and append ``NUM_TEXT_STATISTICS`` statistics."""

    def __init__(self, hash_bits: int):
        self.hashed_columns = 2**hash_bits
        self._terms = build_term_hasher(hash_bits)

    def __call__(self, texts: pa.Array, *metadata_hashes: pa.Array) -> SparseRows:
        counts = count_terms(self._terms.encode(texts))
        raw_texts = texts.to_pylist()
        num_terms = np.maximum(counts.sums(counts.values), 1)
        term_frequencies = counts.values / num_terms[counts.rows]
        num_distinct_terms = np.bincount(counts.rows, minlength=counts.height)
        statistics = np.column_stack(
            [
                [_extract_layout_features(text) for text in raw_texts],
                np.log(num_terms),
                np.log1p([len(text) for text in raw_texts]) - np.log(num_terms),
                np.log1p(num_distinct_terms) / np.log1p(num_terms),
                counts.sums(-term_frequencies * np.log(term_frequencies))
                / np.log1p(num_terms),
                np.sqrt(counts.sums(term_frequencies**2)),
            ]
        )
        features = counts._replace(values=np.sqrt(term_frequencies).astype(np.float32))
        for hashes in metadata_hashes:
            features = features.extended(
                hashes.to_numpy()[:, None] % self.hashed_columns,
                np.ones((len(texts), 1)),
            )
        return features.extended(
            self.hashed_columns + np.arange(NUM_TEXT_STATISTICS), statistics
        )


@dataclass
class QualityModel:
    """A factorisation machine. Row 0 of ``parameters`` holds the linear weights; the other rows hold latent factors."""

    hash_bits: int
    metadata: Sequence[str]
    centres: np.ndarray
    spreads: np.ndarray
    parameters: np.ndarray
    bias: float

    def standardized(self, features: SparseRows) -> SparseRows:
        """Return the features with each text statistic z-scored against the training set, then clipped and halved."""
        values = features.values.copy()
        is_statistic = features.columns >= 2**self.hash_bits
        z_scores = (
            values[is_statistic].reshape(-1, NUM_TEXT_STATISTICS) - self.centres
        ) / self.spreads
        values[is_statistic] = (
            np.clip(z_scores, -_STATISTIC_LIMIT, _STATISTIC_LIMIT).ravel() / 2
        )
        return features._replace(values=values)

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds of good quality for each row of standardised features."""
        logits = self.bias + features.sums(
            self.parameters[0][features.columns] * features.values
        )
        for factor in self.parameters[1:]:
            terms = factor[features.columns] * features.values
            logits += (features.sums(terms) ** 2 - features.sums(terms**2)) / 2
        return logits

    def slopes(self, features: SparseRows) -> np.ndarray:
        """Return the partial derivatives of the margin for each row of ``parameters`` and each sparse feature entry."""
        terms = self.parameters[1:, features.columns] * features.values
        leave_one_out_sums = [
            features.sums(factor)[features.rows] - factor for factor in terms
        ]
        return (
            np.array([np.ones(len(features.values)), *leave_one_out_sums])
            * features.values
        )


def _train(
    model: QualityModel,
    features: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    steps: int,
) -> None:
    """Minimise the weighted cross-entropy with AdaGrad, updating only the columns present in each mini-batch."""
    grad_sq_sums = np.full_like(model.parameters, 1e-4)
    bias_grad_sq_sum = 1e-4
    for start in np.resize(np.arange(0, features.height, _BATCH_ROWS), steps):
        batch, rows = features.part(start, start + _BATCH_ROWS), slice(
            start, start + _BATCH_ROWS
        )
        errors = (
            (sigmoid(model.margins(batch)) - labels[rows])
            * weights[rows]
            / (weights.mean() * _BATCH_ROWS)
        )
        columns, inverse_indices = np.unique(batch.columns, return_inverse=True)
        gradient = np.array(
            [
                np.bincount(inverse_indices, partials)
                for partials in model.slopes(batch) * errors[batch.rows]
            ]
        )
        gradient += _DECAY * model.parameters[:, columns]
        grad_sq_sums[:, columns] += gradient**2
        model.parameters[:, columns] -= (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[:, columns])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)


def _build_input_columns(
    schema: StructType, metadata: Sequence[str], prefix: str = ""
) -> list[Column]:
    """Return the text column and a hash per metadata column. Numbers are log2-bucketed and null is its own category."""
    inputs = [to_utf8_bytes(f"{prefix}text")]
    for name in metadata:
        value = col(prefix + name)
        if isinstance(schema[name].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        inputs.append(xxhash64(lit(name), value))
    return inputs


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    examples_per_label: int = 5000,
    hash_bits: int = 18,
    rank: int = 8,
    steps: int = 240,
) -> QualityModel:
    """Fit a quality model on at most ``examples_per_label`` documents per ``label``: 1 for good, 0 for poor.

    ``metadata`` lists additional columns of ``docs`` to use as features. Other label values, including null, are
    ignored. With no training examples, the model scores every document 0.5.
    """
    valid_labels = labels.where(col("label").isin(0, 1))
    examples = sample_per_label(
        docs.select("doc_id", "text", *metadata), valid_labels, examples_per_label
    )
    featurizer = Featurizer(hash_bits)
    features, targets, weights = collect_features(
        examples, featurizer, *_build_input_columns(docs.schema, metadata, "doc.")
    )

    parameters = np.zeros(
        (1 + rank, featurizer.hashed_columns + NUM_TEXT_STATISTICS), np.float32
    )
    if not features.height:
        return QualityModel(
            hash_bits,
            metadata,
            np.zeros(NUM_TEXT_STATISTICS),
            np.ones(NUM_TEXT_STATISTICS),
            parameters,
            0.0,
        )
    active_columns = np.unique(features.columns)
    parameters[1:, active_columns] = np.random.default_rng(0).normal(
        0, 0.01, (rank, len(active_columns))
    )
    statistics = features.values[features.columns >= featurizer.hashed_columns].reshape(
        -1, NUM_TEXT_STATISTICS
    )
    log_odds = np.log((weights @ targets + 0.5) / (weights @ (1 - targets) + 0.5))
    model = QualityModel(
        hash_bits,
        metadata,
        statistics.mean(0),
        statistics.std(0) + 0.01,
        parameters,
        log_odds,
    )
    _train(model, model.standardized(features), targets, weights, steps)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with each document's predicted probability of good quality.

    Null text is scored as empty text, long texts are not truncated, and duplicate rows are preserved with identical
    scores. Other columns pass through, but an existing ``output_col`` is replaced.
    """
    shared_state = share(docs.sparkSession, (model, Featurizer(model.hash_bits)))

    def score_chunk(*chunk: pa.Array) -> pa.Array:
        quality_model, featurizer = shared_state.value
        return pa.array(
            sigmoid(
                quality_model.margins(quality_model.standardized(featurizer(*chunk)))
            )
        )

    return docs.withColumn(
        output_col,
        map_chunks(
            score_chunk, "double", *_build_input_columns(docs.schema, model.metadata)
        ),
    )
