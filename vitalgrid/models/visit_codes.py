"""MLlib logistic regression that predicts a patient's label from the codes present in any of their visits."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, flatten, lit

from vitalgrid.models.base import check_loss

RIDGE = 30.0


def _with_codes(dataset: DataFrame) -> DataFrame:
    return dataset.withColumn("codes", flatten("sequence").cast("array<string>"))


def fit(
    dataset: DataFrame, vocabulary_size: int, l2_penalty: float = RIDGE
) -> PipelineModel | None:
    """Fit a model on ``(label, sequence)`` rows, with one binary feature per code. Return None for an empty dataset.

    ``l2_penalty / 2`` times each squared weight is added to the summed loss, so regularization weakens as the sample
    count grows.
    """
    num_samples = dataset.count()
    if not num_samples:
        return None
    training_data = _with_codes(dataset)
    vectorizer = CountVectorizer(
        inputCol="codes", outputCol="features", vocabSize=vocabulary_size, binary=True
    )
    vectorizer_model = vectorizer.fit(training_data)
    estimator = LogisticRegression(
        family="binomial",
        regParam=l2_penalty / num_samples,
        standardization=False,
        tol=1e-4,
    )
    classifier = estimator.fit(vectorizer_model.transform(training_data))
    for loss in classifier.summary.objectiveHistory:
        check_loss(loss)
    return PipelineModel([vectorizer_model, classifier])


def score(dataset: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace ``sequence`` with ``score`` and ``prediction``. If ``model`` is None, every score is 0.5."""
    passthrough_columns = dataset.drop("sequence").columns
    if model is None:
        scored = dataset.select(*passthrough_columns, lit(0.5).alias("score"))
    else:
        scored = model.transform(_with_codes(dataset)).select(
            *passthrough_columns, vector_to_array("probability")[1].alias("score")
        )
    return scored.withColumn("prediction", (col("score") > 0.5).cast("int"))
