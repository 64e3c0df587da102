"""Jobs that score admissions with a pretrained GRU or a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from vitalgrid.models import recurrent
from vitalgrid.models.base import score_matrices
from vitalgrid.models.courses import score_courses
from vitalgrid.models.layers import Layers, read_layers
from vitalgrid.models.logistic import PooledLogistic
from vitalgrid.operators import binning, cleaning, matrices, staging
from vitalgrid.plans.datasets import fit_variant, build_split_samples
from vitalgrid.plans.experiment import SCORES_DDL, Experiment, SavedModel, training_set
from vitalgrid.plans.features import (
    TEMPORAL_AND_STATIC,
    TEMPORAL_ONLY,
    FeatureState,
    HourlyInputs,
    SourceFeatures,
    load_clean_rows,
    cohort,
    materialize_measurements,
)
from vitalgrid.plans.training import train_folder_samples
from vitalgrid.sources.outputs import save_table
from vitalgrid.sources.schemas import TABLES
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.small_tables import create_small_table
from vitalgrid.sources.tables import SourceFolder, TableSource


def load_pretrained_network(
    source: TableSource, model_name: str, state: FeatureState
) -> Layers:
    """Load a model from the ``gru_weights`` table, raising if ``state.width`` exceeds its input size."""
    layers = read_layers(source.table("gru_weights"), model_name)
    recurrent.check_width(layers, state.width)
    return layers


def gru_scores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every labelled hourly matrix with the pretrained GRU and save the scores."""
    source = SourceFolder(spark, source_dir)
    dataset = fit_variant(source, TEMPORAL_ONLY)
    scored = score_matrices(
        dataset.runs,
        recurrent.Recurrent(),
        load_pretrained_network(source, TEMPORAL_ONLY, dataset.state),
    )
    scores = scored.select("hadm_id", "label", "logit_0", "logit_1", "score")
    return save_table(scores, f"{resolve_output_folder(spark, output_dir)}/gru_scores")


def gru_scores_by_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every combined matrix at each of its 48 hourly time steps with the pretrained GRU."""
    source = SourceFolder(spark, source_dir)
    dataset = fit_variant(source, TEMPORAL_AND_STATIC)
    return recurrent.scores_by_length(
        dataset.runs,
        load_pretrained_network(source, TEMPORAL_AND_STATIC, dataset.state),
    )


def score_whole_admissions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each admission, labelled or not, at the last hour of its full time series, and save the scores.

    ``length`` is the number of hours from hour 0 through the last valid reading. The feature state is fitted on the
    first 48 hours, as the pretrained GRU expects.
    """
    source = SourceFolder(spark, source_dir)
    rules = source.table("item_rules")
    outcomes = SourceFeatures(source).outcomes()
    binned = staging.bin_chart(
        source.table("chartevents"), rules, cohort(source)
    ).where(col("hour_bin") >= 0)
    measurements = materialize_measurements(cleaning.clean_readings(binned, rules))
    state = FeatureState(
        HourlyInputs.of_stored(
            measurements.where(staging.in_observation_window(col("hour_bin")))
        ).fit()
    )

    cells = matrices.scaled_cells(
        binning.compute_binned_means(measurements, binning.CELL_KEYS), state.hourly
    )
    fill_means = [column.fill_mean for column in state.hourly]
    scored = score_courses(
        cells, load_pretrained_network(source, TEMPORAL_ONLY, state), fill_means
    )
    scores = scored.join(outcomes, "hadm_id").select(
        "hadm_id", "label", "length", "logit_0", "logit_1", "score"
    )
    return save_table(
        scores, f"{resolve_output_folder(spark, output_dir)}/whole_admission_scores"
    )


def score_admissions(
    spark: SparkSession,
    source_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    skip_folder: str | None = None,
) -> DataFrame:
    """Score the cohort from its raw chart rows with a saved model, without refitting, and save the scores."""
    source = SourceFolder(spark, source_dir)
    model = SavedModel.load(spark, model_dir)
    features = SourceFeatures(source)
    clean_df = load_clean_rows(
        source,
        only=None if skip_folder is None else ~col("folder").eqNullSafe(skip_folder),
    )
    # Conform to the full schema, since new admissions may lack the outcome and folder columns.
    admissions = source.table("admissions").to(
        StructType.fromDDL(TABLES["admissions"].ddl)
    )
    series = binning.build_admission_series(binning.aggregate_hourly_cells(clean_df))
    samples = build_split_samples(staging.outcomes(admissions), series, model.state)
    scores = model.score(samples, features).select(
        "hadm_id", "split", "label", "score", "prediction"
    )
    return save_table(scores, f"{resolve_output_folder(spark, output_dir)}/scores")


def saved_model_scores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model on the train folder, then reload it to score all other admissions."""
    output_dir = resolve_output_folder(spark, output_dir)
    experiment = Experiment(f"{TEMPORAL_ONLY}-logistic-folders", PooledLogistic())
    with training_set(
        train_folder_samples(SourceFolder(spark, source_dir)), experiment.architecture
    ) as data:
        if not experiment.train(data, output_dir):
            return create_small_table(spark, [], SCORES_DDL).drop("best_epoch")
    return score_admissions(
        spark,
        source_dir,
        experiment.model_dir(output_dir),
        output_dir,
        skip_folder="train",
    )
