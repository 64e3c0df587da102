"""Build datasets of labelled 48-hour matrices and store them with their fitted feature state."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vitalgrid.functions.arrays import array_literal
from vitalgrid.operators import cleaning, matrices, sparse, staging
from vitalgrid.operators.matrices import MatrixColumn
from vitalgrid.operators.planning import run_concurrently
from vitalgrid.plans.features import (
    FEATURE_STORE,
    TEMPORAL_AND_STATIC,
    TEMPORAL_ONLY,
    VARIANTS,
    FeatureState,
    HourlyInputs,
    SourceFeatures,
    load_clean_rows,
    fit_static,
    load_staged_rows,
    get_train_admission_ids,
)
from vitalgrid.plans.staging import stage_chart_events
from vitalgrid.sources.datasets import load_dataset, new_dataset_version, write_rows
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.scratch import materialize, resolve_output_folder
from vitalgrid.sources.tables import SourceFolder, TableSource


class Dataset(NamedTuple):
    """Sparse samples and the fitted feature state used to build their matrices."""

    sparse: DataFrame
    state: FeatureState

    def densify(self, sparse_rows: DataFrame) -> DataFrame:
        """Replace ``series`` and the optional ``static`` column with the dense ``sequence`` matrix."""
        return matrices.build_matrices(sparse_rows, self.state.hourly)

    @property
    def rows(self) -> DataFrame:
        """The dense samples as ``(hadm_id, label, sequence)``."""
        return self.densify(self.sparse)

    @property
    def runs(self) -> DataFrame:
        """The same samples as ``rows``, with each matrix run-length encoded for scoring."""
        return matrices.build_matrices(self.sparse, self.state.hourly, as_runs=True)

    def store(self, output_dir: str | None, name: str) -> DataFrame:
        """Overwrite the named dataset and return the stored rows."""
        spark = self.rows.sparkSession
        with new_dataset_version(
            spark, resolve_output_folder(spark, output_dir), name
        ) as version:
            write_tasks = partial(write_rows, self.rows, version), partial(
                self.state.save, spark, version.path
            )
            stored, _ = run_concurrently(spark, *write_tasks)
        return stored


def fit_variants(
    source: TableSource,
    clean_rows: DataFrame,
    variants: Sequence[str],
    exact: bool = True,
) -> list[Dataset]:
    """Fit each variant on all admissions in a single pass over ``clean_rows``."""
    features = SourceFeatures(source)
    labels = staging.labels(source.table("admissions"))

    def fit_hourly_features() -> tuple[DataFrame, list[MatrixColumn]]:
        inputs = HourlyInputs.of(clean_rows)
        return inputs.series, inputs.fit(exact=exact)

    def fit_static_features(variant: str) -> tuple[DataFrame, FeatureState]:
        state = fit_static(variant, features)
        return materialize(state.add_static(labels, features)), state

    (series, columns), *static_results = run_concurrently(
        source.spark,
        fit_hourly_features,
        *[partial(fit_static_features, v) for v in variants],
    )
    return [
        Dataset(series.join(labelled, "hadm_id"), state.with_hourly(columns))
        for labelled, state in static_results
    ]


def fit_variant(source: TableSource, variant: str, exact: bool = True) -> Dataset:
    """Fit a single variant on the full chart table."""
    return fit_variants(source, load_clean_rows(source), [variant], exact)[0]


def temporal_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store each labelled admission's matrix of cleaned, scaled and gap-filled measurements."""
    return fit_variant(SourceFolder(spark, source_dir), TEMPORAL_ONLY).store(
        output_dir, TEMPORAL_ONLY
    )


def combined_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the hourly matrices with 25 prior-diagnosis flags and 4 demographic codes appended."""
    return fit_variant(SourceFolder(spark, source_dir), TEMPORAL_AND_STATIC).store(
        output_dir, TEMPORAL_AND_STATIC
    )


def approx_temporal_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the hourly matrices scaled by approximate percentiles, which are returned with every row."""
    dataset = fit_variant(SourceFolder(spark, source_dir), TEMPORAL_ONLY, exact=False)
    q05 = array_literal(
        (column.q05 for column in dataset.state.hourly), "double"
    ).alias("q05")
    q95 = array_literal(
        (column.q95 for column in dataset.state.hourly), "double"
    ).alias("q95")
    return dataset.store(output_dir, "temporal_only_estimated").select(
        "hadm_id", "label", q05, q95, "sequence"
    )


def legacy_temporal_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the hourly matrices under the looser legacy cleaning rules, to compare with older results."""
    source = SourceFolder(spark, source_dir)
    clean_rows = cleaning.clean_readings(
        load_staged_rows(source), cleaning.to_legacy_rules(source.table("item_rules"))
    )
    return fit_variants(source, clean_rows, [TEMPORAL_ONLY])[0].store(
        output_dir, "temporal_only_legacy"
    )


def sparse_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the combined matrices in sparse format. The version is committed only if every matrix round-trips."""
    dataset = fit_variant(SourceFolder(spark, source_dir), TEMPORAL_AND_STATIC)
    with new_dataset_version(
        spark, resolve_output_folder(spark, output_dir), "temporal_and_static_sparse"
    ) as version:
        dataset.state.save(spark, version.path)
        stored = write_rows(
            sparse.to_sparse(dataset.rows, dataset.state.width), version
        )
        sparse.to_dense(stored).write.format("noop").mode("append").save()
    return stored.drop("checksum")


def store_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unfitted features and labels to the feature store and return each admission's stored series.

    The training jobs then accept ``output_dir`` in place of the source folder, for any variant and any split.
    """
    with VersionedOutput(
        spark, f"{resolve_output_folder(spark, output_dir)}/{FEATURE_STORE}"
    ).new_version() as version:
        stored = SourceFeatures(SourceFolder(spark, source_dir)).store(version.path)
    return stored.table("series")


def build_split_samples(
    outcomes: DataFrame, series: DataFrame, state: FeatureState
) -> DataFrame:
    """Return ``(hadm_id, split, label, series)`` for the admissions in ``outcomes`` with at least one fitted concept."""
    eligible_series = series.where(matrices.has_any_column(state.hourly))
    return eligible_series.join(outcomes, "hadm_id").select(
        "hadm_id", col("folder").alias("split"), "label", "series"
    )


def train_fitted_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature state on the train folder only, then build every split from the saved state."""
    features = SourceFeatures(SourceFolder(spark, source_dir))
    train_ids = get_train_admission_ids(features)
    inputs = features.hourly()
    with new_dataset_version(
        spark, resolve_output_folder(spark, output_dir), "temporal_only_train_fitted"
    ) as version:
        FeatureState(inputs.fit(train_ids)).save(spark, version.path)
        state = FeatureState.load(spark, version.path)
        labelled = build_split_samples(features.outcomes(), inputs.series, state).where(
            col("label").isNotNull()
        )
        # A partitioned write sorts by split, which is cheaper while the rows are still sparse.
        dense_rows = state.build(labelled.sortWithinPartitions("split"))
        stored = write_rows(dense_rows, version, partition_by="split")
    return stored


def store_variants(source: TableSource, clean_rows: DataFrame, output_dir: str) -> None:
    """Fit and store both dataset variants in a single pass over ``clean_rows``."""
    for variant, dataset in zip(VARIANTS, fit_variants(source, clean_rows, VARIANTS)):
        dataset.store(output_dir, variant)


def hourly_datasets_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store both dataset variants from a folder of exports, resuming from any completed staging output."""
    output_dir = resolve_output_folder(spark, output_dir)
    source = SourceFolder(spark, source_dir)
    staged = stage_chart_events(spark, source_dir, output_dir, resume=True)
    store_variants(
        source, cleaning.clean_readings(staged, source.table("item_rules")), output_dir
    )
    first_variant, second_variant = (
        load_dataset(spark, output_dir, variant).select(
            lit(variant).alias("variant"), "*"
        )
        for variant in VARIANTS
    )
    return first_variant.union(second_variant)
