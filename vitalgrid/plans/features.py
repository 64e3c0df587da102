"""Feature pipeline shared by the hourly jobs: build series from source tables, and matrices from fitted state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from vitalgrid.operators import (
    binning,
    cleaning,
    demographics,
    history,
    matrices,
    scaling,
    staging,
)
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.matrices import MatrixColumn
from vitalgrid.operators.planning import run_concurrently
from vitalgrid.presets import HISTORY_CODES
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.scratch import materialize
from vitalgrid.sources.small_tables import read_small_table, write_small_table
from vitalgrid.sources.tables import SourceFolder, TableSource

TEMPORAL_ONLY = "temporal_only"
TEMPORAL_AND_STATIC = "temporal_and_static"
VARIANTS = (TEMPORAL_ONLY, TEMPORAL_AND_STATIC)
FEATURE_STORE = "features"

_MEASUREMENT_COLUMNS = ("hadm_id", "concept", "hour_bin", "value")
_COLUMNS_DDL = "column_no int, kind string, name string, q05 double, q95 double, fill_mean double, cuts array<int>"
_DICTIONARY_DDL = "code int, category string, used_in array<string>"


def cohort(source: TableSource) -> DataFrame:
    """Return the admissions with an ICU stay that meets the minimum length of stay."""
    return staging.cohort(source.table("admissions"), source.table("icustays"))


def load_staged_rows(
    source: TableSource, chart_df: DataFrame | None = None, only: Column | None = None
) -> DataFrame:
    """Return the cohort's concept-mapped chart rows within the observation window.

    ``chart_df`` defaults to the full chart table. ``only`` is a predicate on ``admissions`` that filters the cohort.
    """
    chart_df = source.table("chartevents") if chart_df is None else chart_df
    admissions = cohort(source) if only is None else cohort(source).where(only)
    return staging.stage_chart(chart_df, source.table("item_rules"), admissions)


def load_clean_rows(
    source: TableSource, chart_df: DataFrame | None = None, only: Column | None = None
) -> DataFrame:
    """Return the staged rows with a numeric reading in the valid range, parsed into ``value``."""
    return cleaning.clean_readings(
        load_staged_rows(source, chart_df, only), source.table("item_rules")
    )


def materialize_measurements(clean_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize only the columns needed downstream, so that fit and transform do not recompute them."""
    return materialize(clean_df.select(*extra_columns, *_MEASUREMENT_COLUMNS))


def _build_series(measurements: DataFrame) -> DataFrame:
    return binning.build_admission_series(
        binning.aggregate_hourly_cells(measurements)
    ).drop("readings")


class HourlyInputs(NamedTuple):
    """Clean measurements and unscaled per-admission series, materialized for reuse across fits and variants."""

    measurements: DataFrame
    series: DataFrame

    @classmethod
    def of(cls, clean_df: DataFrame) -> HourlyInputs:
        return cls.of_stored(materialize_measurements(clean_df))

    @classmethod
    def of_stored(cls, measurements: DataFrame) -> HourlyInputs:
        return cls(measurements, materialize(_build_series(measurements)))

    def fit(
        self, fit_ids: DataFrame | None = None, exact: bool = True
    ) -> list[MatrixColumn]:
        """Fit quantiles, imputation means and column order on all admissions, or only those in ``fit_ids``."""
        measurements, series = self
        if fit_ids is not None:
            measurements = lookup_join(measurements, fit_ids, ["hadm_id"], "left_semi")
            series = series.join(fit_ids, "hadm_id", "left_semi")
        return matrices.fit_columns(series, scaling.fit_quantiles(measurements, exact))


class Features(Protocol):
    """Interface to the model inputs before fitting, independent of dataset variant and split."""

    spark: SparkSession

    def hourly(self) -> HourlyInputs:
        """Return the cohort's measurements and series."""

    def outcomes(self) -> DataFrame:
        """Return each admission's ``label``, and its ``folder`` if the source has folders."""

    def ages(self) -> DataFrame:
        """Return the age and categorical attributes of each admission with a matching patient record."""

    def history_flags(self, codes: Sequence[str]) -> DataFrame:
        """Return each admission's prior-diagnosis ``flags`` for ``codes``."""


class SourceFeatures:
    """``Features`` computed from lazily loaded source tables."""

    def __init__(self, source: TableSource):
        self.spark, self._source = source.spark, source

    def hourly(self) -> HourlyInputs:
        return HourlyInputs.of(load_clean_rows(self._source))

    def outcomes(self) -> DataFrame:
        return staging.outcomes(self._source.table("admissions"))

    def ages(self) -> DataFrame:
        return demographics.compute_admission_ages(
            self._source.table("admissions"), self._source.table("patients")
        )

    def history_flags(self, codes: Sequence[str]) -> DataFrame:
        return history.history_flags(
            self._source.table("diagnoses_icd"), self._source.table("admissions"), codes
        )

    def store(self, folder: str) -> StoredFeatures:
        """Write all features to a new folder."""
        stored = StoredFeatures(self.spark, folder)
        static_tables = {
            "outcomes": self.outcomes(),
            "ages": self.ages(),
            "history": self.history_flags(HISTORY_CODES),
        }

        def write_hourly_tables() -> None:
            load_clean_rows(self._source).select(*_MEASUREMENT_COLUMNS).write.parquet(
                f"{folder}/measurements"
            )
            _build_series(stored.table("measurements")).write.parquet(
                f"{folder}/series"
            )

        def write_static_tables() -> None:
            write_small_table(
                self.spark, zip(HISTORY_CODES), "code string", f"{folder}/history_codes"
            )
            for name, df in static_tables.items():
                df.write.parquet(f"{folder}/{name}")

        run_concurrently(self.spark, write_hourly_tables, write_static_tables)
        return stored


class StoredFeatures:
    """``Features`` read from the output of ``SourceFeatures.store``. No source tables are required."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._folder = spark, folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._folder}/{name}")

    def hourly(self) -> HourlyInputs:
        return HourlyInputs(self.table("measurements"), self.table("series"))

    def outcomes(self) -> DataFrame:
        return self.table("outcomes")

    def ages(self) -> DataFrame:
        return self.table("ages")

    def history_flags(self, codes: Sequence[str]) -> DataFrame:
        if list(codes) != [
            row.code
            for row in read_small_table(self.spark, f"{self._folder}/history_codes")
        ]:
            raise ValueError(f"{self._folder} holds flags for other diagnoses.")
        return self.table("history")


def open_features(spark: SparkSession, folder: str) -> Features:
    """Return features from a folder's source tables, falling back to its feature store if it has no chart table."""
    source = SourceFolder(spark, folder)
    store = VersionedOutput(spark, f"{folder}/{FEATURE_STORE}")
    stored_version = None if source.has("chartevents") else next(store.finished(), None)
    return (
        StoredFeatures(spark, stored_version.path)
        if stored_version
        else SourceFeatures(source)
    )


def get_train_admission_ids(features: Features) -> DataFrame:
    """Return the ``hadm_id`` of every admission in the train folder."""
    return features.outcomes().where(col("folder") == "train").select("hadm_id")


@dataclass(frozen=True)
class FeatureState:
    """Fitted preprocessing state that transforms an admission's series into a matrix, in matrix column order."""

    hourly: Sequence[MatrixColumn] = ()
    history_codes: Sequence[str] = ()
    age_cuts: Sequence[int] = ()
    dictionary: DataFrame | None = None

    @property
    def width(self) -> int:
        """The number of columns in a matrix."""
        num_categorical = 0 if self.dictionary is None else len(demographics.ATTRIBUTES)
        return len(self.hourly) + len(self.history_codes) + num_categorical

    def with_hourly(self, columns: Sequence[MatrixColumn]) -> FeatureState:
        return replace(self, hourly=columns)

    def encoded_demographics(self, features: Features) -> DataFrame:
        """Return ``(hadm_id, features)`` for each admission with a matching patient record."""
        demographics_df = demographics.with_age_group(features.ages(), self.age_cuts)
        return demographics.encode_demographics(demographics_df, self.dictionary)

    def add_static(self, df: DataFrame, features: Features) -> DataFrame:
        """Add each admission's history flags and demographic codes as ``static``, if the state has any.

        The inner join with demographics drops admissions that have no matching patient record.
        """
        static_dfs = {}
        if self.history_codes:
            static_dfs["flags"] = features.history_flags(self.history_codes)
        if self.dictionary is not None:
            static_dfs["features"] = self.encoded_demographics(features)
        if not static_dfs:
            return df
        for static_df in static_dfs.values():
            df = df.join(static_df, "hadm_id")
        return df.withColumn("static", concat(*static_dfs).cast("array<float>")).drop(
            *static_dfs
        )

    def build(
        self, series: DataFrame, features: Features | None = None, as_runs: bool = False
    ) -> DataFrame:
        """Replace each admission's ``series`` with a ``sequence`` matrix. Only static columns need ``features``."""
        return matrices.build_matrices(
            self.add_static(series, features), self.hourly, as_runs
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``columns`` table (one row per matrix column) and, if present, the ``dictionary`` table."""
        rows = [("measurement", *column, None) for column in self.hourly]
        rows += [
            ("history", code, None, None, None, None) for code in self.history_codes
        ]
        if self.dictionary is not None:
            cuts = {"age_group": list(self.age_cuts)}
            rows += [
                ("category", name, None, None, None, cuts.get(name))
                for name in demographics.ATTRIBUTES
            ]
            self.dictionary.write.parquet(f"{folder}/dictionary")
        indexed_rows = [(column_no, *row) for column_no, row in enumerate(rows)]
        write_small_table(spark, indexed_rows, _COLUMNS_DDL, f"{folder}/columns")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureState:
        """Load the state written by ``save``."""
        rows = sorted(read_small_table(spark, f"{folder}/columns"))
        hourly = [
            MatrixColumn(row.name, row.q05, row.q95, row.fill_mean)
            for row in rows
            if row.kind == "measurement"
        ]
        matrices.validate_columns(hourly)
        state = cls(hourly, [row.name for row in rows if row.kind == "history"])
        cuts = next((row.cuts for row in rows if row.cuts is not None), None)
        if cuts is None:
            return state
        dictionary = spark.read.schema(_DICTIONARY_DDL).parquet(f"{folder}/dictionary")
        return replace(state, age_cuts=cuts, dictionary=dictionary)


def fit_demographics(
    features: Features, fit_ids: DataFrame | None = None
) -> FeatureState:
    """Fit age cut points and the category dictionary on all admissions, or only those in ``fit_ids``."""
    ages = features.ages()
    ages = materialize(
        ages if fit_ids is None else ages.join(fit_ids, "hadm_id", "left_semi")
    )
    cuts = demographics.fit_age_cuts(ages)
    dictionary = demographics.fit_dictionary(demographics.with_age_group(ages, cuts))
    return FeatureState(age_cuts=cuts, dictionary=materialize(dictionary))


def fit_static(
    variant: str, features: Features, fit_ids: DataFrame | None = None
) -> FeatureState:
    """Fit the static feature state required by the given dataset variant."""
    if variant == TEMPORAL_ONLY:
        return FeatureState()
    if variant == TEMPORAL_AND_STATIC:
        return replace(fit_demographics(features, fit_ids), history_codes=HISTORY_CODES)
    raise ValueError(
        f"Unknown variant {variant!r}; choose one of {', '.join(VARIANTS)}."
    )
