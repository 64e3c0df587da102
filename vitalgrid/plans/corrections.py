"""Apply corrected and new chart rows to the stored hourly matrices without refitting the feature state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct

from vitalgrid.operators import binning, deliveries, staging
from vitalgrid.operators.deliveries import PRECEDENCE_COLUMNS
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.planning import run_concurrently
from vitalgrid.plans.features import (
    FeatureState,
    HourlyInputs,
    load_clean_rows,
    materialize_measurements,
)
from vitalgrid.sources.datasets import SAMPLES_PER_ROW_GROUP
from vitalgrid.sources.incremental import AppendTable, KeyedTable
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.scratch import materialize, resolve_output_folder
from vitalgrid.sources.tables import SourceFolder

_INITIAL_LOAD_ID = "first-load"
_READING_DDL = (
    "row_id bigint, line struct<delivered_at: timestamp_ntz, file_name: string, line_no: bigint, line_id: bigint>, "
    "hadm_id bigint, concept string, hour_bin int, mean_value double, readings bigint"
)
_SAMPLE_DDL = (
    "hadm_id bigint, label int, delivered_readings bigint, sequence array<array<float>>"
)


def _newest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each chart row, ordered by ``line``. A null ``line`` has the lowest precedence."""
    latest_version = F.max(struct(*versions.drop("row_id").columns))
    return (
        versions.groupBy("row_id")
        .agg(latest_version.alias("newest"))
        .select("row_id", "newest.*")
    )


class _CorrectableDataset:
    """Hourly matrices, stored with the cleaned per-row readings needed to rebuild them.

    A line that fails cleaning is stored as a tombstone (a row without a reading), so an older line that arrives later
    cannot restore the reading. An admission with no remaining readings is stored as a tombstone without a matrix.
    """

    def __init__(self, source: SourceFolder, folder: str):
        self._source = source
        self._folder = folder
        spark = source.spark
        self._labels = staging.labels(source.table("admissions"))
        self._readings = KeyedTable(
            spark, f"{folder}/readings", _READING_DDL, ["row_id"]
        )
        self._touched = AppendTable(spark, f"{folder}/touched", "hadm_id bigint")
        self._samples = KeyedTable(
            spark, f"{folder}/rows", _SAMPLE_DDL, ["hadm_id"], SAMPLES_PER_ROW_GROUP
        )

    def rows(self) -> DataFrame:
        return self._samples.read().where(col("label").isNotNull())

    def load(self) -> None:
        """Fit the feature state on the chart table and store it with all readings and matrices."""
        measurements = materialize_measurements(load_clean_rows(self._source), "row_id")
        initial_readings = binning.aggregate_hourly_cells(
            measurements, "row_id"
        ).withColumn("line", lit(None))

        def store_matrices() -> None:
            inputs = HourlyInputs.of_stored(measurements)
            state = FeatureState(inputs.fit())
            state.save(self._source.spark, self._folder)
            labelled = inputs.series.join(self._labels, "hadm_id")
            self._samples.upsert(
                state.build(labelled).withColumn("delivered_readings", expr("0L")),
                _INITIAL_LOAD_ID,
            )

        def store_readings() -> None:
            self._readings.merge(
                initial_readings.to(self._readings.schema), _newest, _INITIAL_LOAD_ID
            )

        run_concurrently(self._source.spark, store_matrices, store_readings)

    def correct(self, lines: DataFrame, fingerprint: str) -> None:
        """Apply raw chart lines. Affected admissions are recorded first so that an interrupted run can be resumed."""
        applied_ids = self._readings.change_ids()
        if not any(
            applied_id.endswith(f"-{fingerprint}") for applied_id in applied_ids
        ):
            change_id = f"{len(applied_ids)}-{fingerprint}"
            updates = self._readings_in(lines)
            self._touched.append(self._admissions_changed_by(updates), change_id)
            self._readings.merge(updates, _newest, change_id)
        for applied_id in self._readings.change_ids():
            if not self._samples.has_change(applied_id):
                self._samples.upsert(
                    self._rebuilt(self._touched.rows_of_change(applied_id)), applied_id
                )

    def _readings_in(self, lines: DataFrame) -> DataFrame:
        accepted = deliveries.parse_accepted_lines(
            lines, deliveries.parse_file_headers(lines)
        )
        latest = materialize(deliveries.newest_versions(accepted))
        chart_rows = latest.withColumn("valuenum", col("valuenum").cast("string"))
        readings = binning.aggregate_hourly_cells(
            load_clean_rows(self._source, chart_rows), "row_id"
        )
        return materialize(
            latest.select("row_id", struct(*PRECEDENCE_COLUMNS).alias("line")).join(
                readings, "row_id", "left"
            )
        )

    def _admissions_changed_by(self, updates: DataFrame) -> DataFrame:
        stored = self._readings.read(touching=updates.select("row_id"))
        joined = updates.join(
            stored.selectExpr("row_id", "line AS old_line", "hadm_id AS old_id"),
            "row_id",
            "left",
        )
        newer_rows = joined.where(
            col("old_line").isNull() | (col("line") > col("old_line"))
        )
        return (
            newer_rows.select(explode(array("hadm_id", "old_id")).alias("hadm_id"))
            .dropna()
            .distinct()
        )

    def _rebuilt(self, affected_ids: DataFrame) -> DataFrame:
        state = FeatureState.load(self._source.spark, self._folder)
        readings = self._readings.read().where(
            col("concept").isin([column.concept for column in state.hourly])
        )
        delivered_count = count("line").alias("delivered")
        cells = materialize(
            binning.pool_cells(
                lookup_join(readings, affected_ids, ["hadm_id"], "left_semi"),
                delivered_count,
            )
        )
        counts = cells.groupBy("hadm_id").agg(
            F.sum("delivered").alias("delivered_readings")
        )
        labelled = counts.join(self._labels, "hadm_id")
        samples = state.build(
            binning.build_admission_series(cells)
            .drop("readings")
            .join(labelled, "hadm_id")
        )
        return samples.unionByName(
            affected_ids.join(labelled, "hadm_id", "left_anti"),
            allowMissingColumns=True,
        )


def correct_stored_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply follow-up files to the stored hourly matrices, rebuilding only the affected admissions.

    The first run builds the dataset from ``chartevents`` and stores it with its feature state. The state is never
    refitted, so trained models stay valid. Applying files is idempotent and order-independent. ``delivered_readings``
    counts the readings in a matrix that came from follow-up files.
    """
    source = SourceFolder(spark, source_dir)
    output = VersionedOutput(
        spark, f"{resolve_output_folder(spark, output_dir)}/corrected_dataset"
    )
    if not any(output.finished()):
        with output.new_version() as version:
            _CorrectableDataset(source, version.path).load()
    dataset = _CorrectableDataset(source, output.current().path)
    dataset.correct(source.table("chart_lines"), source.fingerprint("chart_lines"))
    return dataset.rows()
