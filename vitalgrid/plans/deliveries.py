"""Incrementally load chart rows that arrive after the main export: follow-up files and late-arriving rows.

Each stored row has an ``origin``: ``kept`` from the initial load, or ``updated`` or ``inserted`` afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, make_dt_interval, when

from vitalgrid.functions.parsing import to_number
from vitalgrid.operators import binning, deliveries
from vitalgrid.plans.features import load_clean_rows
from vitalgrid.sources.incremental import AppendTable, KeyedTable
from vitalgrid.sources.outputs import VersionedOutput, save_table
from vitalgrid.sources.scratch import materialize, resolve_output_folder
from vitalgrid.sources.tables import LISTING_DDL, SourceFolder

LATE_AFTER_HOURS = 24
_INITIAL_LOAD_ID = "first-load"


def _load_lines_and_headers(source: SourceFolder) -> tuple[DataFrame, DataFrame]:
    lines = source.table("chart_lines")
    return lines, deliveries.parse_file_headers(lines)


def _merged_origin() -> Column:
    """Return an aggregate expression that derives a key's ``origin`` from its incoming row and any stored row."""
    all_inserted, all_kept = (
        bool_and(col("origin") == origin) for origin in ("inserted", "kept")
    )
    return (
        when(all_inserted, "inserted")
        .when(all_kept, "kept")
        .otherwise("updated")
        .alias("origin")
    )


def parse_chart_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw chart lines using each file's header and store the typed rows. Malformed input never fails the job."""
    accepted = deliveries.parse_accepted_lines(
        *_load_lines_and_headers(SourceFolder(spark, source_dir))
    )
    typed_rows = accepted.select("line_id", "row_id", *deliveries.CHART_VALUE_COLUMNS)
    return save_table(
        typed_rows, f"{resolve_output_folder(spark, output_dir)}/parsed_chart_lines"
    )


def quarantine_chart_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw chart lines that cannot be loaded, with their file name, line number and rejection reason."""
    rejected = deliveries.get_rejected_lines(
        *_load_lines_and_headers(SourceFolder(spark, source_dir))
    )
    return save_table(
        rejected, f"{resolve_output_folder(spark, output_dir)}/quarantined_chart_lines"
    )


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column types of each raw file to reveal schema mismatches between files."""
    return deliveries.column_types(
        *_load_lines_and_headers(SourceFolder(spark, source_dir))
    )


def merge_chart_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and new chart rows from follow-up files into the stored chart table.

    The first run loads the table from ``chartevents``. Each row records its source line, so merges are idempotent
    and order-independent, and an older line never overwrites a newer one.
    """
    source = SourceFolder(spark, source_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/chart"
    chart = KeyedTable(
        spark, path, f"{deliveries.VERSIONED_ROW_DDL}, origin string", ["row_id"]
    )
    changes = deliveries.newest_versions(
        deliveries.parse_accepted_lines(*_load_lines_and_headers(source))
    )

    def deduplicate(versions: DataFrame) -> DataFrame:
        return deliveries.newest_versions(versions, _merged_origin())

    if not chart.has_change(_INITIAL_LOAD_ID):
        initial_rows = source.table("chartevents").withColumn(
            "valuenum", to_number(col("valuenum"))
        )
        distinct_rows = initial_rows.select(
            "row_id", *deliveries.CHART_VALUE_COLUMNS
        ).distinct()
        null_precedence = {
            name: lit(None).cast(changes.schema[name].dataType)
            for name in deliveries.PRECEDENCE_COLUMNS
        }
        chart.merge(
            distinct_rows.withColumns({**null_precedence, "origin": lit("kept")}),
            deduplicate,
            _INITIAL_LOAD_ID,
        )

    chart.merge(
        changes.withColumn("origin", lit("inserted")),
        deduplicate,
        source.fingerprint("chart_lines"),
    )
    return chart.read().select("row_id", *deliveries.CHART_VALUE_COLUMNS, "origin")


class _IncrementalHourlyMeans:
    """Incrementally maintained hourly means, with a log of the chart files ingested by each refresh."""

    def __init__(self, source: SourceFolder, folder: str):
        self._source = source
        self._files = AppendTable(source.spark, f"{folder}/files", LISTING_DDL)
        self.cells = KeyedTable(
            source.spark,
            f"{folder}/rows",
            f"{binning.CELL_DDL}, origin string",
            binning.CELL_KEYS,
        )

    def rests_on(self, listing: DataFrame) -> bool:
        """Return whether every previously ingested file is present and unchanged in ``listing``."""
        return self._files.read().subtract(listing).isEmpty()

    def take_in(self, listing: DataFrame) -> None:
        """Ingest new files. They are logged first so that an interrupted refresh can be resumed."""
        new_files = listing.subtract(self._files.read())
        if not new_files.isEmpty():
            self._files.append(
                new_files, f"refresh-{len(self._files.change_ids()) + 1}"
            )
        for refresh_id in self._files.change_ids():
            if not self.cells.has_change(f"{refresh_id}-late"):
                self._fold_in(refresh_id)

    def _fold_in(self, refresh_id: str) -> None:
        paths = [file.path for file in self._files.rows_of_change(refresh_id).collect()]
        late_cutoff = col("charttime") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
        origin = when(col("storetime") > late_cutoff, "inserted").otherwise("kept")
        clean_rows = load_clean_rows(
            self._source, self._source.rows_in("chartevents", paths)
        ).withColumn("origin", origin)
        cells = materialize(binning.aggregate_hourly_cells(clean_rows, "origin"))
        for arrival_status, origin in (("on-time", "kept"), ("late", "inserted")):
            self.cells.merge(
                cells.where(col("origin") == origin),
                lambda partial_cells: binning.pool_cells(
                    partial_cells, _merged_origin()
                ),
                f"{refresh_id}-{arrival_status}",
            )


def refresh_hourly_means(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge chart rows, including those recorded more than a day late, into the stored hourly means.

    Each run reads only new chart files and merges their on-time rows before their late rows. A cell is ``kept`` if all
    its rows were on time, ``inserted`` if all were late, and ``updated`` otherwise. A change to a previously ingested
    chart file or another input table triggers a full rebuild, so the means always match ``hourly_means``.
    """
    source = SourceFolder(spark, source_dir)
    output = VersionedOutput(
        spark, f"{resolve_output_folder(spark, output_dir)}/refreshed_hourly_means"
    )
    listing = source.listing("chartevents")
    lookup_fingerprint = source.fingerprint("item_rules", "admissions", "icustays")
    previous_version = next(output.finished(), None)
    means = previous_version and _IncrementalHourlyMeans(source, previous_version.path)
    if (
        means
        and previous_version.label == lookup_fingerprint
        and means.rests_on(listing)
    ):
        means.take_in(listing)
    else:
        with output.new_version(lookup_fingerprint) as version:
            means = _IncrementalHourlyMeans(source, version.path)
            means.take_in(listing)
    return means.cells.read()
