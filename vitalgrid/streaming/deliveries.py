"""Maintain the latest version of each chart row from a stream of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalgrid.operators import deliveries
from vitalgrid.operators.joins import lookup_join
from vitalgrid.sources.incremental import AppendTable, KeyedTable
from vitalgrid.sources.schemas import TABLES
from vitalgrid.sources.scratch import resolve_output_folder
from vitalgrid.sources.tables import SourceFolder
from vitalgrid.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def open_quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Open the table of lines rejected by ``stream_merge_deliveries``."""
    return AppendTable(
        spark, f"{output_dir}/live_deliveries/quarantine", deliveries.REJECTED_DDL
    )


def _filter_by_header_files(
    lines_df: DataFrame, header_lines_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(
        lines_df, header_lines_df.select("file_name"), ["file_name"], how
    )


def stream_merge_deliveries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load raw chart lines as they arrive: upsert the accepted ones and quarantine the rest.

    Lines that arrive before their file's header are buffered and loaded in the micro-batch containing the header.
    """
    source = SourceFolder(spark, source_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    job_dir = f"{output_dir}/live_deliveries"
    chart_table = KeyedTable(
        spark, f"{job_dir}/rows", deliveries.VERSIONED_ROW_DDL, ["row_id"]
    )
    header_table = AppendTable(
        spark, f"{job_dir}/header_lines", TABLES["chart_lines"].ddl
    )
    buffer_table = AppendTable(
        spark, f"{job_dir}/early_lines", TABLES["chart_lines"].ddl
    )
    quarantine_table = open_quarantine_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        header_table.append(batch_df.where(col("line_no") == 1), change_id)
        all_headers_df = header_table.read()
        new_headers_df = header_table.rows_of_change(change_id)
        ready_df = _filter_by_header_files(batch_df, all_headers_df).unionByName(
            _filter_by_header_files(buffer_table.read(), new_headers_df)
        )
        buffer_table.append(
            _filter_by_header_files(batch_df, all_headers_df, "left_anti"), change_id
        )

        parsed_headers = deliveries.parse_file_headers(all_headers_df)
        quarantine_table.append(
            deliveries.get_rejected_lines(ready_df, parsed_headers), change_id
        )
        changes_df = deliveries.newest_versions(
            deliveries.parse_accepted_lines(ready_df, parsed_headers)
        )
        chart_table.merge(changes_df, deliveries.newest_versions, change_id)

    run_stream(
        source.stream("chart_lines", pace.max_batch_bytes),
        process_batch,
        f"{job_dir}/checkpoint",
        pace,
    )
    return chart_table.read().select(
        "row_id", "line_id", *deliveries.CHART_VALUE_COLUMNS
    )
