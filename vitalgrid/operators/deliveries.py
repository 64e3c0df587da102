"""Parse incremental chart files that arrive as raw CSV lines, each file with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from vitalgrid.functions.arrays import array_literal
from vitalgrid.functions.parsing import (
    split_csv_line,
    is_integer,
    to_id,
    to_number,
    to_time,
    unquote,
)
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.planning import with_column_evaluated_once

CHART_VALUE_COLUMNS = ("hadm_id", "itemid", "charttime", "valuenum")
# When deduplicating the lines for a chart row, keep the one that sorts highest on these columns.
PRECEDENCE_COLUMNS = ("delivered_at", "file_name", "line_no", "line_id")
VERSIONED_ROW_DDL = (
    "row_id bigint, hadm_id bigint, itemid string, charttime timestamp_ntz, valuenum double, "
    "delivered_at timestamp_ntz, file_name string, line_no bigint, line_id bigint"
)
REJECTED_DDL = (
    "line_id bigint, file_name string, line_no bigint, reason string, line_text string"
)

_COLUMN_PARSERS = {
    "row_id": to_id,
    "hadm_id": to_id,
    "itemid": lambda text: text,
    "charttime": to_time,
    "valuenum": to_number,
}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line, its lowercase column ``names``, and the ``positions`` of the chart columns."""
    headers = (
        lines.where(col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min("line_text").alias("header_text"))
    )
    names = transform(
        split_csv_line(col("header_text")), lambda name: lower(unquote(name))
    )
    positions = transform(
        array_literal(_COLUMN_PARSERS, "string"),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    return headers.withColumn("names", names).withColumn("positions", positions)


def _split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each data line to its file's header and split it into ``fields``."""
    data_lines = lookup_join(
        lines.where(col("line_no") > 1), headers, ["file_name"], "left"
    )
    return with_column_evaluated_once(
        data_lines, "fields", split_csv_line(col("line_text"))
    )


def _get_field_text(position: Column) -> Column:
    return unquote(get("fields", position))


def _format_rejection_reason() -> Column:
    text = col("line_text")
    return (
        when(text == "", "blank")
        .when(text == col("header_text"), "repeated_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(~array_size("fields").eqNullSafe(array_size("names")), "field_count")
    )


def _rejection_reason() -> Column:
    row_id = to_id(
        _get_field_text(col("positions")[list(_COLUMN_PARSERS).index("row_id")])
    )
    return _format_rejection_reason().when(row_id.isNull(), "bad_row_id")


def parse_accepted_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse valid lines into typed chart rows with their ``PRECEDENCE_COLUMNS``. Unparseable values become null."""
    accepted = _split_lines(lines, headers).where(_rejection_reason().isNull())
    values = [
        parser(col("texts")[index]).alias(name)
        for index, (name, parser) in enumerate(_COLUMN_PARSERS.items())
    ]
    return with_column_evaluated_once(
        accepted, "texts", transform("positions", _get_field_text)
    ).select(*values, *PRECEDENCE_COLUMNS)


def get_rejected_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, unchanged, with the first ``reason`` that applies."""
    classified = _split_lines(lines, headers).withColumn("reason", _rejection_reason())
    return classified.where(col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "line_text"
    )


def newest_versions(rows: DataFrame, *extra: Column) -> DataFrame:
    """Deduplicate by ``row_id``, keeping the latest version; ``extra`` adds aggregations.

    A version that did not come from a delivery has the lowest precedence.
    """
    latest = rows.groupBy("row_id").agg(
        F.max(struct(*PRECEDENCE_COLUMNS, *CHART_VALUE_COLUMNS)).alias("newest"), *extra
    )
    return latest.select("*", "newest.*").drop("newest")


def column_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count the non-null values in each column of each file, and infer the narrowest type that fits them all."""
    well_formed_lines = _split_lines(lines, headers).where(
        _format_rejection_reason().isNull()
    )
    fields = well_formed_lines.select(
        "file_name", posexplode("fields").alias("position", "field")
    )
    text = col("text")
    non_null_fields = with_column_evaluated_once(
        fields, "text", unquote(col("field"))
    ).where(text.isNotNull())
    field_type = (
        when(is_integer(text), "bigint")
        .when(to_number(text, outer_spaces=False).isNotNull(), "double")
        .when(to_time(text).isNotNull(), "timestamp")
        .otherwise("string")
    )
    column_stats = (
        non_null_fields.groupBy("file_name", "position", field_type.alias("kind"))
        .count()
        .groupBy("file_name", "position")
        .agg(
            F.sum("count").alias("filled"),
            sort_array(collect_list("kind")).alias("kinds"),
        )
    )
    types = col("kinds")
    common_type = when(size(types) == 1, types[0]).when(
        types == lit(["bigint", "double"]), "double"
    )
    header_columns = headers.select(
        "file_name", posexplode("names").alias("position", "column_name")
    )
    return header_columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce("filled", lit(0)).alias("filled"),
        common_type.otherwise("string").alias("inferred_type"),
    )
