"""Split CSV files into records in parallel, with the same parsing rules regardless of file size.

A record ends at an unquoted line feed. A carriage return directly before it is stripped; any other is kept as data.
A quote opens a quoted field only at the start of a field. Each line is therefore a transition of the quote state
(inside or outside quotes), and a first pass that summarizes each input block yields every block's starting state.
Only records that span a block or Arrow batch boundary are shuffled.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    left,
    length,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
)

from vitalgrid.sources import files
from vitalgrid.sources.scratch import materialize

# Pickle this module's functions by value, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 16 * 2**20

_QUOTED = '(?:[^"]|"")*'
_PLAIN = '(?:[^",][^,]*)?'
_UNCLOSED_RECORD_PATTERN = f'(?:(?:"{_QUOTED}")?{_PLAIN},)*"{_QUOTED}'
# Match lines that end inside quotes when starting outside quotes (_OPENS) or inside quotes (_STAYS_OPEN).
_OPENS = f"^{_UNCLOSED_RECORD_PATTERN}$"
_STAYS_OPEN = f'^{_QUOTED}(?:"{_PLAIN},{_UNCLOSED_RECORD_PATTERN})?$'
_CLOSED_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+)?+'


class CsvFile(NamedTuple):
    """Index of a CSV file. ``blocks`` maps each block's byte offset to (starts inside quotes, first record index)."""

    uri: str
    header: str
    has_open_lines: bool
    blocks: dict[int, tuple[bool, int]]


def _read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    return spark.read.text(
        [files.literal(path) for path in paths], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "binary(value) AS line",
    )


def _iter_block_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Yield chunks of consecutive lines from a single block, keyed by file URI and block offset."""
    for batch in filter(len, batches):
        uris, blocks, lines = batch.columns
        block_changed = pc.or_(
            pc.not_equal(uris[1:], uris[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        for start, stop in itertools.pairwise(
            [0, *np.flatnonzero(block_changed) + 1, len(batch)]
        ):
            yield (uris[start].as_py(), blocks[start].as_py()), lines[start:stop]


def _ends_inside_quotes(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes, if the first line starts outside (row 0) or inside (row 1)."""
    opens, stays_open = (
        np.array(pc.match_substring_regex(lines, pattern))
        for pattern in (_OPENS, _STAYS_OPEN)
    )
    # A line whose end state does not depend on its start state resets the quote state.
    # Each line after the last reset either preserves or toggles it.
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)) + 1, 0)
    )
    toggle_counts = np.append(0, np.cumsum(opens & ~stays_open))
    is_toggled = (toggle_counts[1:] - toggle_counts[last_reset]) % 2 == 1
    return np.array(
        [
            np.append(starts_in_quotes, opens)[last_reset] ^ is_toggled
            for starts_in_quotes in (False, True)
        ]
    )


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's final quote state and completed record count, for both possible starting states."""
    for (uri, block), chunks in itertools.groupby(
        _iter_block_lines(batches), key=lambda chunk: chunk[0]
    ):
        header = b""
        in_quotes = np.array([0, 1])
        record_counts = np.zeros(2, int)
        line_count = 0
        for _, lines in chunks:
            if block == line_count == 0:
                header = lines[0].as_py()
            states = _ends_inside_quotes(lines)[in_quotes]
            in_quotes = states[:, -1].astype(int)
            record_counts = record_counts + (~states).sum(axis=1)
            line_count += len(lines)
        summary = {"uri": uri, "block": block, "header": header, "lines": line_count}
        yield pa.RecordBatch.from_pylist(
            [summary | {"inside": in_quotes, "records": record_counts}]
        )


def index_files(spark: SparkSession, paths: Iterable[str]) -> list[CsvFile]:
    """Index the files at ``paths`` in one pass, raising ``ValueError`` if a file ends inside quotes.

    Collects one row per input block to the driver.
    """
    ddl = "uri string, block bigint, header binary, lines bigint, inside array<bigint>, records array<bigint>"
    summaries = sorted(
        _read_lines(spark, paths).mapInArrow(_summarize_blocks, ddl).collect()
    )
    csv_files = []
    for uri, group in itertools.groupby(summaries, key=lambda summary: summary.uri):
        file_summaries, blocks, in_quotes, record_count = list(group), {}, False, 0
        for summary in file_summaries:
            blocks[summary.block] = in_quotes, record_count
            in_quotes, record_count = (
                bool(summary.inside[in_quotes]),
                record_count + summary.records[in_quotes],
            )
        if in_quotes:
            raise ValueError(f"{unquote(uri)} has an unclosed quote.")
        header = file_summaries[0].header.decode(errors="replace").removesuffix("\r")
        csv_files.append(
            CsvFile(
                uri,
                header,
                record_count < sum(summary.lines for summary in file_summaries),
                blocks,
            )
        )
    return csv_files


def _join_record_lines(spark: SparkSession, outlined: list[CsvFile]) -> DataFrame:
    """Concatenate each record's lines into ``text``. Records spanning blocks or Arrow batches yield fragments."""
    block_starts = {
        (file.uri, block): start
        for file in outlined
        for block, start in file.blocks.items()
    }

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri, block), chunks in itertools.groupby(
            _iter_block_lines(batches), key=lambda chunk: chunk[0]
        ):
            if (uri, block) not in block_starts:
                raise RuntimeError(
                    f"{uri} was split differently in the first pass; run the job again."
                )
            in_quotes, record_index = block_starts[uri, block]
            for chunk_index, (_, lines) in enumerate(chunks):
                ends_in_quotes = _ends_inside_quotes(lines)[int(in_quotes)]
                offsets = np.concatenate(
                    [[0], np.flatnonzero(~ends_in_quotes[:-1]) + 1, [len(lines)]]
                )
                texts = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, lines),
                    pa.scalar(b"\n", lines.type),
                )
                positions = [None] * len(texts)
                for index in [0] * in_quotes + [len(texts) - 1] * bool(
                    ends_in_quotes[-1]
                ):
                    positions[index] = {
                        "uri": uri,
                        "record": record_index + index,
                        "block": block,
                        "turn": chunk_index,
                    }
                yield pa.record_batch(
                    {"text": texts, "place": pa.array(positions, position_type)}
                )
                in_quotes = bool(ends_in_quotes[-1])
                record_index = record_index + int((~ends_in_quotes).sum())

    position_type = pa.struct(
        {
            "uri": pa.string(),
            "record": pa.int64(),
            "block": pa.int64(),
            "turn": pa.int64(),
        }
    )
    ddl = "text binary, place struct<uri: string, record: bigint, block: bigint, turn: bigint>"
    records_df = _read_lines(
        spark, [unquote(file.uri) for file in outlined]
    ).mapInArrow(concat_lines, ddl)
    return records_df.withColumn("text", col("text").cast("string"))


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def read_records(spark: SparkSession, outlined: list[CsvFile]) -> DataFrame:
    """Return the raw text of every record in the indexed files, including headers, as a ``record`` column.

    An unclosed quote would merge the following lines into one record. To detect this, a multiline record raises an
    error if a closing quote is followed by more text in the same field, or if it exceeds ``MAX_RECORD_BYTES``.
    """
    if not any(file.has_open_lines for file in outlined):
        lines_df = _read_lines(spark, [unquote(file.uri) for file in outlined])
        return lines_df.select(
            _strip_carriage_return(col("line").cast("string")).alias("record")
        )

    quote_error = raise_error(
        f"{unquote(outlined[0].uri)} or a file like it has an unclosed quote."
    )
    # Raw records do not benefit from Parquet encodings, so file size depends on the compression codec.
    staged_df = materialize(_join_record_lines(spark, outlined), compression="zstd")
    fragments_df = staged_df.where(col("place").isNotNull()).select("place.*", "text")
    sizes_df = fragments_df.groupBy("uri", "record").agg(
        F.sum(octet_length("text") + 1).alias("size")
    )
    # Check sizes first so that an oversized record is never assembled in memory.
    sizes_df.where(col("size") > MAX_RECORD_BYTES + 1).select(quote_error).collect()
    sorted_fragments = sort_array(collect_list(struct("block", "turn", "text")))["text"]
    reassembled_df = fragments_df.groupBy("uri", "record").agg(
        array_join(sorted_fragments, "\n").alias("text")
    )

    text = col("text")
    record = _strip_carriage_return(text)
    is_valid = (octet_length(text) <= MAX_RECORD_BYTES) & record.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )
    records_df = (
        staged_df.where(col("place").isNull())
        .select(text)
        .union(reassembled_df.select(text))
    )
    return records_df.select(
        when(~text.contains("\n") | is_valid, record)
        .otherwise(quote_error)
        .alias("record")
    )
