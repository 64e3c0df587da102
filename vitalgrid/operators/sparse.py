"""Conversion of hourly matrices between dense and sparse (COO) formats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    flatten,
    lit,
    raise_error,
    size,
    transform,
    when,
    xxhash64,
)

from vitalgrid.functions.arrays import array_literal
from vitalgrid.operators.planning import with_column_evaluated_once
from vitalgrid.presets import HOURS

ZERO_THRESHOLD = 1e-9
MATRICES_PER_BATCH = 256


def to_sparse(dataset: DataFrame, width: int) -> DataFrame:
    """Replace each ``sequence`` of ``width`` columns with ``steps``, ``width``, ``cells`` and ``checksum``.

    ``cells`` lists the non-zero ``(hour_bin, column_no, value)`` entries in row-major order. ``checksum`` is the hash
    of the dense matrix they represent.
    """
    flat_indices = range(HOURS * width)
    all_cells = arrays_zip(
        array_literal((index // width for index in flat_indices), "int").alias(
            "hour_bin"
        ),
        array_literal((index % width for index in flat_indices), "int").alias(
            "column_no"
        ),
        flatten("sequence").alias("value"),
    )
    nonzero_cells = F.filter(
        "every_cell", lambda cell: F.abs(cell["value"]) >= ZERO_THRESHOLD
    )
    cells_df = with_column_evaluated_once(dataset, "every_cell", all_cells).withColumn(
        "cells", nonzero_cells
    )

    # Few matrices have non-zero values below the threshold, so flush to zero before hashing only for those.
    zero = lit(0).cast("float")
    has_near_zero = size("cells") < size(array_remove(flatten("sequence"), zero))
    thresholded = transform(
        flatten("sequence"),
        lambda cell: when(F.abs(cell) < ZERO_THRESHOLD, zero).otherwise(cell),
    )
    return cells_df.select(
        *dataset.drop("sequence").columns,
        size("sequence").alias("steps"),
        lit(width).alias("width"),
        "cells",
        when(has_near_zero, xxhash64(thresholded))
        .otherwise(xxhash64("sequence"))
        .alias("checksum"),
    )


def to_dense(sparse_df: DataFrame) -> DataFrame:
    """Rebuild dense matrices from ``to_sparse`` output, failing on a checksum mismatch.

    Uses NumPy because Spark has no function that scatters values into an array.
    """

    def densify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        steps = batch["steps"].to_numpy()
        widths = batch["width"].to_numpy()
        matrix_indices = np.repeat(
            np.arange(batch.num_rows), batch["cells"].value_lengths()
        )
        hours, columns, values = (
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        )
        matrix_offsets = np.r_[0, np.cumsum(steps)].astype(np.int32)
        row_offsets = np.r_[0, np.cumsum(np.repeat(widths, steps))].astype(np.int32)
        flat_values = np.zeros(row_offsets[-1], np.float32)
        flat_values[row_offsets[matrix_offsets[matrix_indices] + hours] + columns] = (
            values
        )
        matrices = pa.ListArray.from_arrays(
            matrix_offsets, pa.ListArray.from_arrays(row_offsets, flat_values)
        )
        return batch.drop_columns(["steps", "width", "cells"]).append_column(
            "sequence", matrices
        )

    def densify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, MATRICES_PER_BATCH):
                yield densify_batch(batch.slice(start, MATRICES_PER_BATCH))

    schema = (
        sparse_df.drop("steps", "width", "cells")
        .withColumn("sequence", array_literal([], "array<float>"))
        .schema
    )
    checksum_error = raise_error(
        "A restored matrix differs from the one that was stored."
    )
    verified = when(xxhash64("sequence") == col("checksum"), col("sequence")).otherwise(
        checksum_error
    )
    return (
        sparse_df.mapInArrow(densify_partition, schema)
        .withColumn("sequence", verified)
        .drop("checksum")
    )
