"""Score variable-length sequences with the recurrent network, directly from their sparse hourly cells.

No dense matrix is built. The admissions in an Arrow batch are processed together, hour by hour, and an admission that
spans a batch boundary carries its hidden state into the next batch. Memory use is thus independent of admission length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, lit, row_number, when

from vitalgrid.models.base import with_scores
from vitalgrid.models.gru import STATE, drives_of, next_states, read_out
from vitalgrid.models.layers import Layers

_CELL_DTYPE = np.dtype(
    [
        ("hadm_id", np.int64),
        ("hour_bin", np.int64),
        ("column_no", np.int64),
        ("value", np.float32),
    ]
)


def _advance_states(
    layers: Layers, states: np.ndarray, input_projections: np.ndarray, num_hours: int
) -> np.ndarray:
    """Advance the hidden states by ``num_hours`` of constant input, stopping early once they converge."""
    for _ in range(num_hours):
        states, previous_states = next_states(layers, states, input_projections), states
        if np.array_equal(states, previous_states):
            break
    return states


def _compute_states_before_last_hour(
    layers: Layers, fill_means: np.ndarray, cells: np.ndarray, initial_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each admission's last cell, the feature row for that hour, and the hidden state just before it."""
    _, first_indices, admission_indices = np.unique(
        cells["hadm_id"], return_index=True, return_inverse=True
    )
    last_indices = np.append(first_indices[1:], len(cells)) - 1
    hours = cells["hour_bin"] - cells["hour_bin"][first_indices][admission_indices]
    features = np.tile(fill_means, (len(first_indices), 1))
    states = np.zeros((len(first_indices), STATE))
    states[0], input_projections = initial_state, drives_of(layers, features)

    hour_order = np.argsort(hours, kind="stable")
    observed_hours, starts = np.unique(hours[hour_order], return_index=True)
    for (hour, next_hour), cell_indices in zip(
        itertools.pairwise([*observed_hours, observed_hours[-1]]),
        np.split(hour_order, starts[1:]),
    ):
        features[admission_indices[cell_indices], cells["column_no"][cell_indices]] = (
            cells["value"][cell_indices]
        )
        updated_indices = np.unique(admission_indices[cell_indices])
        is_active = hours[last_indices] > hour
        input_projections[updated_indices] = drives_of(
            layers, features[updated_indices]
        )
        states[is_active] = _advance_states(
            layers, states[is_active], input_projections[is_active], next_hour - hour
        )
    return cells[last_indices], features, states


def score_courses(
    cells: DataFrame, layers: Layers, fill_means: Sequence[float]
) -> DataFrame:
    """Return each admission's ``length``, logits and ``score`` after its last (hour_bin, column_no, value) cell.

    Hours start at 0. Each column is forward-filled and then backfilled; one with no cells is imputed with its fill mean.
    """
    fill_means = np.array(fill_means, np.float32)

    def score_last_hour(
        last_cells: np.ndarray, features: np.ndarray, states: np.ndarray
    ) -> pa.RecordBatch:
        logits = read_out(
            layers, next_states(layers, states, drives_of(layers, features))
        )
        lengths = (last_cells["hour_bin"] + 1).astype(np.int32)
        return pa.record_batch(
            [last_cells["hadm_id"], lengths, *logits.T],
            ["hadm_id", "length", "logit_0", "logit_1"],
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover_cells = np.empty(0, _CELL_DTYPE)
        state = np.zeros(STATE)
        pending = None
        for batch in filter(len, batches):
            batch_cells = np.rec.fromarrays(
                [column.to_numpy() for column in batch.columns], _CELL_DTYPE
            )
            outputs = _compute_states_before_last_hour(
                layers,
                fill_means,
                np.concatenate([carryover_cells, batch_cells]),
                state,
            )
            yield score_last_hour(*(output[:-1] for output in outputs))
            pending = [output[-1:] for output in outputs]
            (last_cell,), (row,), (state,) = pending
            carryover_cells = np.array(
                [
                    (last_cell["hadm_id"], last_cell["hour_bin"], *cell)
                    for cell in enumerate(row)
                ],
                _CELL_DTYPE,
            )
        if pending:
            yield score_last_hour(*pending)

    # Backfill by copying each column's first cell to hour 0; the forward fill covers the hours in between.
    is_first = (
        row_number().over(
            Window.partitionBy("hadm_id", "column_no").orderBy("hour_bin")
        )
        == 1
    )
    flagged_cells = cells.repartition("hadm_id").withColumn("is_first", is_first)
    hours = explode(
        when(col("is_first"), array(lit(0), "hour_bin")).otherwise(array("hour_bin"))
    )
    sorted_cells = (
        flagged_cells.withColumn("hour_bin", hours)
        .select(*_CELL_DTYPE.names)
        .sortWithinPartitions("hadm_id", "hour_bin")
    )
    return with_scores(
        sorted_cells.mapInArrow(
            score_partition,
            "hadm_id bigint, length int, logit_0 double, logit_1 double",
        )
    )
