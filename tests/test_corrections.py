"""Tests for applying correction files to stored matrices, using synthetic data."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tests.support import crash_after_versions, collect_sorted_rows, write_table
from vitalgrid.plans.corrections import correct_stored_dataset

# Keyed by delivery day. The ward fixture's scaling bounds are 60 to 200 for heart rate and 36 to 40 for temperature.
FILES = {
    1: [
        "11,101,211,2151-01-01 05:00:00,200",
        "4,100,211,2150-01-01 02:30:00,130",
        "50,200,618,2150-01-01 01:00:00,20",
    ],
    2: ["4,100,211,2150-01-01 02:30:00,error", "51,101,676,2151-01-01 09:00:00,44"],
    3: ["52,200,678,2150-01-01 01:00:00,98.6"],
}
HOUR_ZERO_ONLY_MATRIX = [[10 / 140, 1]] * 48
EXPECTED_AFTER_TWO_FILES = {
    100: (0, HOUR_ZERO_ONLY_MATRIX),
    101: (2, [[100 / 140, 0]] * 9 + [[100 / 140, 2]] * 39),
}
FILL_MEAN = ((3 * 10 + 45 * 40) / 48 + 60 + 70) / 3 / 140


def write_delivery(folder: str, day: int) -> None:
    lines = ["row_id,hadm_id,itemid,charttime,valuenum", *FILES[day]]
    metadata = {"file_name": f"{day}.csv", "delivered_at": datetime(2202, 1, day)}
    rows = [
        metadata | {"line_id": 100 * day + n, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    write_table(Path(folder), "chart_lines", rows)


def assert_dataset(df, expected) -> None:
    rows = collect_sorted_rows(df, "hadm_id", "delivered_readings", "sequence")
    assert [row[:2] for row in rows] == [
        (hadm_id, reading_count) for hadm_id, (reading_count, _) in expected.items()
    ]
    np.testing.assert_allclose(
        [row[2] for row in rows], [matrix for _, matrix in expected.values()], atol=1e-6
    )


def test_corrections_update_delete_and_reinsert_admissions_using_initial_state(
    spark, ward_dir, tmp_path
):
    for day in (2, 1):
        write_delivery(ward_dir, day)
        corrected_df = correct_stored_dataset(spark, ward_dir, tmp_path)
    assert_dataset(corrected_df, EXPECTED_AFTER_TWO_FILES)

    write_delivery(ward_dir, 3)
    expected = EXPECTED_AFTER_TWO_FILES | {200: (1, [[FILL_MEAN, 0.25]] * 48)}
    for _ in range(2):
        assert_dataset(correct_stored_dataset(spark, ward_dir, tmp_path), expected)
    version_dirs = sorted(tmp_path.glob("corrected_dataset/*/rows/v*"))
    assert len(version_dirs) == 4 and collect_sorted_rows(
        spark.read.parquet(str(version_dirs[-1])), "hadm_id"
    ) == [(200,)]


@pytest.mark.parametrize("finished_versions", [4, 5])
def test_interrupted_correction_recovers_after_new_files_arrive(
    spark, ward_dir, tmp_path, finished_versions
):
    write_delivery(ward_dir, 1)
    with crash_after_versions(finished_versions), pytest.raises(InterruptedError):
        correct_stored_dataset(spark, ward_dir, tmp_path)
    write_delivery(ward_dir, 2)
    assert_dataset(
        correct_stored_dataset(spark, ward_dir, tmp_path), EXPECTED_AFTER_TWO_FILES
    )
