import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import ward
from tests.support import collect_sorted_rows, settings, write_files
from vitalgrid.plans import sampling, visits
from vitalgrid.sources.datasets import get_dataset_folder, load_dataset

TRAIN_VOCABULARY = [
    ("diagnosis", "038", 0),
    ("diagnosis", "401", 1),
    ("diagnosis", "E879", 2),
    ("diagnosis", "V30", 3),
    ("drug", "127", 4),
    ("drug", "401", 5),
    ("lab", "50868", 6),
]


@pytest.fixture
def folders(tmp_path):
    patients_by_split = {"train": (1, 2), "validation": (), "test": (3, 4)}
    return [
        write_files(tmp_path / split, ward.filter_files_by_patients(*ids))
        for split, ids in patients_by_split.items()
    ]


def test_builds_visit_sequences_from_csv_split_folders(spark, folders, tmp_path):
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        visits.build_visit_dataset(spark, *folders, output_dir)
    ) == [
        ("test", 4, None, [[1, 6]]),
        ("train", 1, 1, [[1, 2], [1, 2]]),
        ("train", 2, 0, [[0, 3, 4, 5, 6]]),
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(
                f"{get_dataset_folder(spark, output_dir, 'visits')}/vocabulary"
            )
        )
        == TRAIN_VOCABULARY
    )
    assert collect_sorted_rows(
        load_dataset(spark, output_dir, "visits", "test"), "subject_id"
    ) == [(4,)]


def test_extend_vocabulary_preserves_ids_and_is_idempotent(spark, folders, tmp_path):
    expected = [(*entry, False) for entry in TRAIN_VOCABULARY]
    expected += [("diagnosis", "428", 7, True), ("drug", "999", 8, True)]
    for _ in range(2):
        assert collect_sorted_rows(
            visits.extend_vocabulary(spark, tmp_path, tmp_path / "out", split="test")
        ) == sorted(expected)


def test_batches_are_padded_on_both_axes(spark, folders, tmp_path):
    sequences = [[[1, 2, 0, 0, 0], [1, 2, 0, 0, 0]], [[0, 3, 4, 5, 6], [0, 0, 0, 0, 0]]]
    assert collect_sorted_rows(sampling.padded_visit_batches(spark, tmp_path)) == [
        ("train", 0, [1, 2], [1, 0], [2, 1], sequences)
    ]


def test_visit_files_are_sorted(spark, data_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        visits.visit_code_sets(spark, data_dir / "sf0.01", tmp_path)
    part_files = sorted(tmp_path.glob("visit_code_sets/*/split=train/*.parquet"))
    table = pa.concat_tables(map(pq.read_table, part_files))
    assert len(part_files) > 1
    assert table.equals(
        table.sort_by([("subject_id", "ascending"), ("admittime", "ascending")])
    )
