import pyarrow as pa
import pytest

from tests.support import assert_same_table, run_sql
from vitalgrid.plans import datasets_sql, sampling


def test_admission_split_is_independent_of_id_and_label(spark, data_dir):
    splits_pdf = sampling.split_admissions(spark, str(data_dir / "sf0.1")).toPandas()
    is_train = splits_pdf.split == "train"
    assert (
        splits_pdf.label.notna().all() and is_train.sum() == len(splits_pdf) * 6 // 10
    )
    for mask in (
        splits_pdf.hadm_id < splits_pdf.hadm_id.median(),
        splits_pdf.label == 1,
    ):
        assert is_train[mask].mean() == pytest.approx(0.6, abs=0.06)


def test_no_patient_leakage_across_splits(spark, data_dir):
    splits_by_patient = (
        sampling.split_by_patient(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .groupby("subject_id")
        .split
    )
    assert (splits_by_patient.nunique() == 1).all()
    assert (
        splits_by_patient.first() == "train"
    ).sum() == splits_by_patient.ngroups * 8 // 10


def test_shuffled_batches_contain_each_sample_once_with_aligned_arrays(spark, data_dir):
    folder = data_dir / "sf0.01"
    batches = (
        sampling.shuffled_batches(spark, str(folder)).toArrow().sort_by("batch_no")
    )
    ids, labels, lengths, sequences = (
        batches[name].combine_chunks().flatten()
        for name in ("hadm_ids", "labels", "lengths", "sequences")
    )
    flattened = pa.table({"hadm_id": ids, "label": labels, "sequence": sequences})
    assert_same_table(flattened, run_sql(datasets_sql.TEMPORAL_DATASET, folder))
    num_full_batches, remainder = divmod(len(ids), 100)
    assert batches["batch_size"].to_pylist() == [100] * num_full_batches + [remainder]
    assert batches["batch_no"].to_pylist() == list(range(num_full_batches + 1))
    assert set(lengths.to_pylist()) == {48}
    assert ids.to_pylist()[:100] != sorted(ids.to_pylist()[:100])
