from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import ward
from tests.support import (
    copy_tables,
    collect_sorted_rows,
    settings,
    write_files,
    write_table,
)
from vitalgrid.operators.planning import run_concurrently
from vitalgrid.plans import datasets, measurements, visits
from vitalgrid.sources import files
from vitalgrid.sources.datasets import load_dataset
from vitalgrid.sources.incremental import AppendTable, KeyedTable
from vitalgrid.sources.outputs import VersionedOutput, load_table, save_table
from vitalgrid.sources.scratch import (
    materialize_stages,
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from vitalgrid.sources.small_tables import collect_bounded, create_small_table
from vitalgrid.sources.tables import SourceFolder, open_splits


def add_totals(parts):
    return parts.groupBy("key").agg(F.sum("total").alias("total"))


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the number of rows output by its Parquet scans. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if "parquet" in scan.nodeName()
    ]
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def test_missing_column_or_table_raises(spark, tmp_path):
    source = SourceFolder(
        spark, write_files(tmp_path, {"Patients.CSV": "SUBJECT_ID\n1\n"})
    )
    with pytest.raises(ValueError, match="dob"):
        source.table("patients")
    with pytest.raises(FileNotFoundError, match="admissions"):
        source.table("admissions")


def test_csv_missing_required_column_preserves_existing_dataset(
    spark, ward_dir, tmp_path
):
    original_rows = collect_sorted_rows(
        datasets.temporal_dataset(spark, ward_dir, tmp_path)
    )
    unlabelled_files = {
        "ADMISSIONS.csv": ward.ADMISSIONS.replace("HOSPITAL_EXPIRE_FLAG", "OTHER")
    }
    folder = write_files(
        tmp_path / "next", ward.HOURLY_FILES | ward.VISIT_FILES | unlabelled_files
    )
    with pytest.raises(AnalysisException, match="hospital_expire_flag"):
        datasets.temporal_dataset(spark, folder, tmp_path)
    with pytest.raises(AnalysisException, match="folder"):
        visits.visit_dataset(spark, folder, tmp_path)
    assert (
        collect_sorted_rows(load_dataset(spark, tmp_path, "temporal_only"))
        == original_rows
    )
    assert measurements.hourly_means(spark, folder).count() == 6


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (datasets.temporal_dataset, "admissions", "hospital_expire_flag"),
        (datasets.temporal_dataset, "chartevents", "valuenum"),
        (datasets.train_fitted_dataset, "admissions", "folder"),
        (visits.visit_dataset, "lab", "folder"),
    ],
)
def test_parquet_missing_required_column_raises(
    spark, data_dir, tmp_path, job, table, column
):
    folder = copy_tables(data_dir / "sf0.001", tmp_path / "source", without=(table,))
    write_table(
        folder,
        table,
        pq.read_table(data_dir / "sf0.001" / f"{table}.parquet").drop(column),
    )
    with pytest.raises((ValueError, AnalysisException), match=column):
        job(spark, folder, tmp_path / "out")
    assert not list(tmp_path.glob("out/**/_FINISHED"))


def test_built_in_item_rules_match_supplied_rules(spark, data_dir, tmp_path):
    built_in, supplied = (
        SourceFolder(spark, folder) for folder in (tmp_path, data_dir / "sf0.001")
    )
    assert collect_sorted_rows(built_in.table("item_rules")) == collect_sorted_rows(
        supplied.table("item_rules")
    )


def test_open_splits_rejects_duplicate_folders(spark):
    with pytest.raises(ValueError, match="share"):
        open_splits(spark, "a", "b", "b/")


def test_rerun_overwrites_table_and_failed_run_preserves_it(spark, tmp_path):
    path = str(tmp_path / "table")
    save_table(spark.range(3), path)
    with pytest.raises(InterruptedError), VersionedOutput(
        spark, path
    ).new_version() as version:
        spark.range(9).write.parquet(version.path)
        raise InterruptedError
    assert load_table(spark, path).count() == 3
    save_table(spark.range(2), path)
    assert load_table(spark, path).count() == 2


def test_append_is_idempotent_and_stores_each_row_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    for change_id in "abacdefgh":
        table.append(spark.range(1), change_id)
    assert (
        collect_sorted_rows(table.read()) == [(0,)] * 8
        and count_stored_rows(tmp_path) == 8
    )


def test_keyed_table_merge_is_idempotent_across_compaction(spark, tmp_path):
    schema = "key int, total bigint"
    changes = {"a": [0, 1, 2], "b": [1], "c": [], "d": [1, 3], "e": [2], "f": [3, 4]}
    for change_id in "abbcdefab":
        table = KeyedTable(spark, str(tmp_path), schema, ["key"])
        table.merge(
            create_small_table(spark, [(key, 1) for key in changes[change_id]], schema),
            add_totals,
            change_id,
        )
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 3), (2, 2), (3, 2), (4, 1)]
    assert collect_sorted_rows(table.rows_of_change("f")) == [(3, 2), (4, 1)]
    assert len(list(tmp_path.glob("*folded*"))) == 1


def test_small_merge_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    schema = "key bigint, total bigint"
    num_rows = 1_000_000
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.merge(
            spark.range(num_rows).selectExpr(
                f"id * 7919 % {num_rows} AS key", "1L AS total"
            ),
            add_totals,
            "load",
        )
        for index in range(10):
            table.merge(
                create_small_table(spark, [(index % 2 * 900_000, 1)], schema),
                add_totals,
                f"small-{index}",
            )
        matched_df = table.read(
            touching=create_small_table(spark, [(0,), (900_000,)], "key bigint")
        )
        assert count_scanned_rows(matched_df) < num_rows / 20
    assert (
        collect_sorted_rows(matched_df) == [(0, 6), (900_000, 6)]
        and table.read().count() == num_rows
    )
    assert (
        list(tmp_path.glob("*folded*")) and count_stored_rows(tmp_path) < num_rows + 20
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(5))
    with short_lived_scratch(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(5)).inputFiles()
        )
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert outer_df.count() == 5


def test_materialize_stages_deletes_intermediates_and_preserves_input(spark):
    input_paths = []

    def increment_id(df):
        input_paths.append(df.inputFiles()[0])
        return df.selectExpr("id + 1 AS id")

    assert collect_sorted_rows(
        materialize_stages(materialize(spark.range(2)), [increment_id] * 3)
    ) == [(3,), (4,)]
    assert [files.exists(spark, path) for path in input_paths] == [True, False, False]


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
