from datetime import datetime
from pathlib import Path

import pytest

from tests import ward
from tests.support import (
    assert_matches_sql,
    copy_tables,
    crash_after_versions,
    collect_sorted_rows,
    run_sql,
    write_files,
    write_table,
)
from vitalgrid.plans import deliveries, deliveries_sql

NOON = datetime(2201, 1, 1, 12)

# Synthetic delivery files as (file name, delivery day, lines). Some lines are intentionally malformed.
FILES = [
    (
        "z_first.csv",
        1,
        [
            "ROW_ID,HADM_ID,ITEMID,CHARTTIME,VALUENUM",
            "1,10,211,2201-01-01 12:00:00,50",
            "5,10,211,2201-01-01 12:00:00,51.5",
            "",
            "ROW_ID,HADM_ID,ITEMID,CHARTTIME,VALUENUM",
            '6,10,"211,2201-01-01 12:00:00,1',
            "6,10,211",
            " 6,-10,0211,,",
        ],
    ),
    (
        "a_second.csv",
        2,
        [
            '"valuenum","note","row_id",itemid,charttime,hadm_id',
            '" 60 ","a,""b""",1," 211","",x',
        ],
    ),
    (
        "b_second.csv",
        2,
        [
            "row_id,hadm_id,itemid,charttime,valuenum",
            "5,,,,70",
            "005,11,618,2201-02-30 00:00:00,NaN",
        ],
    ),
]


def write_deliveries(folder, *file_indices):
    for file_index in file_indices:
        name, day, lines = FILES[file_index]
        metadata = {"file_name": name, "delivered_at": datetime(2202, 1, day)}
        rows = [
            {"line_id": 100 * file_index + n, "line_no": n, "line_text": text}
            for n, text in enumerate(lines, 1)
        ]
        write_table(folder, "chart_lines", [metadata | row for row in rows])
    return str(folder)


def test_each_line_is_parsed_or_quarantined(spark, tmp_path):
    folder = write_deliveries(tmp_path, 0, 1, 2)
    assert collect_sorted_rows(deliveries.parse_chart_lines(spark, folder)) == [
        (2, 1, 10, "211", NOON, 50.0),
        (3, 5, 10, "211", NOON, 51.5),
        (102, 1, None, " 211", None, 60.0),
        (202, 5, None, None, None, 70.0),
        (203, 5, 11, "618", None, None),
    ]
    assert dict(
        collect_sorted_rows(
            deliveries.quarantine_chart_lines(spark, folder), "line_id", "reason"
        )
    ) == {
        4: "blank",
        5: "repeated_header",
        6: "bad_quoting",
        7: "field_count",
        8: "bad_row_id",
    }


def test_infers_column_types(spark, tmp_path):
    types_df = deliveries.infer_column_types(spark, write_deliveries(tmp_path, 0, 1, 2))
    assert_matches_sql(types_df, deliveries_sql.INFER_COLUMN_TYPES, tmp_path)
    first_file_types = collect_sorted_rows(
        types_df.where("file_name = 'z_first.csv'"),
        "column_no",
        "filled",
        "inferred_type",
    )
    assert first_file_types == [
        (1, 3, "string"),
        (2, 3, "bigint"),
        (3, 3, "bigint"),
        (4, 2, "timestamp"),
        (5, 2, "double"),
    ]


@pytest.mark.parametrize("arrivals", [[(0, 1, 2), ()], [(2,), (1,), (0,)]])
def test_merge_is_independent_of_arrival_order(spark, tmp_path, arrivals):
    source_dir = tmp_path / "source"
    write_table(
        source_dir,
        "chartevents",
        [{"row_id": n, "subject_id": 1, "valuenum": " 9 "} for n in (1, 2, 2)],
    )
    for file_indices in arrivals:
        merged_df = deliveries.merge_chart_deliveries(
            spark, write_deliveries(source_dir, *file_indices), tmp_path / "out"
        )
    assert collect_sorted_rows(merged_df) == [
        (1, None, " 211", None, 60.0, "updated"),
        (2, None, None, None, 9.0, "kept"),
        (5, 11, "618", None, None, "inserted"),
    ]


def test_refresh_counts_late_rows_exactly_once(spark, data_dir, tmp_path):
    full_data_dir = data_dir / "sf0.001"
    source_dir = copy_tables(
        full_data_dir, tmp_path / "source", without=("chartevents",)
    )
    late_predicate = "coalesce(storetime > charttime + INTERVAL 3 DAYS, false)"
    for predicate in (f"NOT {late_predicate}", late_predicate):
        batch = run_sql(f"SELECT * FROM chartevents WHERE {predicate}", full_data_dir)
        assert batch.num_rows > 0
        write_table(source_dir, "chartevents", batch)
        deliveries.refresh_hourly_means(spark, source_dir, tmp_path)
    means_df = deliveries.refresh_hourly_means(spark, source_dir, tmp_path)
    assert_matches_sql(means_df, deliveries_sql.REFRESH_HOURLY_MEANS, full_data_dir)


def test_incremental_refresh_matches_full_recompute_for_arbitrary_file_splits(
    spark, data_dir, tmp_path, written_plans
):
    full_data_dir = data_dir / "sf0.001"
    output_dir = tmp_path / "out"
    source_dir = copy_tables(
        full_data_dir, tmp_path / "source files", without=("chartevents",)
    )
    batches = [
        run_sql(
            f"SELECT * FROM chartevents WHERE hash(row_id) % 3 = {bucket}",
            full_data_dir,
        )
        for bucket in range(3)
    ]
    write_table(source_dir, "chartevents", batches[0])
    deliveries.refresh_hourly_means(spark, source_dir, output_dir)
    written_plans.clear()

    write_table(source_dir, "chartevents", batches[1])
    with crash_after_versions(2), pytest.raises(InterruptedError):
        deliveries.refresh_hourly_means(spark, source_dir, output_dir)
    write_table(source_dir, "chartevents", batches[2], days_old=30)
    deliveries.refresh_hourly_means(spark, source_dir, output_dir)
    assert not any("chartevents.parquet/part-0" in plan for plan in written_plans)

    paths_before = sorted(output_dir.rglob("*"))
    means_df = deliveries.refresh_hourly_means(spark, source_dir, output_dir)
    assert_matches_sql(means_df, deliveries_sql.REFRESH_HOURLY_MEANS, full_data_dir)
    assert sorted(output_dir.rglob("*")) == paths_before


def test_overwritten_exports_do_not_duplicate_or_drop_rows(spark, ward_dir, tmp_path):
    deliveries.refresh_hourly_means(spark, ward_dir, tmp_path)
    write_files(
        Path(ward_dir),
        {"CHARTEVENTS.csv": ward.CHARTEVENTS + "21,200,211,2150-01-01 10:00:00,150,\n"},
    )
    means_df = deliveries.refresh_hourly_means(spark, ward_dir, tmp_path)
    assert collect_sorted_rows(means_df.where("hadm_id = 200")) == [
        (200, "HEART_RATE", 10, 140, 2, "kept")
    ]

    write_files(Path(ward_dir), {"ICUSTAYS.csv": ward.ICUSTAYS + "300,5\n"})
    means_df = deliveries.refresh_hourly_means(spark, ward_dir, tmp_path)
    assert collect_sorted_rows(means_df.where("hadm_id = 300")) == [
        (300, "HEART_RATE", 1, 75, 1, "kept")
    ]
