"""CSV reader tests. Those using ``any_split`` run on whole files, then again with tiny partitions and Arrow batches."""

import gzip
import itertools
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tests.support import get_query_plan, collect_sorted_rows, settings, write_files
from vitalgrid.sources import csv_records
from vitalgrid.sources.csv_files import read_csv, read_written_csv, write_csv
from vitalgrid.sources.schemas import TableSchema
from vitalgrid.sources.small_tables import create_small_table

NOTES_SCHEMA = TableSchema(
    {"id": "bigint", "at": "timestamp_ntz", "text": "string"}, optional=("at",)
)
PADDING = "a plain line of some length"


@pytest.fixture(params=["whole", "split"])
def any_split(spark, request):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, split_conf if request.param == "split" else {}):
        yield request.param


def make_edge_case_notes():
    special_chars = ['"', ",", "\n", "\r", " ", "\\", "é", "#"]
    texts = [None] + [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    return [
        (2**40 + index, datetime(2201, 3, 8, 2, 30, 0, index), text)
        for index, text in enumerate(texts)
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, any_split):
    folder = str(tmp_path / "notes")
    write_csv(
        create_small_table(spark, make_edge_case_notes(), NOTES_SCHEMA.ddl).coalesce(2),
        folder,
    )
    assert (
        collect_sorted_rows(read_written_csv(spark, folder, NOTES_SCHEMA))
        == make_edge_case_notes()
    )
    assert (
        collect_sorted_rows(read_csv(spark, folder, NOTES_SCHEMA))
        == make_edge_case_notes()
    )


@pytest.mark.parametrize(
    ("field", "text"),
    [
        ('"a\rb"', "a\rb"),
        ("a\rb", "a\rb"),
        ('"a\r\n\r\nb"', "a\r\n\r\nb"),
        ('"a\n,""b"",\n"', 'a\n,"b",\n'),
        ('"' + "1,2\n" * 400 + '"', "1,2\n" * 400),
        ('5" tube', '5" tube'),
    ],
    ids=[
        "quoted return",
        "bare return",
        "return and feed",
        "feed",
        "many blocks",
        "stray quote",
    ],
)
def test_parses_line_breaks_and_stray_quotes_at_any_split_size(
    spark, tmp_path, any_split, field, text
):
    texts = {
        row_id: (field, text) if row_id % 20 == 7 else (PADDING, PADDING)
        for row_id in range(50)
    }
    lines = [
        "text,id",
        *(f"{raw},{row_id}" for row_id, (raw, _) in texts.items()),
        "",
        "text,id",
    ]
    folder = write_files(
        tmp_path,
        {"unix.csv": "\n".join(lines), "windows.csv": "\r\n".join(lines) + "\r\n"},
    )
    expected = [(row_id, parsed) for row_id, (_, parsed) in texts.items()]
    assert collect_sorted_rows(
        read_csv(spark, folder, NOTES_SCHEMA), "id", "text"
    ) == sorted(expected * 2)


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "rest",
    ["", '9,"next",\n', f"2,{PADDING}\n" * 50 + '9,too late"\n'],
    ids=["never", "by another field", "too late"],
)
def test_unclosed_quote_raises_at_any_split_size(
    spark, tmp_path, any_split, monkeypatch, rest
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 2000)
    folder = write_files(
        tmp_path, {"bad.csv": 'id,text\n1,"open\n' + f"2,{PADDING}\n" * 40 + rest}
    )
    with pytest.raises(
        (ValueError, SparkRuntimeException), match="bad.csv.*unclosed quote"
    ):
        read_csv(spark, folder, NOTES_SCHEMA).collect()


def test_lines_must_end_in_a_line_feed(spark, tmp_path):
    with pytest.raises(ValueError, match="line feed"):
        read_csv(
            spark,
            write_files(tmp_path, {"old.csv": "id,text,extra\r1,a,b\r"}),
            NOTES_SCHEMA,
        )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    folder = tmp_path / "two words [1]"
    file_contents = {
        "a.csv": "ID,Extra,TEXT\n1,x,007\nbad,x,y\n",
        "b[2].csv": '\ufeff"text","id"\r\n" b ",2\r\n',
        "c.csv": "",
    }
    write_files(folder, file_contents)
    (folder / "d.csv.gz").write_bytes(
        gzip.compress(b"at,id,text\n2201-01-01 00:00:00,3,\n")
    )
    assert collect_sorted_rows(read_csv(spark, str(folder), NOTES_SCHEMA)) == [
        (None, None, "y"),
        (1, None, "007"),
        (2, None, " b "),
        (3, datetime(2201, 1, 1), None),
    ]


def test_large_file_is_partitioned_without_shuffle(spark, tmp_path, any_split):
    df = read_csv(
        spark,
        write_files(tmp_path, {"notes.csv": "id,text\n" + '1,"2.5"\n' * 500}),
        NOTES_SCHEMA,
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 500 and (len(partition_sizes) > 1) == (
        any_split == "split"
    )
    assert "Exchange" not in get_query_plan(df)


def test_multiline_records_are_reassembled_without_shuffle(
    spark, tmp_path, any_split, written_plans
):
    df = read_csv(
        spark,
        write_files(tmp_path, {"notes.csv": "id,text\n" + '1,"a\nb"\n' * 500}),
        NOTES_SCHEMA,
    )
    assert collect_sorted_rows(df.groupBy("text").count()) == [("a\nb", 500)]
    assert len(written_plans) == 1 and "Exchange" not in written_plans[0]
